"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_money
from tillhouse.model.tables import TableProvider
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folders import StarFolder

SEGMENT_COUNT = 5
MAX_ITERATIONS = 50
# Stop when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01

# Log-transform the long-tailed counts and spend so that outliers do not dominate the clusters.
FEATURES = {
    "recency": "double(-unix_date(last_sale))",
    "frequency": "log1p(sales_count)",
    "spend": "log1p(greatest(total_spent, 0))",
}


def customer_segments(
    star: TableProvider, segments: int = SEGMENT_COUNT, seed: int = 1
) -> DataFrame:
    """Return each purchasing customer's RFM metrics and zero-based k-means ``segment``.

    Recency is relative to the latest sale overall. The three features are standardised first.
    If all features are constant, every customer is assigned to segment 0.
    """
    customers = materialize(
        star["fact_sales"]
        .dropna(subset=["customer_key", "sale_date"])
        .groupBy("customer_key")
        .agg(
            F.expr("max(sale_date) AS last_sale"),
            F.expr("count(*) AS sales_count"),
            F.expr(f"{sum_money('sale_total_price')} AS total_spent"),
        ),
        "customer_totals",
    )
    stats = customers.selectExpr(
        "unix_date(max(last_sale)) AS latest_day",
        *(f"{_build_scaling_expr(expr)} AS {name}" for name, expr in FEATURES.items()),
    ).first()
    output_exprs = [
        "customer_key",
        f"{stats.latest_day or 0} - unix_date(last_sale) AS recency_days",
        "sales_count",
        "total_spent",
    ]
    if not any(stats[name].scale for name in FEATURES):
        return customers.selectExpr(*output_exprs, "0 AS segment")

    scaled_features = {
        name: (F.expr(expr) - stats[name].centre) / (stats[name].scale or 1)
        for name, expr in FEATURES.items()
    }
    feature_vectors = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(customers.withColumns(scaled_features))
    model = KMeans(k=segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE).fit(
        feature_vectors
    )
    return model.transform(feature_vectors).selectExpr(
        *output_exprs, "prediction AS segment"
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`customer_segments` with five segments on the star schema in ``data_dir``."""
    return customer_segments(StarFolder(spark, data_dir))


def _build_scaling_expr(expr: str) -> str:
    """Return SQL for a feature's mean and standard deviation; the latter is null if constant."""
    scale = f"if(min({expr}) < max({expr}), stddev_pop({expr}), NULL)"
    return f"struct(avg({expr}) AS centre, {scale} AS scale)"
