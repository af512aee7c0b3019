"""Linear regression of items sold on product rating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import correlation, regression_slope
from tillhouse.model.tables import TableProvider
from tillhouse.plans.marts import aggregate_sales
from tillhouse.sources.folders import StarFolder


def rating_sales_lines(star: TableProvider) -> DataFrame:
    """Fit a least-squares regression of items sold on rating for each category's rated products.

    Unsold products count as 0 items. All regressions are computed in one aggregation of moments.
    """
    observations = (
        star["dim_product"]
        .filter("product_rating IS NOT NULL")
        .join(aggregate_sales(star["fact_sales"], "product_key"), "product_key", "left")
        .selectExpr(
            "product_category_name",
            "double(product_rating) AS rating",
            "double(coalesce(items, 0)) AS items",
        )
    )
    slope = regression_slope("rating", "items")
    return observations.groupBy("product_category_name").agg(
        F.expr("count(*) AS product_count"),
        F.expr(f"{slope} AS slope"),
        F.expr(f"avg(items) - {slope} * avg(rating) AS intercept"),
        F.expr(f"{correlation('rating', 'items')} AS correlation"),
    )


def fit_rating_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`rating_sales_lines` on the star schema in ``data_dir``."""
    return rating_sales_lines(StarFolder(spark, data_dir))
