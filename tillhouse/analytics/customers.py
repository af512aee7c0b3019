"""Customer cohort retention and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_money
from tillhouse.model.tables import TableProvider
from tillhouse.operators.cooccurrence import count_cooccurring_pairs
from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folders import StarFolder

VISIT_KEY_COLUMNS = ("customer_key", "store_key", "sale_date")


def cohort_retention(star: TableProvider) -> DataFrame:
    """Return retention and revenue by first-purchase month and months since that month.

    Sales are pre-aggregated to one row per customer and month, which bounds each window partition
    by the number of months and avoids a distinct count of active customers.
    """
    customer_months_df = (
        star["fact_sales"]
        .dropna(subset=["customer_key", "sale_date"])
        .groupBy("customer_key", F.expr("trunc(sale_date, 'month') AS month"))
        .agg(F.expr("sum(sale_total_price) AS amount"))
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_key) AS cohort_month")
    )
    cohort_size_expr = (
        "first(active_customers) OVER (PARTITION BY cohort_month ORDER BY months_since)"
    )
    return (
        customer_months_df.groupBy(
            "cohort_month",
            F.expr("int(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(
            F.expr("count(*) AS active_customers"),
            F.expr(f"{sum_money('amount')} AS revenue"),
        )
        .withColumn("cohort_size", F.expr(cohort_size_expr))
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "revenue",
        )
    )


def bought_together(star: TableProvider) -> DataFrame:
    """Return product pairs that co-occur in at least two baskets, with their lift.

    A basket is one customer's purchases in one store on one day. Returns are excluded.
    """
    basket_items_df = materialize(
        star["fact_sales"]
        .dropna(subset=[*VISIT_KEY_COLUMNS, "product_key"])
        .filter("sale_quantity > 0")
        .select(*VISIT_KEY_COLUMNS, "product_key")
        .distinct()
        .selectExpr(
            f"struct({', '.join(VISIT_KEY_COLUMNS)}) AS basket", "product_key AS item"
        ),
        "basket_items",
    )
    basket_count = basket_items_df.select(F.count_distinct("basket")).scalar()
    support_df = basket_items_df.groupBy("item").count()
    lookups = [
        Lookup(support_df.toDF(f"item_{side}", f"baskets_{side}"), [f"item_{side}"])
        for side in "ab"
    ]
    return (
        join_lookups(
            count_cooccurring_pairs(basket_items_df),
            lookups,
            spread_by=["item_a", "item_b"],
            costly_rows=True,
        )
        .withColumn("all_baskets", basket_count)
        .selectExpr(
            "item_a AS product_key_a",
            "item_b AS product_key_b",
            "together AS pair_baskets",
            "baskets_a",
            "baskets_b",
            "double(together) * all_baskets / (double(baskets_a) * baskets_b) AS lift",
        )
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`cohort_retention` on the star schema in ``data_dir``."""
    return cohort_retention(StarFolder(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`bought_together` on the star schema in ``data_dir``."""
    return bought_together(StarFolder(spark, data_dir))
