"""Reconcile the star and snowflake schemas derived from the same landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sum_money
from tillhouse.model import snowflake, star
from tillhouse.plans.revenue import CATEGORIES, aggregate_member_sales
from tillhouse.sources.folders import read_landing


def category_differences(raw: DataFrame) -> DataFrame:
    """Compare sales counts and revenue per category pair between the two models.

    Results can differ. The snowflake schema's product key includes the supplier, so a product's
    category spelling may come from a different source row. It also drops amounts that fit only
    the star schema's higher decimal precision.
    """
    star_totals = aggregate_member_sales(
        raw, star.PRODUCT, CATEGORIES, star.STAR.money_type
    )
    snowflake_totals = aggregate_member_sales(
        raw, snowflake.PRODUCT, CATEGORIES, snowflake.MONEY
    )
    return (
        star_totals.withColumn("in_star", F.lit(True))
        .union(snowflake_totals.withColumn("in_star", F.lit(False)))
        .groupBy(*CATEGORIES)
        .agg(
            F.expr("sum(if(in_star, sales, 0)) AS star_sales"),
            F.expr("sum(if(in_star, 0, sales)) AS snowflake_sales"),
            F.expr(f"{sum_money('if(in_star, amount, NULL)')} AS star_revenue"),
            F.expr(f"{sum_money('if(in_star, NULL, amount)')} AS snowflake_revenue"),
        )
        .selectExpr(
            "*",
            "star_sales = snowflake_sales AND star_revenue = snowflake_revenue AS agrees",
        )
    )


def reconcile_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`category_differences` on the landing table in ``data_dir``."""
    return category_differences(read_landing(spark, data_dir))
