"""End-to-end pipelines from CSV files.

Stages communicate only through stored tables, so each can be run or rerun independently.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.measures import sum_money
from tillhouse.model.landing import LANDED_FILES
from tillhouse.model.snowflake import SNOWFLAKE
from tillhouse.model.star import STAR
from tillhouse.plans.builds import rebuild
from tillhouse.plans.landing import land_delivery
from tillhouse.plans.marts import compute_control_totals, publish_marts
from tillhouse.sources.folders import read_csv_lines
from tillhouse.sources.warehouse import Warehouse


def run_snowflake_chain(
    warehouse: Warehouse, lines: DataFrame, strict: bool = False
) -> DataFrame:
    """Land the files, build the snowflake schema, and return quality metrics with total revenue."""
    land_delivery(warehouse, lines)
    rebuild(warehouse, SNOWFLAKE, warehouse.qualified(LANDED_FILES.name), strict)
    revenue = warehouse["fact_sales"].selectExpr(sum_money("sale_total_price"))
    return warehouse["view_fact_quality"].withColumn("revenue", revenue.scalar())


def run_report_chain(
    warehouse: Warehouse, reports: Warehouse, lines: DataFrame
) -> DataFrame:
    """Land the files, build the star schema, publish its marts, and return their control totals."""
    land_delivery(warehouse, lines)
    rebuild(warehouse, STAR, warehouse.qualified(LANDED_FILES.name))
    publish_marts(warehouse, reports)
    return compute_control_totals(reports)


def csv_to_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`run_snowflake_chain` on the CSV files in ``data_dir``."""
    warehouse = Warehouse.scratch(spark, "snowflake")
    return run_snowflake_chain(warehouse, read_csv_lines(spark, data_dir))


def csv_to_report_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`run_report_chain` on ``data_dir`` and return row, sales and revenue totals."""
    warehouse = Warehouse.scratch(spark, "star")
    reports = Warehouse.scratch(spark, "reports")
    totals = run_report_chain(warehouse, reports, read_csv_lines(spark, data_dir))
    return totals.drop("total_quantity")
