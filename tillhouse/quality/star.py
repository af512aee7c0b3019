"""Data quality checks for a stored star schema. Failures are reported as rows, not raised."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.star import STAR
from tillhouse.model.tables import TableProvider
from tillhouse.operators.constraints import (
    null_report,
    reference_report,
    uniqueness_report,
)
from tillhouse.sources.folders import STAR_PREFIX, StarFolder

# Required dimension attributes, plus the columns whose nulls the marts store as 0.
NOT_NULL_COLUMNS = {
    "dim_customer": ("customer_email",),
    "dim_seller": ("seller_email",),
    "dim_product": (
        "product_name",
        "product_price",
        "product_rating",
        "product_reviews",
    ),
    "dim_store": ("store_name",),
    "dim_supplier": ("supplier_name",),
    "dim_pet": ("pet_name",),
    "fact_sales": (
        "sale_date",
        "customer_key",
        "product_key",
        "store_key",
        "supplier_key",
        "sale_quantity",
        "sale_total_price",
    ),
}


def unique_keys(star: TableProvider) -> DataFrame:
    """Check that surrogate keys, natural keys and source row IDs are unique."""
    return uniqueness_report(star, STAR.tables)


def references(star: TableProvider) -> DataFrame:
    """Count nulls, dangling keys and unreferenced dimension rows for all six fact foreign keys."""
    return reference_report(star, STAR.tables)


def missing_values(star: TableProvider) -> DataFrame:
    """Count nulls in the columns that dimensions and marts require."""
    constrained_tables = [
        replace(table, required=NOT_NULL_COLUMNS[table.name]) for table in STAR.tables
    ]
    return null_report(star, constrained_tables)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`unique_keys` on the star schema in ``data_dir``."""
    return _prefix_table_names(unique_keys(StarFolder(spark, data_dir)))


def check_referential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`references` on the star schema in ``data_dir``."""
    return references(StarFolder(spark, data_dir)).drop("table_name")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`missing_values` on the star schema in ``data_dir``."""
    return _prefix_table_names(missing_values(StarFolder(spark, data_dir)))


def _prefix_table_names(report: DataFrame) -> DataFrame:
    return report.withColumn("table_name", F.concat(F.lit(STAR_PREFIX), "table_name"))
