"""Shuffle-free projections of the landing table: typed values and natural keys."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.codegen import (
    isolate_subexpression,
    exclude_from_whole_stage_codegen,
)
from tillhouse.functions.parsing import parse
from tillhouse.model import snowflake, star
from tillhouse.model.landing import ROW_ID, TEXT_COLUMNS
from tillhouse.sources.folders import read_landing

# One entry per distinct natural key definition across the two models.
KEYED_ENTITIES = {
    "customer": star.CUSTOMER,
    "pet": star.PET,
    "store": star.STORE,
    "supplier": star.SUPPLIER,
    "star_seller": star.SELLER,
    "snowflake_seller": snowflake.SELLER,
    "star_product": star.PRODUCT,
    "snowflake_product": snowflake.PRODUCT,
}


def cast_sales_columns(raw: DataFrame) -> DataFrame:
    """Clean and cast every landing column to its star schema type. Invalid values become null."""
    column_types = star.STAR.value_types
    cast_exprs = {
        name: parse(name, column_types.get(name, "string")) for name in TEXT_COLUMNS
    }
    cast_exprs["id"] = exclude_from_whole_stage_codegen(cast_exprs["id"])
    return raw.selectExpr(
        ROW_ID, *(f"{expr} AS {name}" for name, expr in cast_exprs.items())
    )


def compute_natural_keys(raw: DataFrame) -> DataFrame:
    """Compute each row's natural keys for both models, even for entities absent from the row."""
    key_exprs = {
        name: isolate_subexpression(entity.key_expression)
        for name, entity in KEYED_ENTITIES.items()
    }
    return raw.selectExpr(
        ROW_ID, *(f"{expr} AS {name}_natural_key" for name, expr in key_exprs.items())
    )


def typed_sales_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`cast_sales_columns` on the landing table in ``data_dir``."""
    return cast_sales_columns(read_landing(spark, data_dir))


def sale_natural_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`compute_natural_keys` on the landing table in ``data_dir``."""
    return compute_natural_keys(read_landing(spark, data_dir))
