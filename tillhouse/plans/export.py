"""Denormalize the star schema into one wide table for tools that read date ranges without joins."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.star import ENTITIES, STAR
from tillhouse.model.tables import Table, TableProvider
from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.plans.marts import MONTH_EXPRS
from tillhouse.sources.folders import StarFolder
from tillhouse.sources.warehouse import Warehouse

EXPORTED_ATTRIBUTES = {
    "customer": ("customer_email", "customer_country"),
    "seller": ("seller_email",),
    "product": (
        "product_name",
        "product_category_name",
        "pet_category_name",
        "brand_name",
        "product_price",
    ),
    "store": ("store_name", "store_city", "store_country"),
    "supplier": ("supplier_name", "supplier_country"),
    "pet": ("pet_name", "pet_type_name"),
}

WIDE_SALES = Table(
    "wide_sales",
    {
        "sale_key": "bigint",
        "sale_date": "date",
        "sale_year": "int",
        "sale_month": "int",
        "sale_quantity": "int",
        "sale_total_price": STAR.money_type,
        **{
            name: entity.table.columns[name]
            for entity in ENTITIES
            for name in EXPORTED_ATTRIBUTES[entity.name]
        },
    },
    partition_by=("sale_year", "sale_month"),
)


def wide_sales(star: TableProvider) -> DataFrame:
    """Left join the facts to their dimension attributes, leaving nulls for unmatched keys."""
    lookups = [
        Lookup(
            star[entity.table_name].select(
                entity.key, *EXPORTED_ATTRIBUTES[entity.name]
            ),
            [entity.key],
        )
        for entity in ENTITIES
    ]
    joined_df = join_lookups(star["fact_sales"], lookups, spread_by=["sale_key"])
    return joined_df.selectExpr("*", *MONTH_EXPRS).select(*WIDE_SALES.columns)


def export_wide_sales(star: TableProvider, target: Warehouse) -> int:
    """Overwrite ``wide_sales`` and return its row count.

    The table has one partition per month and one for undated sales.
    """
    return target.replace(WIDE_SALES, wide_sales(star))


def wide_sales_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the wide sales table for a stored star schema."""
    target = Warehouse.scratch(spark, "export")
    export_wide_sales(StarFolder(spark, data_dir), target)
    return target[WIDE_SALES.name].select(*WIDE_SALES.columns)
