"""Snowflake schema revenue reports, computed directly from the landing table.

The results match the snowflake views without building the schema: a single pass aggregates sales
by natural key and selects each member's attributes, so no join is needed.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.parsing import clean, is_present, parse
from tillhouse.model import snowflake
from tillhouse.model.dimensions import Entity
from tillhouse.model.landing import ROW_ID
from tillhouse.operators.ranking import get_top_n
from tillhouse.operators.unions import union_all
from tillhouse.plans.views import ITEMS, REVENUE, SALES
from tillhouse.sources.folders import read_landing

TOP_N = 10

# Mappings from report columns to their source columns in the landing table.
STORE_COUNTRY = {"country_name": "store_country"}
BRAND = {"brand_name": "product_brand"}
CATEGORIES = {
    "product_category_name": "product_category",
    "pet_category_name": "pet_category",
}
PET_TYPE = {"pet_type_name": "customer_pet_type"}
CUSTOMER_DETAILS = {
    name: name
    for name in (
        "customer_email",
        "customer_first_name",
        "customer_last_name",
        "customer_country",
    )
}


def aggregate_member_sales(
    raw_df: DataFrame,
    entity: Entity,
    attributes: Mapping[str, str],
    money_type: str = snowflake.MONEY,
) -> DataFrame:
    """Return each member's sales totals and the ``attributes`` from its first valid row.

    A row missing the required attribute still counts toward the member with the same natural key.
    """
    valid_row_id_expr = f"if({is_present(entity.required)}, {ROW_ID}, NULL)"
    return (
        raw_df.groupBy(F.expr(f"{entity.key_expression} AS {entity.label}"))
        .agg(
            F.expr(
                f"min_by(struct({', '.join(attributes.values())}), {valid_row_id_expr}) AS member"
            ),
            F.expr("count(*) AS sales"),
            F.expr(f"sum({parse('sale_quantity', 'int')}) AS items"),
            F.expr(f"sum({parse('sale_total_price', money_type)}) AS amount"),
        )
        .filter("member IS NOT NULL")
        .selectExpr(
            entity.label,
            *(
                f"{clean(f'member.{source}')} AS {name}"
                for name, source in attributes.items()
            ),
            "sales",
            "items",
            "amount",
        )
    )


def revenue_by(member_sales_df: DataFrame, *group_columns: str) -> DataFrame:
    """Roll up :func:`aggregate_member_sales` output to sales, items and revenue per group."""
    return member_sales_df.groupBy(*group_columns).agg(
        F.expr(f"{SALES} AS sales_count"),
        F.expr(f"{ITEMS} AS items_sold"),
        F.expr(f"{REVENUE} AS revenue"),
    )


def revenue_by_store_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, items and revenue per store country, excluding stores without a country."""
    return _build_revenue_report(
        spark, data_dir, snowflake.STORE, STORE_COUNTRY, named_only=True
    )


def revenue_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, items and revenue per brand, excluding products without a brand."""
    return _build_revenue_report(
        spark, data_dir, snowflake.PRODUCT, BRAND, named_only=True
    )


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, items and revenue per product and pet category, including null categories."""
    return _build_revenue_report(spark, data_dir, snowflake.PRODUCT, CATEGORIES)


def revenue_by_pet_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, items and revenue per customer pet type, excluding pets without a type."""
    return _build_revenue_report(
        spark, data_dir, snowflake.PET, PET_TYPE, named_only=True
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customers by descending revenue, grouped by email, name and country."""
    report_df = _build_revenue_report(
        spark, data_dir, snowflake.CUSTOMER, CUSTOMER_DETAILS
    )
    return report_df.withColumnRenamed("items_sold", "items_bought")


def top_ten_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten store countries, brands and category pairs by revenue."""
    raw_df = read_landing(spark, data_dir)
    store_sales_df = aggregate_member_sales(raw_df, snowflake.STORE, STORE_COUNTRY)
    product_sales_df = aggregate_member_sales(
        raw_df, snowflake.PRODUCT, {**BRAND, **CATEGORIES}
    )
    reports = {
        "store_country": revenue_by(
            store_sales_df.dropna(subset=[*STORE_COUNTRY]), *STORE_COUNTRY
        ),
        "brand": revenue_by(product_sales_df.dropna(subset=[*BRAND]), *BRAND),
        "category": revenue_by(product_sales_df, *CATEGORIES),
    }
    return union_all(_top_ten(name, df) for name, df in reports.items())


def _build_revenue_report(
    spark: SparkSession,
    data_dir: str,
    entity: Entity,
    group_columns: Mapping[str, str],
    named_only: bool = False,
) -> DataFrame:
    member_sales_df = aggregate_member_sales(
        read_landing(spark, data_dir), entity, group_columns
    )
    if named_only:
        member_sales_df = member_sales_df.dropna(subset=list(group_columns))
    return revenue_by(member_sales_df, *group_columns).orderBy(
        F.desc_nulls_first("revenue")
    )


def _top_ten(list_name: str, report_df: DataFrame) -> DataFrame:
    columns = report_df.columns
    pet_category_expr = (
        "pet_category_name" if "pet_category_name" in columns else "string(NULL)"
    )
    projected_df = report_df.selectExpr(
        f"{columns[0]} AS group_name",
        f"{pet_category_expr} AS pet_category_name",
        "sales_count",
        "items_sold",
        "revenue",
    )
    sort_order = [
        F.desc_nulls_first("revenue"),
        F.asc_nulls_last("group_name"),
        F.asc_nulls_last("pet_category_name"),
    ]
    return get_top_n(projected_df, sort_order, TOP_N).selectExpr(
        f"'{list_name}' AS list_name", "*"
    )
