"""Top-N leaderboards for the report marts. Null measures rank last; ties break by ascending key."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.tables import TableProvider, cast_columns
from tillhouse.operators.ranking import get_top_n
from tillhouse.operators.unions import union_all
from tillhouse.plans import marts
from tillhouse.sources.folders import StarFolder
from tillhouse.sources.warehouse import Warehouse


class Leaderboard(NamedTuple):
    """Leaderboard definition: the published mart, row limit and columns to select."""

    mart: marts.Mart
    length: int
    member_name: str
    ranked_value: str
    side_value: str


LEADERBOARDS = {
    "products": Leaderboard(
        marts.PRODUCT_SALES, 10, "product_name", "total_quantity", "revenue"
    ),
    "customers": Leaderboard(
        marts.CUSTOMER_SALES, 10, "customer_email", "total_spent", "avg_check"
    ),
    "stores": Leaderboard(marts.STORE_SALES, 5, "store_name", "revenue", "avg_check"),
    "suppliers": Leaderboard(
        marts.SUPPLIER_SALES, 5, "supplier_name", "revenue", "avg_product_price"
    ),
    "rated_products": Leaderboard(
        marts.PRODUCT_QUALITY, 10, "product_name", "avg_rating", "total_reviews"
    ),
}


def published_boards(published: TableProvider) -> DataFrame:
    """Build all five leaderboards from the published marts, without reading the star schema.

    Ranking uses the values stored in the marts, where a missing key or measure is 0. Ties are
    broken by ``member_key``, ``member_name`` and then ``side_value``, all ascending.
    """
    sort_order = [
        F.desc("ranked_value"),
        *map(F.asc, ("member_key", "member_name", "side_value")),
    ]

    def get_top_members(name: str, leaderboard: Leaderboard) -> DataFrame:
        members_df = published[leaderboard.mart.table.name].selectExpr(
            f"{leaderboard.mart.table.first_column} AS member_key",
            f"{leaderboard.member_name} AS member_name",
            f"double({leaderboard.ranked_value}) AS ranked_value",
            f"double({leaderboard.side_value}) AS side_value",
        )
        return get_top_n(members_df, sort_order, leaderboard.length).selectExpr(
            f"'{name}' AS board", "*"
        )

    return union_all(
        get_top_members(name, leaderboard) for name, leaderboard in LEADERBOARDS.items()
    )


def leading_products(star: TableProvider, count: int = 10) -> DataFrame:
    """Return the top products by quantity sold."""
    columns = ("product_name", "product_category_name", "total_quantity", "revenue")
    return _build_leaderboard(
        marts.PRODUCT_SALES, star, "total_quantity", count, columns, total="items"
    )


def leading_customers(star: TableProvider, count: int = 10) -> DataFrame:
    """Return the top customers by total spend."""
    columns = ("customer_email", "total_spent", "avg_check")
    return _build_leaderboard(
        marts.CUSTOMER_SALES, star, "total_spent", count, columns, total="amount"
    )


def leading_stores(star: TableProvider, count: int = 5) -> DataFrame:
    """Return the top stores by revenue."""
    columns = ("store_name", "store_city", "store_country", "revenue", "avg_check")
    return _build_leaderboard(
        marts.STORE_SALES, star, "revenue", count, columns, total="amount"
    )


def leading_suppliers(star: TableProvider, count: int = 5) -> DataFrame:
    """Return the top suppliers by revenue."""
    columns = ("supplier_name", "supplier_country", "revenue", "avg_product_price")
    return _build_leaderboard(marts.SUPPLIER_SALES, star, "revenue", count, columns)


def best_rated_products(star: TableProvider, count: int = 10) -> DataFrame:
    """Return the top products by rating, with the overall correlation of rating and sales."""
    columns = (
        "product_name",
        "product_category_name",
        "avg_rating",
        "total_reviews",
        "rating_sales_correlation",
    )
    return _build_leaderboard(marts.PRODUCT_QUALITY, star, "avg_rating", count, columns)


def top_ten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by quantity sold from the star schema in ``data_dir``."""
    return leading_products(StarFolder(spark, data_dir), 10)


def top_ten_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by total spend from the star schema in ``data_dir``."""
    return leading_customers(StarFolder(spark, data_dir), 10)


def top_five_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five stores by revenue from the star schema in ``data_dir``."""
    return leading_stores(StarFolder(spark, data_dir), 5)


def top_five_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five suppliers by revenue from the star schema in ``data_dir``."""
    return leading_suppliers(StarFolder(spark, data_dir), 5)


def top_ten_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by rating from the star schema in ``data_dir``."""
    return best_rated_products(StarFolder(spark, data_dir), 10)


def mart_leader_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish marts from the star schema in ``data_dir``; return their :func:`published_boards`."""
    reports = Warehouse.scratch(spark, "reports")
    marts.publish_marts(StarFolder(spark, data_dir), reports)
    return published_boards(reports)


def _build_leaderboard(
    mart: marts.Mart,
    star: TableProvider,
    measure: str,
    count: int,
    columns: tuple[str, ...],
    total: str | None = None,
) -> DataFrame:
    """Return the top rows, ranked on exact measures before casting to the mart's double columns.

    If the measure is a plain fact aggregate, named by ``total``, the limit applies before any join.
    """
    key = mart.table.first_column

    def build_sort_order(column: str) -> list[Column]:
        return [F.desc_nulls_last(column), F.asc_nulls_last(key)]

    pre_join_filters = (
        [lambda totals_df: totals_df.orderBy(build_sort_order(total)).limit(count)]
        if total
        else []
    )
    top_df = get_top_n(
        mart.compute(star, *pre_join_filters), build_sort_order(measure), count
    )
    column_types = {name: mart.table.columns[name] for name in (key, *columns)}
    return cast_columns(top_df, {"position": "int", **column_types})
