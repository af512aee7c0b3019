"""DuckDB reference queries for the leaderboards."""

from tillhouse.plans.marts_sql import (
    CUSTOMER_SALES_SQL,
    PRODUCT_QUALITY_SQL,
    PRODUCT_SALES_SQL,
    STORE_SALES_SQL,
    SUPPLIER_SALES_SQL,
)


def _top_n_sql(mart_sql: str, limit: int, measure: str, key: str, columns: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY {measure} DESC NULLS LAST, {key} NULLS LAST)::INTEGER
               AS position, {key}, {columns}
        FROM ({mart_sql}) QUALIFY position <= {limit}"""


TOP_TEN_PRODUCTS_SQL = _top_n_sql(
    PRODUCT_SALES_SQL,
    10,
    "total_quantity",
    "product_key",
    "product_name, product_category_name, total_quantity, revenue",
)
TOP_TEN_CUSTOMERS_SQL = _top_n_sql(
    CUSTOMER_SALES_SQL,
    10,
    "total_spent",
    "customer_key",
    "customer_email, total_spent, avg_check",
)
TOP_FIVE_STORES_SQL = _top_n_sql(
    STORE_SALES_SQL,
    5,
    "revenue",
    "store_key",
    "store_name, store_city, store_country, revenue, avg_check",
)
TOP_FIVE_SUPPLIERS_SQL = _top_n_sql(
    SUPPLIER_SALES_SQL,
    5,
    "revenue",
    "supplier_key",
    "supplier_name, supplier_country, revenue, avg_product_price",
)
TOP_TEN_RATED_PRODUCTS_SQL = _top_n_sql(
    PRODUCT_QUALITY_SQL,
    10,
    "avg_rating",
    "product_key",
    "product_name, product_category_name, avg_rating, total_reviews, rating_sales_correlation",
)


def _published_leaderboard_sql(
    name: str,
    mart_sql: str,
    limit: int,
    name_column: str,
    measure: str,
    secondary_measure: str,
) -> str:
    key = name_column.partition("_")[0] + "_key"
    return f"""(
        SELECT '{name}' AS board,
               row_number() OVER (ORDER BY ranked_value DESC, member_key, member_name, side_value)
                   ::INTEGER AS position, *
        FROM (SELECT coalesce({key}, 0) AS member_key, {name_column} AS member_name,
                     coalesce({measure}, 0)::DOUBLE AS ranked_value,
                     coalesce({secondary_measure}, 0)::DOUBLE AS side_value FROM ({mart_sql}))
        QUALIFY position <= {limit})"""


PUBLISHED_LEADERBOARDS_SQL = " UNION ALL ".join(
    _published_leaderboard_sql(*leaderboard)
    for leaderboard in (
        (
            "products",
            PRODUCT_SALES_SQL,
            10,
            "product_name",
            "total_quantity",
            "revenue",
        ),
        (
            "customers",
            CUSTOMER_SALES_SQL,
            10,
            "customer_email",
            "total_spent",
            "avg_check",
        ),
        ("stores", STORE_SALES_SQL, 5, "store_name", "revenue", "avg_check"),
        (
            "suppliers",
            SUPPLIER_SALES_SQL,
            5,
            "supplier_name",
            "revenue",
            "avg_product_price",
        ),
        (
            "rated_products",
            PRODUCT_QUALITY_SQL,
            10,
            "product_name",
            "avg_rating",
            "total_reviews",
        ),
    )
)
