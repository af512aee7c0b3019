"""DuckDB reference queries for the incremental loads."""

from tillhouse.functions.duckdb_sql import (
    STAR_ENTITIES,
    parse_date,
    parse_decimal,
    parse_integer,
    build_keyed_sales_cte,
    lowest_key,
    build_members_subquery,
    strip_model_prefix,
)
from tillhouse.plans.marts_sql import monthly_sales_sql
from tillhouse.plans.snowflake_sql import build_row_counts_sql
from tillhouse.plans.star_sql import CUSTOMER_ATTRIBUTES, SALE_MEASURES


def _feed_anti_join(table: str) -> str:
    return f"""(SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_sales_feed
                WHERE source_row_id NOT IN (SELECT source_row_id FROM {table}))"""


def _new_members(entity: str, order_by: str = "source_row_id") -> str:
    """Build a subquery of members missing from the dimension, with surrogate key ``new_key``."""
    name = strip_model_prefix(entity)
    return f"""(
        SELECT *, (SELECT coalesce(max({name}_key), 0) FROM wh_dim_{name})
                  + row_number() OVER (ORDER BY {entity}) AS new_key
        FROM {build_members_subquery(entity, order_by)}
        WHERE {entity} NOT IN (SELECT {name}_natural_key FROM wh_dim_{name}))"""


def _merged_dimension(entity: str) -> str:
    name = strip_model_prefix(entity)
    return f"""(SELECT {name}_key, {name}_natural_key FROM wh_dim_{name}
                UNION ALL SELECT new_key, {entity} FROM {_new_members(entity)})"""


SNOWFLAKE_INCREMENTAL_LOAD_SQL = f"""
    SELECT table_name, earlier.row_count AS rows_before,
           later.row_count - earlier.row_count AS rows_inserted, later.row_count AS rows_after
    FROM ({build_row_counts_sql("raw_sales")}) earlier
    JOIN ({build_row_counts_sql(f"(FROM raw_sales UNION ALL {_feed_anti_join('raw_sales')})")}) later
    USING (table_name)"""

APPENDED_FACTS_SQL = f"""
    WITH {build_keyed_sales_cte(_feed_anti_join("wh_fact_sales"))}
    SELECT (SELECT coalesce(max(sale_key), 0) FROM wh_fact_sales)
           + row_number() OVER (ORDER BY source_row_id) AS sale_key,
           source_row_id, {parse_integer("id")}::BIGINT AS source_sale_id,
           {parse_date("sale_date")} AS sale_date,
           {", ".join(lowest_key(entity, _merged_dimension(entity)) for entity in STAR_ENTITIES)},
           {SALE_MEASURES}
    FROM sale"""

MERGED_CUSTOMERS_SQL = f"""
    WITH {build_keyed_sales_cte()}
    SELECT *, false AS is_new FROM wh_dim_customer
    UNION ALL SELECT new_key, customer, {CUSTOMER_ATTRIBUTES}, true
              FROM {_new_members("customer")}"""

_REVIEWS = f"""{parse_decimal("product_rating", 18, 4)} AS rating,
    {parse_integer("product_reviews")} AS reviews"""

UPSERTED_RATINGS_SQL = f"""
    WITH {build_keyed_sales_cte("raw_sales_feed")},
    latest AS (
        SELECT star_product, {_REVIEWS} FROM {build_members_subquery("star_product", "source_row_id DESC")})
    SELECT product_key, product_natural_key, coalesce(rating, p.product_rating) AS product_rating,
           coalesce(reviews, p.product_reviews) AS product_reviews,
           CASE WHEN (rating IS NOT NULL AND rating IS DISTINCT FROM p.product_rating)
                  OR (reviews IS NOT NULL AND reviews IS DISTINCT FROM p.product_reviews)
                THEN 'updated' ELSE 'unchanged' END AS action
    FROM wh_dim_product p LEFT JOIN latest ON star_product = product_natural_key
    UNION ALL SELECT new_key, star_product, {_REVIEWS}, 'inserted'
              FROM {_new_members("star_product", "source_row_id DESC")}"""

REFRESHED_TIME_MART_SQL = f"""
    WITH {build_keyed_sales_cte(_feed_anti_join("wh_fact_sales"))},
    together AS (
        SELECT sale_date, sale_quantity, sale_total_price, false AS is_new FROM wh_fact_sales
        UNION ALL SELECT {parse_date("sale_date")}, {SALE_MEASURES}, true FROM sale)
    {monthly_sales_sql("together", "count(*) FILTER (is_new) AS new_sales")}"""
