"""DuckDB query for the streamed customer dimension, with keys assigned as in a single batch."""

from tillhouse.functions.duckdb_sql import build_keyed_sales_cte, build_members_subquery
from tillhouse.plans.star_sql import CUSTOMER_ATTRIBUTES

CURRENT_CUSTOMERS_SQL = f"""
    WITH {build_keyed_sales_cte("raw_sales_feed")}
    SELECT n AS customer_key, customer AS customer_natural_key, {CUSTOMER_ATTRIBUTES}
    FROM {build_members_subquery("customer")}"""
