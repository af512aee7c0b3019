"""DuckDB reference queries for the duplicate groups, using brute-force graph reachability."""

from tillhouse.functions.duckdb_sql import (
    parse_integer,
    build_keyed_sales_cte,
    build_members_subquery,
)


def _build_grouping_ctes(entity: str, *match_exprs: str) -> str:
    """Build CTEs ending in ``grouped``: each member's first row and smallest reachable key."""
    edges_sql = " UNION ".join(
        f"""SELECT {entity} AS a, min({entity}) OVER (PARTITION BY {match_expr}) AS b
            FROM member WHERE {match_expr} IS NOT NULL""" for match_expr in match_exprs
    )
    return f"""RECURSIVE {build_keyed_sales_cte()},
        member AS {build_members_subquery(entity)},
        spoke AS ({edges_sql}),
        edge AS (SELECT a, b FROM spoke UNION SELECT b, a FROM spoke),
        reach(origin, node) AS (
            SELECT {entity}, {entity} FROM member
            UNION SELECT origin, b FROM reach JOIN edge ON a = node AND b > origin),
        grouped AS (
            FROM member
            JOIN (SELECT node, min(origin) AS group_natural_key FROM reach GROUP BY ALL)
              ON node = {entity})"""


CUSTOMER_GROUPS_SQL = f"""
    WITH {_build_grouping_ctes("customer", "lower(customer_email)", parse_integer("sale_customer_id"))}
    SELECT customer AS customer_natural_key, group_natural_key,
           count(*) OVER (PARTITION BY group_natural_key) AS group_size
    FROM grouped"""

_NAME_PHONE_KEY_SQL = (
    "lower(length(supplier_name) || ':' || supplier_name || supplier_phone)"
)

SUPPLIER_GROUPS_SQL = f"""
    WITH {_build_grouping_ctes("supplier", "lower(supplier_email)", _NAME_PHONE_KEY_SQL)}
    SELECT group_natural_key, arg_min(supplier_name, source_row_id) AS supplier_name,
           count(*) AS member_count, sum(sales)::BIGINT AS sales_count
    FROM grouped JOIN (SELECT supplier, count(*) AS sales FROM sale GROUP BY ALL) USING (supplier)
    GROUP BY ALL"""
