"""DuckDB query for the outcome of each delivered row under strict type validation."""

from tillhouse.functions.duckdb_sql import (
    ENTITIES,
    SNOWFLAKE_ENTITIES,
    parse_decimal,
    parse_integer,
    build_keyed_sales_cte,
)
from tillhouse.quality.landing_sql import STRICT_TYPES

_ALL_ROWS = """(
    FROM raw_sales
    UNION ALL SELECT DISTINCT * EXCLUDE (landed_at) FROM raw_sales_feed
              WHERE source_row_id NOT IN (SELECT source_row_id FROM raw_sales))"""

_BAD_COLUMNS = ", ".join(
    f"CASE WHEN {name} IS NOT NULL AND {cast_expr} IS NULL THEN '{name}' END"
    for name, (cast_expr, _) in sorted(STRICT_TYPES.items())
)

_NEW_MEMBERS = " + ".join(
    f"""(source_row_id IN (
        SELECT min(source_row_id) FROM judged
        WHERE outcome <> 'refused' AND {ENTITIES[entity][0]} IS NOT NULL
        GROUP BY {entity} HAVING bool_and(outcome = 'loaded')))::INTEGER"""
    for entity in (*SNOWFLAKE_ENTITIES, "supplier")
)

DELIVERY_OUTCOMES_SQL = f"""
    WITH {build_keyed_sales_cte(_ALL_ROWS)},
    judged AS (
        SELECT *, concat_ws(',', {_BAD_COLUMNS}) AS faults,
               CASE WHEN source_row_id IN (SELECT source_row_id FROM raw_sales) THEN 'known'
                    WHEN faults <> '' THEN 'refused' ELSE 'loaded' END AS outcome
        FROM sale)
    SELECT source_row_id, outcome, CASE WHEN outcome = 'refused' THEN faults END AS bad_columns,
           {_NEW_MEMBERS} AS new_members,
           CASE WHEN outcome <> 'refused' THEN {parse_integer("sale_quantity")} END AS sale_quantity,
           CASE WHEN outcome <> 'refused' THEN {parse_decimal("sale_total_price", 12)} END
               AS sale_total_price
    FROM judged WHERE source_row_id IN (SELECT source_row_id FROM raw_sales_feed)"""
