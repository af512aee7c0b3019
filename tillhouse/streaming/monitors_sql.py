"""DuckDB queries for the monitoring tables after the entire feed has been processed."""

from tillhouse.functions.duckdb_sql import (
    ENTITIES,
    STAR_ENTITIES,
    parse_date,
    build_keyed_sales_cte,
    strip_model_prefix,
)
from tillhouse.plans.marts_sql import monthly_sales_sql
from tillhouse.plans.star_sql import SALE_MEASURES

_SALES = build_keyed_sales_cte("(SELECT DISTINCT * FROM raw_sales_feed)")

TIME_SALES_SQL = f"""
    WITH {_SALES}, typed AS (SELECT {parse_date("sale_date")} AS sale_date, {SALE_MEASURES} FROM sale)
    {monthly_sales_sql("typed")}"""

_MISSING_COUNTS = ", ".join(
    f"count(*) - count({ENTITIES[entity][0]}) AS missing_{strip_model_prefix(entity)}"
    for entity in STAR_ENTITIES
)

LOAD_QUALITY_SQL = f"""
    WITH {_SALES}
    SELECT landed_day, sum(copies)::BIGINT AS received_rows, count(*) AS distinct_rows,
           count(*) - count({parse_date("sale_date")}) AS undated_rows,
           count(*) FILTER ({parse_date("sale_date")} < landed_day) AS late_rows, {_MISSING_COUNTS}
    FROM sale
    JOIN (SELECT source_row_id, landed_at::DATE AS landed_day, count(*) AS copies
          FROM raw_sales_feed GROUP BY ALL) USING (source_row_id)
    GROUP BY ALL"""
