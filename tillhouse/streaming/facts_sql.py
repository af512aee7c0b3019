"""DuckDB query for the fact table after the entire feed has been processed."""

from tillhouse.functions.duckdb_sql import (
    STAR_ENTITIES,
    parse_date,
    build_keyed_sales_cte,
    lowest_key,
)
from tillhouse.plans.star_sql import SALE_MEASURES, UNIT_PRICE

ARRIVED_SALES_SQL = f"""
    WITH {build_keyed_sales_cte("(SELECT DISTINCT * FROM raw_sales_feed)")}
    SELECT source_row_id, {parse_date("sale_date")} AS sale_date,
           {", ".join(map(lowest_key, STAR_ENTITIES))}, {SALE_MEASURES}, {UNIT_PRICE}
    FROM sale"""
