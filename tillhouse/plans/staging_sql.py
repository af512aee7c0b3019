"""DuckDB queries for the typed landing table and its natural keys."""

from tillhouse.functions.duckdb_sql import (
    ENTITIES,
    parse_date,
    parse_decimal,
    parse_integer,
    build_keyed_sales_cte,
)

INTEGER_COLUMNS = """id customer_age product_quantity product_reviews sale_customer_id
    sale_seller_id sale_product_id sale_quantity""".split()
DATE_COLUMNS = ("sale_date", "product_release_date", "product_expiry_date")

_CAST_EXPRESSIONS = {
    **{name: parse_integer(name) for name in INTEGER_COLUMNS},
    **{name: parse_date(name) for name in DATE_COLUMNS},
    **{name: parse_decimal(name) for name in ("product_price", "sale_total_price")},
    **{
        name: parse_decimal(name, 18, 4)
        for name in ("product_weight", "product_rating")
    },
}

TYPED_SALES_SQL = f"""
    WITH {build_keyed_sales_cte()}
    SELECT * EXCLUDE ({", ".join(ENTITIES)})
             REPLACE ({", ".join(f"{expr} AS {name}" for name, expr in _CAST_EXPRESSIONS.items())})
    FROM sale"""

NATURAL_KEYS_SQL = f"""
    WITH {build_keyed_sales_cte()}
    SELECT source_row_id, {", ".join(f"{name} AS {name}_natural_key" for name in ENTITIES)}
    FROM sale"""
