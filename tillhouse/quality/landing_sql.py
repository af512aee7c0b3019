"""DuckDB queries for the landing table's data quality reports."""

from tillhouse.functions.duckdb_sql import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_date,
    parse_decimal,
    parse_integer,
    build_keyed_sales_cte,
)
from tillhouse.plans.landing_sql import FIELDS
from tillhouse.plans.staging_sql import DATE_COLUMNS, INTEGER_COLUMNS

STRICT_TYPES = {
    **{name: (parse_integer(name), INTEGER_PATTERN) for name in INTEGER_COLUMNS},
    **{name: (parse_date(name), "") for name in DATE_COLUMNS},
    **{
        name: (parse_decimal(name, 12), DECIMAL_PATTERN)
        for name in ("product_price", "product_weight", "sale_total_price")
    },
    "product_rating": (parse_decimal("product_rating", 3, 1), DECIMAL_PATTERN),
}

REJECTED_VALUES_SQL = f"WITH {build_keyed_sales_cte()} " + " UNION ALL ".join(
    f"""SELECT source_row_id, '{name}' AS column_name, {name} AS bad_value,
               if(regexp_full_match({name}, '{numeric_pattern}'), 'oversized', 'unreadable') AS reason
        FROM sale WHERE {name} IS NOT NULL AND {cast_expr} IS NULL"""
    for name, (cast_expr, numeric_pattern) in STRICT_TYPES.items()
)

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count,
               count(*) - count(text) AS null_count, count(text) - count(value) AS blank_count,
               count(*) FILTER (value <> text) AS padded_count,
               count(DISTINCT value) AS distinct_count,
               count(DISTINCT lower(value)) AS distinct_ignoring_case,
               max(length(value))::INTEGER AS max_length
        FROM (SELECT {name} AS text, nullif(trim({name}, ' '), '') AS value FROM raw_sales)"""
    for name in FIELDS
)


def _build_conflicts_sql(
    entity_name: str, key_column: str, required_column: str, attribute: str
) -> str:
    return f"""
        SELECT '{entity_name}' AS entity, natural_key, '{attribute}' AS attribute,
               count(DISTINCT [value]) AS distinct_values, kept_value,
               count(*) FILTER (value IS DISTINCT FROM kept_value) AS differing_rows
        FROM (SELECT {key_column} AS natural_key, {attribute} AS value,
                     first_value({attribute}) OVER (PARTITION BY {key_column} ORDER BY source_row_id)
                     AS kept_value
              FROM sale WHERE {required_column} IS NOT NULL)
        GROUP BY ALL HAVING differing_rows > 0"""


ATTRIBUTE_CONFLICTS_SQL = f"WITH {build_keyed_sales_cte()} " + " UNION ALL ".join(
    [
        *(
            _build_conflicts_sql(
                "customer", "customer", "customer_email", f"customer_{attribute}"
            )
            for attribute in (
                "first_name",
                "last_name",
                "age",
                "country",
                "postal_code",
            )
        ),
        _build_conflicts_sql(
            "product", "star_product", "product_name", "product_rating"
        ),
        _build_conflicts_sql(
            "product", "star_product", "product_name", "product_reviews"
        ),
    ]
)

DUPLICATE_ROWS_SQL = f"""
    SELECT source_row_id, min(source_row_id) OVER copies AS first_source_row_id,
           count(*) OVER copies AS copy_count
    FROM raw_sales WINDOW copies AS (PARTITION BY {", ".join(FIELDS)})
    QUALIFY source_row_id > first_source_row_id"""

RARE_SPELLINGS_SQL = f"""
    WITH {build_keyed_sales_cte()},
    mention(table_name, spelling) AS (
        SELECT 'dim_country',
               unnest([customer_country, seller_country, store_country, supplier_country])
        FROM sale
        UNION ALL SELECT 'dim_pet_type', customer_pet_type FROM sale
        UNION ALL SELECT 'dim_product_category', product_category FROM sale
        UNION ALL SELECT 'dim_pet_category', pet_category FROM sale
        UNION ALL SELECT 'dim_brand', product_brand FROM sale)
    SELECT *, first_value(spelling) OVER alike AS usual_spelling,
           first_value(mentions) OVER alike AS usual_mentions
    FROM (SELECT *, count(*) AS mentions FROM mention WHERE spelling IS NOT NULL GROUP BY ALL)
    WINDOW alike AS (PARTITION BY table_name, lower(spelling) ORDER BY mentions DESC, spelling)
    QUALIFY spelling <> usual_spelling"""
