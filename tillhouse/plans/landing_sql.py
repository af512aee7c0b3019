"""DuckDB reference queries for the CSV jobs and the pipelines that start with them."""

from tillhouse.functions.duckdb_sql import (
    SNOWFLAKE_ENTITIES,
    parse_date,
    parse_decimal,
    build_fact_quality_sql,
    build_keyed_sales_cte,
    member_key_or_null,
    total,
)

FIELDS = """id customer_first_name customer_last_name customer_age customer_email customer_country
    customer_postal_code customer_pet_type customer_pet_name customer_pet_breed seller_first_name
    seller_last_name seller_email seller_country seller_postal_code product_name product_category
    product_price product_quantity sale_date sale_customer_id sale_seller_id sale_product_id
    sale_quantity sale_total_price store_name store_location store_city store_state store_country
    store_phone store_email pet_category product_weight product_color product_size product_brand
    product_material product_description product_rating product_reviews product_release_date
    product_expiry_date supplier_name supplier_contact supplier_email supplier_phone
    supplier_address supplier_city supplier_country""".split()

# Splitting a record on quotes puts quoted text at even (1-based) indexes. An empty part between
# two of them is an escaped quote. chr(1) marks field delimiters and chr(2) marks a quoted field.
_RECORDS_CTE = """
    quoted AS (
        SELECT *, coalesce(sum(len(string_split(line_text, '"')) - 1) OVER (
            PARTITION BY file_no ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 1 AS inside
        FROM csv_lines),
    numbered AS (
        SELECT *, count(*) FILTER (NOT inside) OVER (PARTITION BY file_no ORDER BY line_no) AS n
        FROM quoted),
    glued AS (
        SELECT file_no, n, min(line_no) AS first_line,
               string_split(string_agg(line_text, chr(10) ORDER BY line_no), '"') AS parts
        FROM numbered WHERE n > 1 GROUP BY ALL),
    record AS (
        SELECT file_no, n, first_line,
               string_split(array_to_string([
                   CASE WHEN i % 2 = 0 THEN chr(2) || part
                        WHEN part = '' AND i > 1 AND i < len(parts) THEN '"'
                        ELSE replace(part, ',', chr(1)) END
                   FOR part, i IN parts], ''), chr(1)) AS fields,
               len(parts) % 2 = 0 OR len(fields) <> 50 AS is_bad
        FROM glued)"""

_VALUES = ", ".join(
    f"replace(nullif(fields[{index}], ''), chr(2), '') AS {name}"
    for index, name in enumerate(FIELDS, start=1)
)

LANDED_CTE = f"""{_RECORDS_CTE},
    landed AS (
        SELECT row_number() OVER (ORDER BY file_no, n) AS source_row_id, file_no, {_VALUES}
        FROM record WHERE file_no NOT IN (SELECT file_no FROM record WHERE is_bad))"""

LANDING_TABLE_SQL = f"WITH {LANDED_CTE} SELECT * FROM landed"

FILE_AUDIT_SQL = f"""
    WITH {_RECORDS_CTE},
    file AS (
        SELECT file_no, arg_min(file_name, line_no) AS file_name,
               lower(arg_min(line_text, line_no)) AS opening
        FROM csv_lines GROUP BY ALL)
    SELECT file_no, file_name, count(n) AS data_records, count(*) FILTER (is_bad) AS bad_records,
           min(first_line) FILTER (is_bad) AS first_bad_line,
           CASE WHEN starts_with(opening, '<!doctype') OR starts_with(opening, '<html') THEN 'html'
                WHEN bad_records > 0 THEN 'malformed'
                WHEN data_records = 0 THEN 'empty' ELSE 'ok' END AS status
    FROM file LEFT JOIN record USING (file_no)
    GROUP BY file_no, file_name, opening"""

_SNOWFLAKE_REVENUE = f"{total(parse_decimal('sale_total_price', 12), '0')} AS revenue"

SNOWFLAKE_CHAIN_CHECK_SQL = f"""
    WITH {LANDED_CTE}, {build_keyed_sales_cte("landed")} {build_fact_quality_sql(SNOWFLAKE_ENTITIES, _SNOWFLAKE_REVENUE)}"""


def _mart_totals(mart_name: str, group_key: str, condition: str = "true") -> str:
    return f"""
        SELECT 'report_{mart_name}' AS mart_name, count(DISTINCT coalesce({group_key}, '')) AS row_count,
               count(*) AS sales_count, {total("amount", "0")}::DOUBLE AS revenue
        FROM fact WHERE {condition}"""


REPORT_CHAIN_TOTALS_SQL = f"""
    WITH {LANDED_CTE}, {build_keyed_sales_cte("landed")},
    fact AS (
        SELECT {member_key_or_null("star_product")} AS product, {member_key_or_null("customer")} AS customer,
               {member_key_or_null("store")} AS store, {member_key_or_null("supplier")} AS supplier,
               strftime({parse_date("sale_date")}, '%Y-%m') AS month,
               {parse_decimal("sale_total_price")} AS amount
        FROM sale)
    {_mart_totals("product_sales", "product")}
    UNION ALL {_mart_totals("customer_sales", "customer")}
    UNION ALL {_mart_totals("store_sales", "store")}
    UNION ALL {_mart_totals("supplier_sales", "supplier")}
    UNION ALL {_mart_totals("time_sales", "month")}
    UNION ALL {_mart_totals("product_quality", "product", "product IS NOT NULL")}"""
