"""DuckDB reference query for the customer address history."""

from tillhouse.functions.duckdb_sql import parse_date, build_keyed_sales_cte

ADDRESS_HISTORY_SQL = f"""
    WITH {build_keyed_sales_cte()},
    daily AS (
        SELECT customer, {parse_date("sale_date")} AS sold_on, customer_country, customer_postal_code
        FROM sale WHERE customer_email IS NOT NULL AND sold_on IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer, sold_on ORDER BY source_row_id DESC) = 1),
    changed AS (
        SELECT * FROM daily WINDOW w AS (PARTITION BY customer ORDER BY sold_on)
        QUALIFY row_number() OVER w = 1
             OR customer_country IS DISTINCT FROM lag(customer_country) OVER w
             OR customer_postal_code IS DISTINCT FROM lag(customer_postal_code) OVER w)
    SELECT customer AS customer_natural_key, (row_number() OVER w)::INTEGER AS version_no,
           customer_country, customer_postal_code, sold_on AS valid_from,
           lead(sold_on) OVER w AS valid_to
    FROM changed WINDOW w AS (PARTITION BY customer ORDER BY sold_on)"""
