"""DuckDB query that reconciles the star and snowflake schemas."""

from tillhouse.functions.duckdb_sql import build_keyed_sales_cte
from tillhouse.plans.revenue_sql import CATEGORY_COLUMNS, build_sales_aggregate_sql

CATEGORY_DIFFERENCES_SQL = f"""
    WITH {build_keyed_sales_cte()}
    SELECT coalesce(a.product_category_name, b.product_category_name) AS product_category_name,
           coalesce(a.pet_category_name, b.pet_category_name) AS pet_category_name,
           coalesce(a.sales_count, 0) AS star_sales, coalesce(b.sales_count, 0) AS snowflake_sales,
           coalesce(a.revenue, 0) AS star_revenue, coalesce(b.revenue, 0) AS snowflake_revenue,
           star_sales = snowflake_sales AND star_revenue = snowflake_revenue AS agrees
    FROM ({build_sales_aggregate_sql("star_product", CATEGORY_COLUMNS, precision=18)}) a
    FULL JOIN ({build_sales_aggregate_sql("snowflake_product", CATEGORY_COLUMNS)}) b
      ON a.product_category_name IS NOT DISTINCT FROM b.product_category_name
     AND a.pet_category_name IS NOT DISTINCT FROM b.pet_category_name"""
