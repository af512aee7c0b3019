"""DuckDB queries for the snowflake schema revenue reports."""

from tillhouse.functions.duckdb_sql import (
    parse_decimal,
    parse_integer,
    build_keyed_sales_cte,
    build_members_subquery,
    total,
)


def build_sales_aggregate_sql(
    entity: str,
    group_columns: str,
    where: str = "true",
    items: str = "items_sold",
    precision: int = 12,
) -> str:
    """Build a query that joins sales to dimension ``m`` and aggregates by its attributes."""
    return f"""
        SELECT {group_columns}, count(*) AS sales_count,
               sum({parse_integer("sale.sale_quantity")})::BIGINT AS {items},
               {total(parse_decimal("sale.sale_total_price", precision))} AS revenue
        FROM sale JOIN {build_members_subquery(entity)} m USING ({entity})
        WHERE {where} GROUP BY ALL"""


CATEGORY_COLUMNS = (
    "m.product_category AS product_category_name, m.pet_category AS pet_category_name"
)

_COUNTRY_REVENUE_SQL = build_sales_aggregate_sql(
    "store", "m.store_country AS country_name", "m.store_country IS NOT NULL"
)
_BRAND_REVENUE_SQL = build_sales_aggregate_sql(
    "snowflake_product", "m.product_brand AS brand_name", "m.product_brand IS NOT NULL"
)
_CATEGORY_REVENUE_SQL = build_sales_aggregate_sql("snowflake_product", CATEGORY_COLUMNS)

REVENUE_BY_STORE_COUNTRY_SQL = f"WITH {build_keyed_sales_cte()} {_COUNTRY_REVENUE_SQL}"
REVENUE_BY_BRAND_SQL = f"WITH {build_keyed_sales_cte()} {_BRAND_REVENUE_SQL}"
REVENUE_BY_CATEGORY_SQL = f"WITH {build_keyed_sales_cte()} {_CATEGORY_REVENUE_SQL}"

REVENUE_BY_PET_TYPE_SQL = f"WITH {build_keyed_sales_cte()}" + build_sales_aggregate_sql(
    "pet", "m.customer_pet_type AS pet_type_name", "m.customer_pet_type IS NOT NULL"
)

TOP_CUSTOMERS_SQL = f"WITH {build_keyed_sales_cte()}" + build_sales_aggregate_sql(
    "customer",
    "m.customer_email, m.customer_first_name, m.customer_last_name, m.customer_country",
    items="items_bought",
)

TOP_TEN_LISTS_SQL = f"""
    WITH {build_keyed_sales_cte()},
    listed(list_name, group_name, pet_category_name, sales_count, items_sold, revenue) AS (
        SELECT 'category', * FROM ({_CATEGORY_REVENUE_SQL})
        UNION ALL SELECT 'brand', brand_name, NULL, * EXCLUDE (brand_name) FROM ({_BRAND_REVENUE_SQL})
        UNION ALL SELECT 'store_country', country_name, NULL, * EXCLUDE (country_name)
                  FROM ({_COUNTRY_REVENUE_SQL}))
    SELECT list_name,
           row_number() OVER (PARTITION BY list_name ORDER BY revenue DESC NULLS FIRST,
               group_name NULLS LAST, pet_category_name NULLS LAST)::INTEGER AS position,
           * EXCLUDE (list_name)
    FROM listed QUALIFY position <= 10"""
