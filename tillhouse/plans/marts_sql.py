"""DuckDB queries for the report marts."""

from tillhouse.functions.duckdb_sql import mean, total


def _coalesce_to_empty(*columns: str) -> str:
    return ", ".join(f"coalesce({name}, '') AS {name}" for name in columns)


_ITEMS = "sum(sale_quantity)::BIGINT"
_REVENUE = "sum(sale_total_price)::DOUBLE"
_AVERAGE = f"{mean('sale_total_price')}::DOUBLE"

PRODUCT_SALES_SQL = f"""
    SELECT product_key, {_coalesce_to_empty("product_name", "product_category_name", "brand_name")},
           count(*) AS sales_count, {_ITEMS} AS total_quantity, {_REVENUE} AS revenue,
           round(max(product_rating), 2)::DOUBLE AS avg_rating,
           coalesce(max(product_reviews), 0)::BIGINT AS product_reviews
    FROM wh_fact_sales LEFT JOIN wh_dim_product USING (product_key) GROUP BY ALL"""

CUSTOMER_SALES_SQL = f"""
    SELECT customer_key, {_coalesce_to_empty("customer_first_name", "customer_last_name")},
           {_coalesce_to_empty("customer_email", "customer_country")}, count(*) AS sales_count,
           {_ITEMS} AS items_bought, {_REVENUE} AS total_spent, {_AVERAGE} AS avg_check
    FROM wh_fact_sales LEFT JOIN wh_dim_customer USING (customer_key) GROUP BY ALL"""


def monthly_sales_sql(sales_relation: str, *extra_count_exprs: str) -> str:
    """Build the time mart query for any typed sales relation."""
    return f"""
        SELECT year(sale_date)::INTEGER AS sale_year, month(sale_date)::INTEGER AS sale_month,
               {", ".join(["count(*) AS sales_count", *extra_count_exprs])}, {_ITEMS} AS items_sold,
               {_REVENUE} AS revenue, {_AVERAGE} AS avg_order_value
        FROM {sales_relation} GROUP BY ALL"""


TIME_SALES_SQL = monthly_sales_sql("wh_fact_sales")

STORE_SALES_SQL = f"""
    SELECT store_key, {_coalesce_to_empty("store_name", "store_city", "store_country")},
           count(*) AS sales_count, {_ITEMS} AS items_sold, {_REVENUE} AS revenue,
           {_AVERAGE} AS avg_check
    FROM wh_fact_sales LEFT JOIN wh_dim_store USING (store_key) GROUP BY ALL"""

SUPPLIER_SALES_SQL = f"""
    SELECT supplier_key, {_coalesce_to_empty("supplier_name", "supplier_country")}, count(*) AS sales_count,
           {_ITEMS} AS items_sold, {_REVENUE} AS revenue,
           {mean("product_price")}::DOUBLE AS avg_product_price
    FROM wh_fact_sales
    LEFT JOIN wh_dim_supplier USING (supplier_key) LEFT JOIN wh_dim_product USING (product_key)
    GROUP BY ALL"""

PRODUCT_QUALITY_SQL = f"""
    WITH product AS (
        SELECT product_key, {_coalesce_to_empty("product_name", "product_category_name")},
               product_rating::DOUBLE AS avg_rating, product_reviews::BIGINT AS total_reviews,
               count(sale_key) AS sales_count, coalesce({_ITEMS}, 0) AS items_sold,
               coalesce({_REVENUE}, 0) AS revenue
        FROM wh_dim_product LEFT JOIN wh_fact_sales USING (product_key) GROUP BY ALL)
    SELECT *, (SELECT coalesce(nullif(corr(coalesce(avg_rating, 0), items_sold), 'NaN'), 0)
               FROM product) AS rating_sales_correlation
    FROM product"""


def _control_totals(
    mart_name: str, query: str, items: str = "items_sold", money: str = "revenue"
) -> str:
    return f"""
        SELECT 'report_{mart_name}' AS mart_name, count(*) AS row_count,
               coalesce(sum(sales_count), 0)::BIGINT AS sales_count,
               coalesce(sum({items}), 0)::BIGINT AS total_quantity,
               {total(f"{money}::DECIMAL(28, 2)", "0")}::DOUBLE AS revenue
        FROM ({query})"""


CONTROL_TOTALS_SQL = " UNION ALL ".join(
    [
        _control_totals("product_sales", PRODUCT_SALES_SQL, items="total_quantity"),
        _control_totals(
            "customer_sales", CUSTOMER_SALES_SQL, "items_bought", "total_spent"
        ),
        _control_totals("time_sales", TIME_SALES_SQL),
        _control_totals("store_sales", STORE_SALES_SQL),
        _control_totals("supplier_sales", SUPPLIER_SALES_SQL),
        _control_totals("product_quality", PRODUCT_QUALITY_SQL),
    ]
)
