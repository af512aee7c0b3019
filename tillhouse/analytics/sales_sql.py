"""DuckDB reference queries for the sales analytics."""

from tillhouse.functions.duckdb_sql import mean, total

_REVENUE_SQL = f"{total('sale_total_price', '0')} AS revenue"
_ITEMS_SOLD_SQL = "coalesce(sum(sale_quantity), 0)::BIGINT AS items_sold"

MONTHLY_TREND_SQL = f"""
    WITH months AS (
        SELECT date_trunc('month', sale_date) AS began, {_REVENUE_SQL},
               {mean("sale_total_price")} AS avg_order_value
        FROM wh_fact_sales WHERE sale_date IS NOT NULL GROUP BY ALL)
    SELECT year(began)::INTEGER AS sale_year, month(began)::INTEGER AS sale_month, revenue,
           avg_order_value,
           (SELECT revenue FROM months o WHERE o.began = m.began - INTERVAL 1 MONTH)
           AS previous_month_revenue,
           (SELECT revenue FROM months o WHERE o.began = m.began - INTERVAL 1 YEAR)
           AS previous_year_revenue,
           (SELECT {total("revenue")} FROM months o
            WHERE year(o.began) = year(m.began) AND o.began <= m.began) AS year_to_date_revenue
    FROM months m"""

CATEGORY_LEADERS_SQL = f"""
    SELECT product_category_name,
           row_number() OVER (category ORDER BY revenue DESC, product_key)::INTEGER AS position,
           product_key, product_name, items_sold, revenue,
           revenue / nullif(sum(revenue) OVER category, 0) AS revenue_share
    FROM (SELECT product_category_name, product_key, product_name, {_ITEMS_SOLD_SQL}, {_REVENUE_SQL}
          FROM wh_fact_sales JOIN wh_dim_product USING (product_key) GROUP BY ALL)
    WINDOW category AS (PARTITION BY product_category_name)
    QUALIFY position <= 10"""

STORE_ROLLUP_SQL = f"""
    SELECT ['store', 'city', 'country', 'total'][
               1 + bit_count(grouping(store_country, store_city, store_key))] AS level,
           store_country, store_city, store_key, count(*) AS sales_count,
           count(DISTINCT customer_key) AS customer_count, {_ITEMS_SOLD_SQL}, {_REVENUE_SQL}
    FROM wh_fact_sales LEFT JOIN wh_dim_store USING (store_key)
    GROUP BY ROLLUP (store_country, store_city, store_key)"""

SELLER_RANKING_SQL = f"""
    SELECT *, rank() OVER (store ORDER BY revenue DESC)::INTEGER AS revenue_rank,
           revenue / nullif(sum(revenue) OVER store, 0) AS revenue_share
    FROM (SELECT store_key, seller_key, seller_email, count(*) AS sales_count, {_REVENUE_SQL}
          FROM wh_fact_sales JOIN wh_dim_seller USING (seller_key)
          WHERE store_key IS NOT NULL GROUP BY ALL)
    WINDOW store AS (PARTITION BY store_key)"""

PET_PURCHASES_SQL = f"""
    SELECT *, sales_count / sum(sales_count) OVER (PARTITION BY pet_type_name) AS sales_share
    FROM (SELECT pet_type_name, pet_category_name, count(*) AS sales_count,
                 count(DISTINCT pet_key) AS pet_count, {_REVENUE_SQL}
          FROM wh_fact_sales JOIN wh_dim_pet USING (pet_key) JOIN wh_dim_product USING (product_key)
          GROUP BY ALL)"""
