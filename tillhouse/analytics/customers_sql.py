"""DuckDB reference queries for the customer analytics."""

from tillhouse.functions.duckdb_sql import total

COHORT_RETENTION_SQL = f"""
    WITH sale AS (
        FROM wh_fact_sales WHERE customer_key IS NOT NULL AND sale_date IS NOT NULL),
    cohort AS (
        SELECT customer_key, date_trunc('month', min(sale_date))::DATE AS cohort_month,
               count(*) OVER (PARTITION BY date_trunc('month', min(sale_date))) AS cohort_size
        FROM sale GROUP BY customer_key)
    SELECT cohort_month, datediff('month', cohort_month, sale_date)::INTEGER AS months_since,
           cohort_size, count(DISTINCT customer_key) AS active_customers,
           active_customers / cohort_size AS retention, {total("sale_total_price", "0")} AS revenue
    FROM sale JOIN cohort USING (customer_key) GROUP BY 1, 2, 3"""

BOUGHT_TOGETHER_SQL = """
    WITH item AS (
        SELECT *, count(*) OVER (PARTITION BY product_key) AS baskets
        FROM (SELECT DISTINCT (customer_key, store_key, sale_date) AS basket, product_key
              FROM wh_fact_sales
              WHERE sale_quantity > 0 AND customer_key IS NOT NULL AND store_key IS NOT NULL
                AND sale_date IS NOT NULL AND product_key IS NOT NULL))
    SELECT a.product_key AS product_key_a, b.product_key AS product_key_b,
           count(*) AS pair_baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
           count(*) * (SELECT count(DISTINCT basket) FROM item) / (a.baskets * b.baskets) AS lift
    FROM item a JOIN item b ON a.basket = b.basket AND a.product_key < b.product_key
    GROUP BY 1, 2, 4, 5 HAVING count(*) >= 2"""
