"""DuckDB reference query for the regression of items sold on product rating."""

RATING_SALES_LINES_SQL = """
    SELECT product_category_name, count(*) AS product_count,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END
           AS correlation
    FROM (SELECT product_key, product_category_name, product_rating AS x,
                 coalesce(sum(sale_quantity), 0) AS y
          FROM wh_dim_product LEFT JOIN wh_fact_sales USING (product_key)
          WHERE product_rating IS NOT NULL GROUP BY ALL)
    GROUP BY ALL"""
