"""DuckDB reference query for the wide sales table."""

WIDE_SALES_SQL = """
    SELECT sale_key, sale_date, year(sale_date)::INTEGER AS sale_year,
           month(sale_date)::INTEGER AS sale_month, sale_quantity, sale_total_price,
           customer_email, customer_country, seller_email, product_name, product_category_name,
           pet_category_name, brand_name, product_price, store_name, store_city, store_country,
           supplier_name, supplier_country, pet_name, pet_type_name
    FROM wh_fact_sales
    LEFT JOIN wh_dim_customer USING (customer_key)
    LEFT JOIN wh_dim_seller USING (seller_key)
    LEFT JOIN wh_dim_product USING (product_key)
    LEFT JOIN wh_dim_store USING (store_key)
    LEFT JOIN wh_dim_supplier USING (supplier_key)
    LEFT JOIN wh_dim_pet USING (pet_key)"""
