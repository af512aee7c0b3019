"""DuckDB queries for the expected contents of the star schema's tables and views."""

from tillhouse.functions.duckdb_sql import (
    STAR_ENTITIES,
    STORE_KEY_COLUMNS,
    SUPPLIER_KEY_COLUMNS,
    parse_date,
    parse_decimal,
    build_fact_quality_sql,
    parse_integer,
    build_keyed_sales_cte,
    mean,
    build_members_subquery,
    divide_to_cents,
    strip_model_prefix,
    total,
)

CUSTOMER_ATTRIBUTES = f"""{parse_integer("sale_customer_id")} AS source_customer_id, customer_first_name,
    customer_last_name, customer_email, {parse_integer("customer_age")} AS customer_age,
    customer_country, customer_postal_code"""

SALE_MEASURES = f"""{parse_integer("sale_quantity")} AS sale_quantity,
    {parse_decimal("sale_total_price")} AS sale_total_price"""

UNIT_PRICE = f"""{divide_to_cents(parse_decimal("sale.sale_total_price"), parse_integer("sale.sale_quantity"))}
    AS sale_unit_price"""


def _build_dimension_sql(entity: str, attributes: str) -> str:
    name = strip_model_prefix(entity)
    return f"""WITH {build_keyed_sales_cte()}
        SELECT n AS {name}_key, {entity} AS {name}_natural_key, {attributes}
        FROM {build_members_subquery(entity)}"""


CUSTOMERS_SQL = _build_dimension_sql("customer", CUSTOMER_ATTRIBUTES)

SELLERS_SQL = _build_dimension_sql(
    "star_seller",
    f"""{parse_integer("sale_seller_id")} AS source_seller_id, seller_first_name, seller_last_name,
    seller_email, seller_country, seller_postal_code""",
)

STORES_SQL = _build_dimension_sql("store", ", ".join(STORE_KEY_COLUMNS.split()))

SUPPLIERS_SQL = _build_dimension_sql(
    "supplier", ", ".join(SUPPLIER_KEY_COLUMNS.split())
)

PRODUCTS_SQL = _build_dimension_sql(
    "star_product",
    f"""{parse_integer("sale_product_id")} AS source_product_id, product_name,
    product_category AS product_category_name, pet_category AS pet_category_name,
    product_brand AS brand_name, {parse_decimal("product_price")} AS product_price,
    {parse_integer("product_quantity")} AS product_quantity,
    {parse_decimal("product_weight", 18, 4)} AS product_weight, product_color, product_size,
    product_material, product_description, {parse_decimal("product_rating", 18, 4)} AS product_rating,
    {parse_integer("product_reviews")} AS product_reviews,
    {parse_date("product_release_date")} AS product_release_date,
    {parse_date("product_expiry_date")} AS product_expiry_date""",
)

PETS_SQL = _build_dimension_sql(
    "pet",
    "customer_pet_name AS pet_name, customer_pet_type AS pet_type_name, "
    "customer_pet_breed AS pet_breed",
)

_KEY_JOINS = " ".join(
    f"LEFT JOIN (SELECT {entity}, n AS {strip_model_prefix(entity)}_key FROM {build_members_subquery(entity)}) USING ({entity})"
    for entity in STAR_ENTITIES
)

SALES_FACT_SQL = f"""
    WITH {build_keyed_sales_cte()}
    SELECT row_number() OVER (ORDER BY source_row_id) AS sale_key, source_row_id,
           {parse_integer("id")} AS source_sale_id, {parse_date("sale_date")} AS sale_date, customer_key,
           seller_key, product_key, store_key, supplier_key, pet_key, {SALE_MEASURES}, {UNIT_PRICE}
    FROM sale {_KEY_JOINS}"""

FACT_QUALITY_SQL = (
    f"WITH {build_keyed_sales_cte()} {build_fact_quality_sql(STAR_ENTITIES)}"
)

_DIMENSION_ROW_COUNTS = " ".join(
    f"UNION ALL SELECT 'dim_{strip_model_prefix(entity)}', count(*) FROM {build_members_subquery(entity)}"
    for entity in STAR_ENTITIES
)

ROW_COUNTS_SQL = f"""
    WITH {build_keyed_sales_cte()}
    SELECT 'raw_sales' AS table_name, count(*) AS row_count FROM sale
    UNION ALL SELECT 'fact_sales', count(*) FROM sale {_DIMENSION_ROW_COUNTS}"""

TOP_PRODUCTS_SQL = f"""
    SELECT product_name, product_category_name, brand_name,
           sum(sale_quantity)::BIGINT AS total_quantity, {total("sale_total_price")} AS revenue
    FROM wh_fact_sales JOIN wh_dim_product USING (product_key) GROUP BY ALL"""

TOP_CUSTOMERS_SQL = f"""
    SELECT customer_email, customer_first_name, customer_last_name, customer_country,
           {total("sale_total_price")} AS total_spent, {mean("sale_total_price")} AS avg_check
    FROM wh_fact_sales JOIN wh_dim_customer USING (customer_key) GROUP BY ALL"""

SALES_BY_MONTH_SQL = f"""
    SELECT year(sale_date)::INTEGER AS sale_year, month(sale_date)::INTEGER AS sale_month,
           count(*) AS sales_count, {total("sale_total_price")} AS revenue,
           {mean("sale_total_price")} AS avg_order_value
    FROM wh_fact_sales GROUP BY ALL"""


def _build_sales_aggregate_sql(entity: str, group_columns: str) -> str:
    return f"""
        SELECT {group_columns}, count(*) AS sales_count, sum(sale_quantity)::BIGINT AS items_sold,
               {total("sale_total_price")} AS revenue
        FROM wh_fact_sales JOIN wh_dim_{entity} USING ({entity}_key) GROUP BY ALL"""


REVENUE_BY_CATEGORY_SQL = _build_sales_aggregate_sql(
    "product", "product_category_name, pet_category_name"
)
SUPPLIER_SALES_SQL = _build_sales_aggregate_sql(
    "supplier", "supplier_name, supplier_country"
)
STORE_SALES_SQL = _build_sales_aggregate_sql(
    "store", "store_name, store_city, store_country"
)
