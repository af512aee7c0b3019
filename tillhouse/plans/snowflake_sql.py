"""DuckDB queries for the expected contents of the snowflake schema's tables.

Any surrogate key assignment is valid. These queries match the keys from an initial load into
empty tables: entities are ordered by natural key, and lookup names by their MD5 hash.
"""

from tillhouse.functions.duckdb_sql import (
    SNOWFLAKE_ENTITIES,
    parse_date,
    parse_decimal,
    build_fact_quality_sql,
    parse_integer,
    build_keyed_sales_cte,
    member_key_or_null,
    build_members_subquery,
    divide_to_cents,
    strip_model_prefix,
)

_COUNTRY_NAMES = """
    SELECT DISTINCT name FROM (
        SELECT unnest([customer_country, seller_country, store_country, supplier_country]) AS name
        FROM sale)
    WHERE name IS NOT NULL"""

_CITY_NAMES = """
    SELECT * FROM (SELECT store_city AS city_name, store_country AS country_name FROM sale
                   UNION SELECT supplier_city, supplier_country FROM sale)
    WHERE city_name IS NOT NULL AND country_name IS NOT NULL"""

_LOOKUP_QUERIES = {
    f"dim_{table}": f"SELECT DISTINCT {column} AS name FROM sale WHERE {column} IS NOT NULL"
    for table, column in {
        "pet_type": "customer_pet_type",
        "product_category": "product_category",
        "pet_category": "pet_category",
        "brand": "product_brand",
    }.items()
}

# Maps each table to a query over ``sale`` with the same row count.
_TABLE_QUERIES = {
    "dim_country": _COUNTRY_NAMES,
    "dim_city": _CITY_NAMES,
    **_LOOKUP_QUERIES,
    **{
        f"dim_{strip_model_prefix(entity)}": f"FROM {build_members_subquery(entity)}"
        for entity in (*SNOWFLAKE_ENTITIES, "supplier")
    },
    "fact_sales": "FROM sale",
}


def build_row_counts_sql(rows: str) -> str:
    """Build a query for ``table_name`` and ``row_count`` of the 13 tables ``rows`` would load."""
    count_queries = (
        f"SELECT '{table}', count(*) FROM ({query})"
        for table, query in _TABLE_QUERIES.items()
    )
    return f"WITH {build_keyed_sales_cte(rows)} FROM ({' UNION ALL '.join(count_queries)}) sizes(table_name, row_count)"


ROW_COUNTS_SQL = f"""
    FROM ({build_row_counts_sql("raw_sales")}) UNION ALL SELECT 'raw_sales', count(*) FROM raw_sales"""

_COUNTRIES = f"""
    SELECT row_number() OVER (ORDER BY md5(name)) AS country_key, name AS country_name
    FROM ({_COUNTRY_NAMES})"""

COUNTRIES_SQL = f"WITH {build_keyed_sales_cte()} {_COUNTRIES}"

CITIES_SQL = f"""
    WITH {build_keyed_sales_cte()}
    SELECT row_number() OVER (ORDER BY md5(city_name), md5(country_name)) AS city_key,
           city_name, country_key, country_name
    FROM ({_CITY_NAMES}) JOIN ({_COUNTRIES}) USING (country_name)"""

NAME_LOOKUPS_SQL = f"WITH {build_keyed_sales_cte()} " + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, row_number() OVER (ORDER BY md5(name)) AS lookup_key,
               name AS lookup_name FROM ({query})"""
    for table, query in _LOOKUP_QUERIES.items()
)


def _build_dimension_sql(entity: str, attributes: str) -> str:
    name = strip_model_prefix(entity)
    return f"""WITH {build_keyed_sales_cte()}
        SELECT n AS {name}_key, {entity} AS {name}_natural_key, {attributes}
        FROM {build_members_subquery(entity)}"""


SUPPLIERS_SQL = _build_dimension_sql(
    "supplier",
    """supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address,
    CASE WHEN supplier_country IS NOT NULL THEN supplier_city END AS city_name,
    supplier_country AS country_name""",
)

STORES_SQL = _build_dimension_sql(
    "store",
    """store_name, store_location,
    CASE WHEN store_country IS NOT NULL THEN store_city END AS city_name, store_state,
    store_country AS country_name, store_phone, store_email""",
)

CUSTOMERS_SQL = _build_dimension_sql(
    "customer",
    f"""{parse_integer("sale_customer_id")} AS source_customer_id, customer_first_name,
    customer_last_name, customer_email, {parse_integer("customer_age")} AS customer_age,
    customer_country AS country_name, customer_postal_code""",
)

SELLERS_SQL = _build_dimension_sql(
    "snowflake_seller",
    f"""{parse_integer("sale_seller_id")} AS source_seller_id, seller_first_name, seller_last_name,
    seller_email, seller_country AS country_name, seller_postal_code,
    {member_key_or_null("store")} AS store_natural_key""",
)

PRODUCTS_SQL = _build_dimension_sql(
    "snowflake_product",
    f"""{parse_integer("sale_product_id")} AS source_product_id, product_name,
    product_category AS product_category_name, pet_category AS pet_category_name,
    product_brand AS brand_name, {member_key_or_null("supplier")} AS supplier_natural_key,
    {parse_decimal("product_price", 12)} AS product_price,
    {parse_integer("product_quantity")} AS product_quantity,
    {parse_decimal("product_weight", 12)} AS product_weight, product_color, product_size,
    product_material, product_description, {parse_decimal("product_rating", 3, 1)} AS product_rating,
    {parse_integer("product_reviews")} AS product_reviews,
    {parse_date("product_release_date")} AS product_release_date,
    {parse_date("product_expiry_date")} AS product_expiry_date""",
)

PETS_SQL = _build_dimension_sql(
    "pet",
    f"""customer_pet_name AS pet_name, customer_pet_type AS pet_type_name,
    customer_pet_breed AS pet_breed, {member_key_or_null("customer")} AS customer_natural_key""",
)

_NATURAL_KEY_COLUMNS = ", ".join(
    f"{member_key_or_null(entity)} AS {strip_model_prefix(entity)}_natural_key"
    for entity in SNOWFLAKE_ENTITIES
)

_FACT = f"""
    SELECT row_number() OVER (ORDER BY source_row_id) AS sale_key, source_row_id,
           {parse_integer("id")} AS source_sale_id, {parse_date("sale_date")} AS sale_date, {_NATURAL_KEY_COLUMNS},
           {parse_integer("sale_quantity")} AS sale_quantity,
           {parse_decimal("sale_total_price", 12)} AS sale_total_price,
           {parse_decimal("sale_total_price", 20, 8)} AS unrounded
    FROM sale"""

SALES_FACT_SQL = f"""
    WITH {build_keyed_sales_cte()}
    SELECT * EXCLUDE (unrounded),
           CASE WHEN sale_total_price IS NOT NULL
                THEN {divide_to_cents("unrounded", "sale_quantity", 12)} END AS sale_unit_price
    FROM ({_FACT})"""

FACT_QUALITY_SQL = (
    f"WITH {build_keyed_sales_cte()} {build_fact_quality_sql(SNOWFLAKE_ENTITIES)}"
)
