"""DuckDB queries for the data quality checks on a stored star schema."""

_ENTITIES = ("customer", "seller", "product", "store", "supplier", "pet")

_UNIQUE_KEY_COLUMNS = [
    *(
        (f"wh_dim_{entity}", f"{entity}_{suffix}")
        for entity in _ENTITIES
        for suffix in ("key", "natural_key")
    ),
    ("wh_fact_sales", "sale_key"),
    ("wh_fact_sales", "source_row_id"),
]

UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {column} HAVING count(*) > 1))
               AS repeated_values,
               count(*) - count(DISTINCT {column}) AS surplus_rows, surplus_rows = 0 AS passed
        FROM {table}"""
    for table, column in _UNIQUE_KEY_COLUMNS
)

REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    f"""SELECT '{entity}_key' AS column_name, count(*) - count(f.{entity}_key) AS null_rows,
               count(f.{entity}_key) - count(d.{entity}_key) AS dangling_rows,
               count(DISTINCT f.{entity}_key) - count(DISTINCT d.{entity}_key) AS dangling_keys,
               count(d.{entity}_key) AS resolved_rows,
               (SELECT count(*) FROM wh_dim_{entity} ANTI JOIN wh_fact_sales USING ({entity}_key))
               AS unused_members,
               count(f.{entity}_key) = count(d.{entity}_key) AS passed
        FROM wh_fact_sales f LEFT JOIN wh_dim_{entity} d ON f.{entity}_key = d.{entity}_key"""
    for entity in _ENTITIES
)

_NOT_NULL_COLUMNS = {
    "wh_dim_customer": "customer_email",
    "wh_dim_seller": "seller_email",
    "wh_dim_store": "store_name",
    "wh_dim_supplier": "supplier_name",
    "wh_dim_pet": "pet_name",
    "wh_dim_product": "product_name product_price product_rating product_reviews",
    "wh_fact_sales": """sale_date customer_key product_key store_key supplier_key sale_quantity
        sale_total_price""",
}

MISSING_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, null_count = 0 AS passed
        FROM {table}"""
    for table, columns in _NOT_NULL_COLUMNS.items()
    for column in columns.split()
)
