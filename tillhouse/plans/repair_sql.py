"""DuckDB query for the fact table of a repaired star schema."""

_REQUIRED = {
    "customer": "customer_email",
    "seller": "seller_email",
    "product": "product_name",
    "store": "store_name",
    "supplier": "supplier_name",
    "pet": "pet_name",
}

_NEW_KEYS = ", ".join(
    f"""(SELECT min(kept.{name}_key)
         FROM wh_dim_{name} old JOIN wh_dim_{name} kept USING ({name}_natural_key)
         WHERE old.{name}_key = fact.{name}_key AND kept.{required} IS NOT NULL) AS new_{name}"""
    for name, required in _REQUIRED.items()
)

REPAIRED_FACTS_SQL = f"""
    SELECT sale_key, source_row_id, source_sale_id, sale_date,
           {", ".join(f"new_{name} AS {name}_key" for name in _REQUIRED)},
           sale_quantity, sale_total_price,
           {" + ".join(f"(f.{n}_key IS DISTINCT FROM new_{n})::INTEGER" for n in _REQUIRED)}
               AS changed_keys
    FROM (SELECT *, {_NEW_KEYS} FROM wh_fact_sales fact
          WHERE sale_key IN (SELECT min(sale_key) FROM wh_fact_sales GROUP BY source_row_id)) f"""
