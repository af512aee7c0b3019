"""View definitions for both models, as Spark SQL templates with ``{name}`` table placeholders.

Each template can be registered as a catalog view in a built warehouse, or run against any tables
with :func:`run_view`. Sales views pre-aggregate the fact table by dimension key, so each join key
appears once regardless of data skew.
"""

from string import Formatter

from pyspark.sql import DataFrame

from tillhouse.functions.measures import MONEY_TOTAL, divide_to_cents
from tillhouse.model.dimensions import Model
from tillhouse.model.landing import RAW_SALES
from tillhouse.model.snowflake import SNOWFLAKE
from tillhouse.model.star import STAR
from tillhouse.model.tables import TableProvider

# Additive partial aggregates of fact rows, and the final measures derived from them.
PARTIAL_AGGREGATES = (
    "count(*) AS sales",
    "sum(sale_quantity) AS items",
    "sum(sale_total_price) AS amount",
    "count(sale_total_price) AS priced_sales",
)
SALES = "sum(sales)"
ITEMS = "sum(items)"
REVENUE = f"CAST(sum(amount) AS {MONEY_TOTAL})"
AVERAGE = divide_to_cents("sum(amount)", "sum(priced_sales)")

REVENUE_MEASURES = (
    f"{SALES} AS sales_count, {ITEMS} AS items_sold, {REVENUE} AS revenue"
)
CUSTOMER_MEASURES = (
    f"{SALES} AS sales_count, {ITEMS} AS items_bought, {REVENUE} AS revenue"
)


def run_view(view_sql: str, tables: TableProvider) -> DataFrame:
    """Evaluate a view's SQL over the given tables."""
    dataframes = {
        name: tables[name] for _, name, _, _ in Formatter().parse(view_sql) if name
    }
    return next(iter(dataframes.values())).sparkSession.sql(view_sql, **dataframes)


def _build_aggregate_sql(entity: str, group_columns: str, measures: str) -> str:
    """Build a query that aggregates sales by dimension attributes, excluding unmatched sales."""
    return f"""
        SELECT {group_columns}, {measures}
        FROM (SELECT {entity}_key, {", ".join(PARTIAL_AGGREGATES)} FROM {{fact_sales}} GROUP BY 1)
        JOIN {{dim_{entity}}} USING ({entity}_key)
        GROUP BY {group_columns}"""


def _order_by_measure(query: str, measure: str = "revenue") -> str:
    return f"{query} ORDER BY {measure} DESC NULLS FIRST"


def _build_schema_summary_sql(model: Model) -> str:
    counts_sql = " UNION ALL ".join(
        f"SELECT '{table.name}' AS table_name, count(*) AS row_count FROM {{{table.name}}}"
        for table in (RAW_SALES, *model.tables)
    )
    return f"{counts_sql} ORDER BY table_name"


def _build_fact_quality_sql(model: Model) -> str:
    keys_by_metric = {
        f"rows_without_{entity.name}": entity.key for entity in model.fact_entities
    }
    null_counts_sql = ", ".join(
        f"count_if({key} IS NULL) AS {name}" for name, key in keys_by_metric.items()
    )
    return f"""
        SELECT (SELECT count(*) FROM {{raw_sales}}) AS raw_rows, fact_rows,
               raw_rows - fact_rows AS not_loaded_rows, {", ".join(keys_by_metric)}
        FROM (SELECT count(*) AS fact_rows, {null_counts_sql} FROM {{fact_sales}})"""


STAR_VIEWS = {
    "view_schema_summary": _build_schema_summary_sql(STAR),
    "view_fact_quality": _build_fact_quality_sql(STAR),
    "view_top_products": _order_by_measure(
        _build_aggregate_sql(
            "product",
            "product_name, product_category_name, brand_name",
            f"{ITEMS} AS total_quantity, {REVENUE} AS revenue",
        ),
        "total_quantity",
    ),
    "view_top_customers": _order_by_measure(
        _build_aggregate_sql(
            "customer",
            "customer_email, customer_first_name, customer_last_name, customer_country",
            f"{REVENUE} AS total_spent, {AVERAGE} AS avg_check",
        ),
        "total_spent",
    ),
    "view_sales_by_month": f"""
        SELECT year(sale_date) AS sale_year, month(sale_date) AS sale_month,
               count(*) AS sales_count, CAST(sum(sale_total_price) AS {MONEY_TOTAL}) AS revenue,
               {divide_to_cents("sum(sale_total_price)", "count(sale_total_price)")}
                   AS avg_order_value
        FROM {{fact_sales}}
        GROUP BY ALL
        ORDER BY sale_year NULLS LAST, sale_month NULLS LAST""",
    "view_revenue_by_product_category": _order_by_measure(
        _build_aggregate_sql(
            "product", "product_category_name, pet_category_name", REVENUE_MEASURES
        )
    ),
    "view_supplier_sales": _order_by_measure(
        _build_aggregate_sql(
            "supplier", "supplier_name, supplier_country", REVENUE_MEASURES
        )
    ),
    "view_store_sales": _order_by_measure(
        _build_aggregate_sql(
            "store", "store_name, store_city, store_country", REVENUE_MEASURES
        )
    ),
}

# These views aggregate by lookup key first, so the lookup joins process only one row per group.
SNOWFLAKE_VIEWS = {
    "view_schema_summary": _build_schema_summary_sql(SNOWFLAKE),
    "view_fact_quality": _build_fact_quality_sql(SNOWFLAKE),
    "view_revenue_by_store_country": _order_by_measure(f"""
        SELECT country_name, sales_count, items_sold, revenue
        FROM ({_build_aggregate_sql("store", "store_country_key", REVENUE_MEASURES)})
        JOIN {{dim_country}} ON country_key = store_country_key"""),
    "view_revenue_by_brand": _order_by_measure(f"""
        SELECT brand_name, sales_count, items_sold, revenue
        FROM ({_build_aggregate_sql("product", "brand_key", REVENUE_MEASURES)})
        JOIN {{dim_brand}} USING (brand_key)"""),
    "view_revenue_by_product_category": _order_by_measure(f"""
        SELECT product_category_name, pet_category_name, sales_count, items_sold, revenue
        FROM ({_build_aggregate_sql("product", "product_category_key, pet_category_key", REVENUE_MEASURES)})
        LEFT JOIN {{dim_product_category}} USING (product_category_key)
        LEFT JOIN {{dim_pet_category}} USING (pet_category_key)"""),
    "view_top_customers": _order_by_measure(f"""
        SELECT customer_email, customer_first_name, customer_last_name,
               country_name AS customer_country, sales_count, items_bought, revenue
        FROM ({_build_aggregate_sql(
            "customer",
            "customer_email, customer_first_name, customer_last_name, customer_country_key",
            CUSTOMER_MEASURES,
        )})
        LEFT JOIN {{dim_country}} ON country_key = customer_country_key"""),
    "view_revenue_by_pet_type": _order_by_measure(f"""
        SELECT pet_type_name, sales_count, items_sold, revenue
        FROM ({_build_aggregate_sql("pet", "pet_type_key", REVENUE_MEASURES)})
        JOIN {{dim_pet_type}} USING (pet_type_key)"""),
}
