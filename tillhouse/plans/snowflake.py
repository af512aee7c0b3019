"""Build the snowflake schema from a data folder and expose its tables with references resolved."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import MONEY_TOTAL
from tillhouse.model import snowflake
from tillhouse.model.dimensions import Dimension
from tillhouse.model.snowflake import SNOWFLAKE
from tillhouse.model.tables import TableProvider
from tillhouse.operators.unions import union_all
from tillhouse.plans.builds import rebuild
from tillhouse.plans.links import replace_keys_with_labels, add_labels
from tillhouse.plans.loading import load_dimensions, load_model
from tillhouse.plans.views import SNOWFLAKE_VIEWS, run_view
from tillhouse.sources.folders import get_landing_relation, read_landing
from tillhouse.sources.warehouse import Warehouse


def compute_monthly_control_totals(tables: TableProvider) -> DataFrame:
    """Return the fact table's monthly sales, distinct customers, distinct products and revenue."""
    return (
        tables[SNOWFLAKE.fact.name]
        .groupBy(
            F.year("sale_date").alias("sale_year"),
            F.month("sale_date").alias("sale_month"),
        )
        .agg(
            F.count("*").alias("sales_count"),
            F.count_distinct("customer_key").alias("customer_count"),
            F.count_distinct("product_key").alias("product_count"),
            F.sum("sale_total_price").cast(MONEY_TOTAL).alias("revenue"),
        )
    )


def build_snowflake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full snowflake schema and return the row count of each table."""
    warehouse = Warehouse.scratch(spark, "snowflake")
    rebuild(warehouse, SNOWFLAKE, get_landing_relation(data_dir))
    return warehouse["view_schema_summary"]


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension from customer, seller, store and supplier countries."""
    return _build_dimension(spark, data_dir, snowflake.COUNTRY)


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store and supplier cities with their country, excluding cities without one."""
    warehouse = _load_dimensions(spark, data_dir, [snowflake.CITY])
    cities_df = add_labels(
        warehouse["dim_city"], snowflake.CITY.links, warehouse, "city_key"
    )
    return cities_df.select("city_key", "city_name", "country_key", "country_name")


def name_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the pet type, product category, pet category and brand lookups."""
    warehouse = _load_dimensions(spark, data_dir, snowflake.SIMPLE_LOOKUPS)
    return union_all(
        warehouse[lookup.table_name].selectExpr(
            f"'{lookup.table_name}' AS table_name",
            f"{lookup.key} AS lookup_key",
            f"{lookup.label} AS lookup_name",
        )
        for lookup in snowflake.SIMPLE_LOOKUPS
    )


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension, with city and country keys resolved to names."""
    return _build_dimension(spark, data_dir, snowflake.SUPPLIER)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension, with city and country keys resolved to names."""
    return _build_dimension(spark, data_dir, snowflake.STORE)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from each customer's first sale, including their country."""
    return _build_dimension(spark, data_dir, snowflake.CUSTOMER)


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per seller and store, with the country and store references resolved."""
    return _build_dimension(spark, data_dir, snowflake.SELLER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per product and supplier, with its categories, brand and supplier."""
    return _build_dimension(spark, data_dir, snowflake.PRODUCT)


def dim_pet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pet dimension, with the pet type and owner references resolved."""
    return _build_dimension(spark, data_dir, snowflake.PET)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed sale per landing row, resolving its five foreign keys to natural keys."""
    warehouse = _load_snowflake(spark, data_dir)
    fact_df = warehouse[SNOWFLAKE.fact.name].drop("loaded_at")
    return replace_keys_with_labels(
        fact_df, SNOWFLAKE.fact_links, warehouse, "sale_key"
    )


def fact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snowflake schema and count dropped rows and facts missing each dimension key."""
    fact_df = _load_snowflake(spark, data_dir)[SNOWFLAKE.fact.name]
    tables = {"raw_sales": read_landing(spark, data_dir), "fact_sales": fact_df}
    return run_view(SNOWFLAKE_VIEWS["view_fact_quality"], tables)


def _load_snowflake(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark, "snowflake")
    load_model(warehouse, SNOWFLAKE, read_landing(spark, data_dir))
    return warehouse


def _load_dimensions(
    spark: SparkSession, data_dir: str, dimensions: Iterable[Dimension]
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, "snowflake")
    load_dimensions(warehouse, dimensions, read_landing(spark, data_dir))
    return warehouse


def _build_dimension(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    warehouse = _load_dimensions(spark, data_dir, [dimension])
    dimension_df = warehouse[dimension.table_name]
    return replace_keys_with_labels(
        dimension_df, dimension.links, warehouse, dimension.key
    )
