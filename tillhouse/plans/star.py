"""Entry points for building a data directory's star schema and querying its tables and views."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import star
from tillhouse.model.dimensions import Entity
from tillhouse.model.star import STAR
from tillhouse.plans.builds import rebuild
from tillhouse.plans.loading import load_dimensions, load_model
from tillhouse.plans.views import STAR_VIEWS, run_view
from tillhouse.sources.folders import StarFolder, get_landing_relation, read_landing
from tillhouse.sources.warehouse import Warehouse


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full star schema and return the row count of each table."""
    warehouse = Warehouse.scratch(spark, "star")
    rebuild(warehouse, STAR, get_landing_relation(data_dir))
    return warehouse["view_schema_summary"]


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, with one row per customer ID and email address."""
    return _build_dimension(spark, data_dir, star.CUSTOMER)


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension, with one row per seller regardless of store."""
    return _build_dimension(spark, data_dir, star.SELLER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with one row per product, price and stock level.

    Categories and brand are denormalized.
    """
    return _build_dimension(spark, data_dir, star.PRODUCT)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension, with one row per store. City and country are denormalized."""
    return _build_dimension(spark, data_dir, star.STORE)


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension, with one row per supplier and contact.

    City and country are denormalized.
    """
    return _build_dimension(spark, data_dir, star.SUPPLIER)


def dim_pet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pet dimension, with one row per owner and pet."""
    return _build_dimension(spark, data_dir, star.PET)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one typed fact row per landing row, with its six dimension keys and unit price."""
    return _load_star(spark, data_dir)[STAR.fact.name]


def fact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, then count rows not loaded and facts missing each dimension key."""
    fact = fact_sales(spark, data_dir)
    tables = {"raw_sales": read_landing(spark, data_dir), "fact_sales": fact}
    return run_view(STAR_VIEWS["view_fact_quality"], tables)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank a stored star schema's products by quantity sold, per name, category and brand."""
    return run_view(STAR_VIEWS["view_top_products"], StarFolder(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank a stored star schema's customers by total spend, with their average order value."""
    return run_view(STAR_VIEWS["view_top_customers"], StarFolder(spark, data_dir))


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count, revenue and average order value per calendar month, null dates last."""
    return run_view(STAR_VIEWS["view_sales_by_month"], StarFolder(spark, data_dir))


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count, items sold and revenue per product category and pet category."""
    return run_view(
        STAR_VIEWS["view_revenue_by_product_category"], StarFolder(spark, data_dir)
    )


def supplier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count, items sold and revenue per supplier name and country."""
    return run_view(STAR_VIEWS["view_supplier_sales"], StarFolder(spark, data_dir))


def store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count, items sold and revenue per store name, city and country."""
    return run_view(STAR_VIEWS["view_store_sales"], StarFolder(spark, data_dir))


def _build_dimension(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    warehouse = Warehouse.scratch(spark, "star")
    load_dimensions(warehouse, [entity], read_landing(spark, data_dir))
    return warehouse[entity.table_name]


def _load_star(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark, "star")
    load_model(warehouse, STAR, read_landing(spark, data_dir))
    return warehouse
