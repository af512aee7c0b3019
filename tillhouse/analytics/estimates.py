"""Approximate distinct counts and quantiles in one scan, shuffling only mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.codegen import isolate_subexpression
from tillhouse.functions.keys import key_text
from tillhouse.functions.measures import MONEY
from tillhouse.functions.parsing import is_present
from tillhouse.model.tables import TableProvider
from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.plans.marts import MONTH_EXPRS
from tillhouse.plans.staging import KEYED_ENTITIES
from tillhouse.sources.folders import StarFolder, read_landing

# 2^15 HyperLogLog registers: a standard error of 0.6%, and near-exact small counts.
HLL_LG_CONFIG_K = 15
# A KLL sketch of this size has a normalized rank error below 0.04%.
KLL_SKETCH_SIZE = 8192
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Pre-merge sketches in buckets; with few groups, they would otherwise all shuffle to a few tasks.
MERGE_BUCKET_EXPR = "spark_partition_id() % 256"


def dimension_sizes(raw: DataFrame) -> DataFrame:
    """Return the source row count and estimated cardinality of each star and snowflake entity.

    The sketch hashes the natural key text directly, which avoids computing the MD5.
    """
    key_exprs = {
        name: f"if({is_present(entity.required)}, {key_text(entity.key_columns)}, NULL)"
        for name, entity in KEYED_ENTITIES.items()
    }
    keys_df = raw.selectExpr(
        f"{MERGE_BUCKET_EXPR} AS lane",
        *(
            f"{isolate_subexpression(expr)} AS {name}"
            for name, expr in key_exprs.items()
        ),
    )
    bucket_sketches_df = keys_df.groupBy("lane").agg(
        *(F.expr(f"count({name}) AS {name}_rows") for name in KEYED_ENTITIES),
        *(
            F.expr(f"hll_sketch_agg({name}, {HLL_LG_CONFIG_K}) AS {name}")
            for name in KEYED_ENTITIES
        ),
    )
    entity_structs_sql = ", ".join(
        f"""struct('{name}' AS entity,
                   coalesce(sum({name}_rows), 0) AS describing_rows,
                   hll_sketch_estimate(hll_union_agg({name})) AS estimated_members)"""
        for name in KEYED_ENTITIES
    )
    return bucket_sketches_df.selectExpr(
        f"array({entity_structs_sql}) AS entities"
    ).selectExpr("inline(entities)")


def monthly_customers(star: TableProvider) -> DataFrame:
    """Estimate distinct customers per store country, by month and by year (null month).

    Yearly estimates union the monthly sketches, so a returning customer counts once per year.
    """
    store_countries_df = star["dim_store"].selectExpr(
        "store_key", "store_country", "true AS is_stored"
    )
    sales_df = star["fact_sales"].dropna(
        subset=["sale_date", "customer_key", "store_key"]
    )
    monthly_sketches_df = (
        join_lookups(
            sales_df,
            [Lookup(store_countries_df, ["store_key"])],
            spread_by=["sale_key"],
        )
        .filter("is_stored")
        .groupBy("store_country", *map(F.expr, MONTH_EXPRS))
        .agg(
            F.expr("count(*) AS sales"),
            F.expr(f"hll_sketch_agg(customer_key, {HLL_LG_CONFIG_K}) AS customers"),
        )
    )
    group_columns = ["store_country", "sale_year", "sale_month"]
    return monthly_sketches_df.groupingSets(
        [group_columns, group_columns[:2]], *group_columns
    ).agg(
        F.expr("sum(sales) AS sales_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(customers)) AS estimated_customers"),
    )


def check_quantiles(star: TableProvider) -> DataFrame:
    """Estimate the median and upper quantiles of the sale total per product category.

    Totals are sketched as integer cents, so each estimate is a value that occurs in the data.
    """
    categories_df = star["dim_product"].selectExpr(
        "product_key", "product_category_name", "true AS is_stored"
    )
    sales_df = star["fact_sales"].dropna(subset=["product_key", "sale_total_price"])
    return (
        join_lookups(
            sales_df, [Lookup(categories_df, ["product_key"])], spread_by=["sale_key"]
        )
        .filter("is_stored")
        .groupBy("product_category_name", F.expr(MERGE_BUCKET_EXPR))
        .agg(
            F.expr("count(*) AS sales"),
            F.expr(
                f"kll_sketch_agg_bigint(bigint(sale_total_price * 100), {KLL_SKETCH_SIZE}) AS cents"
            ),
        )
        .groupBy("product_category_name")
        .agg(
            F.expr("sum(sales) AS sales_count"),
            F.expr(f"kll_merge_agg_bigint(cents, {KLL_SKETCH_SIZE}) AS cents"),
        )
        .selectExpr(
            "product_category_name",
            "sales_count",
            *(
                f"CAST(kll_sketch_get_quantile_bigint(cents, {rank}D) * 0.01 AS {MONEY}) AS {name}"
                for name, rank in QUANTILES.items()
            ),
        )
    )


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`dimension_sizes` on the landing table in ``data_dir``."""
    return dimension_sizes(read_landing(spark, data_dir))


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`monthly_customers` on the star schema in ``data_dir``."""
    return monthly_customers(StarFolder(spark, data_dir))


def approx_check_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`check_quantiles` on the star schema in ``data_dir``."""
    return check_quantiles(StarFolder(spark, data_dir))
