"""Sales trends, rankings and subtotals over the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import MONEY_TOTAL, sum_money, safe_ratio
from tillhouse.model.tables import TableProvider
from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.operators.ranking import rank_by_amount
from tillhouse.plans.marts import AVERAGE_SALE, MONTH_EXPRS, aggregate_sales
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folders import StarFolder

REVENUE_EXPR = f"CAST(coalesce(amount, 0) AS {MONEY_TOTAL}) AS revenue"


def monthly_trend(star: TableProvider) -> DataFrame:
    """Return monthly revenue with prior-month, prior-year and year-to-date comparisons.

    Offsets are in calendar months, so a month without sales yields null and is not skipped.
    The windows run over one row per month.
    """

    def build_revenue_lag_expr(months: int) -> str:
        return f"""max(revenue) OVER (ORDER BY sale_year * 12 + sale_month
                   RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING)"""

    return (
        aggregate_sales(
            star["fact_sales"].filter("sale_date IS NOT NULL"), *MONTH_EXPRS
        )
        .selectExpr(
            "sale_year",
            "sale_month",
            REVENUE_EXPR,
            f"{AVERAGE_SALE} AS avg_order_value",
        )
        .selectExpr(
            "*",
            f"{build_revenue_lag_expr(1)} AS previous_month_revenue",
            f"{build_revenue_lag_expr(12)} AS previous_year_revenue",
            f"""CAST(sum(revenue) OVER (PARTITION BY sale_year ORDER BY sale_month)
                AS {MONEY_TOTAL}) AS year_to_date_revenue""",
        )
        .orderBy("sale_year", "sale_month")
    )


def category_leaders(star: TableProvider, count: int = 10) -> DataFrame:
    """Return the top products by revenue in each category, with their share of category revenue.

    Filtering on the row number lets each task keep only its local top N before the shuffle.
    Category totals are aggregated separately, as a window would send a whole category to one task.
    """
    products_df = (
        materialize(
            aggregate_sales(star["fact_sales"], "product_key"), "product_totals"
        )
        .join(star["dim_product"], "product_key")
        .selectExpr(
            "product_category_name",
            "product_key",
            "product_name",
            "coalesce(items, 0) AS items_sold",
            REVENUE_EXPR,
        )
    )
    category_totals_df = products_df.groupBy(
        F.col("product_category_name").alias("category")
    ).agg(F.sum("revenue").alias("category_revenue"))
    row_number_expr = """row_number() OVER (
        PARTITION BY product_category_name ORDER BY revenue DESC, product_key)"""
    return (
        products_df.selectExpr("*", f"{row_number_expr} AS position")
        .filter(F.col("position") <= count)
        .join(category_totals_df, F.expr("product_category_name <=> category"))
        .selectExpr(
            "product_category_name",
            "position",
            "product_key",
            "product_name",
            "items_sold",
            "revenue",
            f"{safe_ratio('revenue', 'category_revenue')} AS revenue_share",
        )
    )


def store_rollup(star: TableProvider) -> DataFrame:
    """Roll up sales, distinct customers, items and revenue by store, city, country and overall.

    ``level`` distinguishes a subtotal from a location with a null name. The grand total is
    aggregated separately because a rollup over empty input returns no total row.
    """
    store_customer_totals_df = materialize(
        aggregate_sales(star["fact_sales"], "store_key", "customer_key"), "visits"
    )
    locations_df = star["dim_store"].select("store_key", "store_country", "store_city")
    joined_df = join_lookups(
        store_customer_totals_df,
        [Lookup(locations_df, ["store_key"])],
        spread_by=["customer_key"],
    )
    measures = (
        F.expr("coalesce(sum(sales), 0) AS sales_count"),
        F.expr("count(DISTINCT customer_key) AS customer_count"),
        F.expr("coalesce(sum(items), 0) AS items_sold"),
        F.expr(f"{sum_money('amount')} AS revenue"),
    )
    hierarchy = ["store_country", "store_city", "store_key"]
    level_expr = "CASE grouping_id() WHEN 0 THEN 'store' WHEN 1 THEN 'city' ELSE 'country' END AS level"
    subtotals_df = joined_df.groupingSets(
        [hierarchy, hierarchy[:2], hierarchy[:1]], *hierarchy
    ).agg(F.expr(level_expr), *measures)
    grand_total_df = store_customer_totals_df.agg(
        F.lit("total").alias("level"), *measures
    )
    return subtotals_df.unionByName(grand_total_df, allowMissingColumns=True).select(
        "level", *hierarchy, "sales_count", "customer_count", "items_sold", "revenue"
    )


def seller_ranking(star: TableProvider) -> DataFrame:
    """Return each seller's revenue rank and revenue share per store; ties share a rank."""
    seller_emails_df = star["dim_seller"].selectExpr(
        "seller_key", "seller_email", "true AS is_stored"
    )
    sales_df = star["fact_sales"].dropna(subset=["store_key", "seller_key"])
    seller_totals_df = aggregate_sales(sales_df, "store_key", "seller_key")
    sellers_df = materialize(
        join_lookups(
            seller_totals_df,
            [Lookup(seller_emails_df, ["seller_key"])],
            spread_by=["store_key"],
            costly_rows=True,
        )
        .filter("is_stored")
        .selectExpr(
            "store_key",
            "seller_key",
            "seller_email",
            "sales AS sales_count",
            REVENUE_EXPR,
        ),
        "store_sellers",
    )
    ranked_df = rank_by_amount(
        sellers_df, "revenue", within=["store_key"], spread_by=["seller_key"]
    )
    return ranked_df.selectExpr(
        *sellers_df.columns,
        "int(rank) AS revenue_rank",
        f"{safe_ratio('revenue', 'group_total')} AS revenue_share",
    )


def pet_purchases(star: TableProvider) -> DataFrame:
    """Aggregate sales by the customer's pet type and the product's pet category."""
    pets_df = star["dim_pet"].selectExpr("pet_key", "pet_type_name", "true AS has_pet")
    products_df = star["dim_product"].selectExpr(
        "product_key", "pet_category_name", "true AS has_product"
    )
    sales_df = join_lookups(
        star["fact_sales"].dropna(subset=["pet_key", "product_key"]),
        [Lookup(products_df, ["product_key"]), Lookup(pets_df, ["pet_key"])],
        spread_by=["sale_key"],
    )
    return (
        sales_df.filter("has_pet AND has_product")
        .groupBy("pet_type_name", "pet_category_name")
        .agg(
            F.expr("count(*) AS sales_count"),
            F.expr("count(DISTINCT pet_key) AS pet_count"),
            F.expr(f"{sum_money('sale_total_price')} AS revenue"),
        )
        .selectExpr(
            "*",
            "sales_count / sum(sales_count) OVER (PARTITION BY pet_type_name) AS sales_share",
        )
    )


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`monthly_trend` on the star schema in ``data_dir``."""
    return monthly_trend(StarFolder(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`category_leaders` (top ten) on the star schema in ``data_dir``."""
    return category_leaders(StarFolder(spark, data_dir))


def store_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`store_rollup` on the star schema in ``data_dir``."""
    return store_rollup(StarFolder(spark, data_dir))


def seller_ranking_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`seller_ranking` on the star schema in ``data_dir``."""
    return seller_ranking(StarFolder(spark, data_dir))


def revenue_by_pet_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`pet_purchases` on the star schema in ``data_dir``."""
    return pet_purchases(StarFolder(spark, data_dir))
