"""Recommend products that are popular among customers with the same pet type.

Most purchase histories are too sparse to learn individual preferences from, but pet type explains
most of them. Products are ranked once per pet type, and each customer gets the top-ranked products
that are not in their history. No customer is ever scored against the whole catalogue.

A price change creates a new member of the product dimension. All versions of a product are
treated as one here, using the key of the most recently sold version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.tables import TableProvider
from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.operators.numbering import add_prefix_sum
from tillhouse.operators.ranking import descending_bucket_expr
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folders import StarFolder

RECOMMENDATION_COUNT = 10
# Fallback audience for customers with an unknown pet type. Its ranking covers all customers.
GLOBAL_AUDIENCE = "(any pet)"
EXPLODE_AUDIENCES_EXPR = (
    f"explode(array_distinct(array(audience, '{GLOBAL_AUDIENCE}'))) AS audience"
)

RANKS_PER_PAGE = 1024
# Many products tie below this buyer count, so each count is split into buckets to limit skew.
LOW_BUYER_THRESHOLD = 16
TIE_BREAK_BUCKETS = 256


def suggestions(star: TableProvider, count: int = RECOMMENDATION_COUNT) -> DataFrame:
    """Recommend the top products that each customer has not bought in any version.

    ``audience`` is the customer's most frequent pet type, and ``buyers`` is the number of customers
    in that audience who bought the product. The global ranking fills any remaining slots.
    Returns do not count as purchases, but a customer is never recommended a product they returned.
    """
    purchases = materialize(_get_purchases(star), "purchases")
    customers = materialize(_assign_audiences(purchases), "audiences")
    interactions = purchases.select("customer_key", "product_key").dropna().distinct()
    purchased_pairs = (
        purchases.filter("is_bought")
        .select("customer_key", "product_key")
        .dropna()
        .distinct()
    )
    ranked_products = materialize(
        _rank_products(purchased_pairs, customers), "best_sellers"
    )
    sort_key_expr = (
        f"struct(audience = '{GLOBAL_AUDIENCE}' AS fills_up, place, audience, buyers)"
    )
    position = (
        "row_number() OVER (PARTITION BY customer_key ORDER BY listing) AS position"
    )
    return (
        join_lookups(
            _generate_candidate_ranks(customers, count),
            [Lookup(ranked_products, ["audience", "place"])],
            spread_by=["customer_key"],
        )
        .filter("product_key IS NOT NULL")
        .join(interactions, ["customer_key", "product_key"], "left_anti")
        .groupBy("customer_key", "product_key")
        .agg(F.expr(f"min({sort_key_expr}) AS listing"))
        .selectExpr(
            "customer_key",
            position,
            "product_key",
            "listing.audience",
            "listing.buyers",
        )
        .filter(F.col("position") <= count)
    )


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten :func:`suggestions` per purchasing customer in the star schema in ``data_dir``."""
    return suggestions(StarFolder(spark, data_dir))


def _get_current_product_versions(star: TableProvider) -> DataFrame:
    """Map each sold product to ``current_key``, the last sold version with the same ID and name."""
    last_sales = (
        star["fact_sales"]
        .groupBy("product_key")
        .agg(F.max("sale_date").alias("sold_on"))
    )
    versions = (
        star["dim_product"]
        .selectExpr(
            "product_key", "source_product_id || ':' || lower(product_name) AS article"
        )
        .join(last_sales, "product_key")
    )
    current_versions = versions.groupBy("article").agg(
        F.expr("max_by(product_key, struct(sold_on, product_key)) AS current_key")
    )
    return join_lookups(
        versions, [Lookup(current_versions, ["article"])], spread_by=["product_key"]
    ).selectExpr("product_key", "coalesce(current_key, product_key) AS current_key")


def _get_purchases(star: TableProvider) -> DataFrame:
    """Return distinct purchases and returns by customer, current product key and pet type.

    The product key and pet type may be null.
    """
    is_bought = "(sale_quantity IS NULL OR sale_quantity > 0) AS is_bought"
    pets = star["dim_pet"].selectExpr("pet_key", "lower(pet_type_name) AS pet_type")
    versions = materialize(_get_current_product_versions(star), "product_versions")
    lookups = [Lookup(pets, ["pet_key"]), Lookup(versions, ["product_key"])]
    return (
        join_lookups(
            star["fact_sales"].dropna(subset=["customer_key"]), lookups, ["sale_key"]
        )
        .selectExpr("customer_key", "current_key AS product_key", "pet_type", is_bought)
        .distinct()
    )


def _assign_audiences(purchases: DataFrame) -> DataFrame:
    """Return each customer's audience and an upper bound on their purchased product count."""
    top_pet_type = "max_by(pet_type, struct(pet_type IS NOT NULL, purchases, pet_type))"
    return (
        purchases.groupBy("customer_key", "pet_type")
        .agg(F.count("*").alias("purchases"))
        .groupBy("customer_key")
        .agg(
            F.expr(f"coalesce({top_pet_type}, '{GLOBAL_AUDIENCE}') AS audience"),
            F.expr("sum(purchases) AS purchases"),
        )
    )


def _rank_products(purchased_pairs: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank each audience's products by descending buyer count, as a zero-based ``place``."""
    audience_lookup = Lookup(
        customers.select("customer_key", "audience"), ["customer_key"]
    )
    buyer_counts = (
        join_lookups(purchased_pairs, [audience_lookup], spread_by=["product_key"])
        .selectExpr("product_key", EXPLODE_AUDIENCES_EXPR)
        .groupBy("audience", "product_key")
        .agg(F.count("*").alias("buyers"))
    )
    bucket_expr = f"""if(buyers < {LOW_BUYER_THRESHOLD},
                   pmod(xxhash64(product_key), {TIE_BREAK_BUCKETS}) - buyers * {TIE_BREAK_BUCKETS},
                   {descending_bucket_expr("buyers")} * {TIE_BREAK_BUCKETS})"""
    return add_prefix_sum(
        buyer_counts,
        "place",
        "1",
        order_by=["-buyers", "product_key"],
        block=bucket_expr,
        within=["audience"],
    )


def _generate_candidate_ranks(customers: DataFrame, count: int) -> DataFrame:
    """Generate enough audience and global ranks to leave ``count`` after excluding past purchases.

    Ranks are repartitioned by page, so a customer with a long history is spread across tasks.
    """
    max_rank = f"purchases + {count - 1}"
    pages = customers.selectExpr(
        "customer_key", "purchases", EXPLODE_AUDIENCES_EXPR
    ).selectExpr("*", f"explode(sequence(0L, {max_rank}, {RANKS_PER_PAGE}L)) AS page")
    return pages.repartition("customer_key", "page").selectExpr(
        "customer_key",
        "audience",
        f"explode(sequence(page, least(page + {RANKS_PER_PAGE - 1}, {max_rank}))) AS place",
    )
