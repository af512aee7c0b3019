"""Compute exact co-occurrence counts for item pairs that share two or more baskets.

Enumerating a basket's pairs is quadratic in its size, so it is only done for small baskets, at
under 16 pairs per item. Most items in a large basket are rare: they occur in few other large
baskets. These are matched on basket pairs instead, as in Chiba and Nishizeki's 4-cycle algorithm:
two items qualify only if they share a pair of baskets, and a rare item has few such pairs. Only
items common to many large baskets are joined to every other item in the basket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import get_shuffle_partitions

MAX_SMALL_BASKET_SIZE = 32
ITEMS_PER_CHUNK = 256


def count_cooccurring_pairs(
    items: DataFrame, size_threshold: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` with a shared basket count (``together``) of at least 2.

    ``items`` must have distinct (``basket``, ``item``) rows and is read several times.
    ``size_threshold`` only selects the algorithm for each basket; it does not affect the result.
    """
    sizes = items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(
        sizes.filter(f"size > {size_threshold}"), "large_baskets"
    )
    if large_baskets.isEmpty():
        return _sum_pair_counts(_small_basket_pairs(items)).filter("together > 1")

    items_with_size = join_lookups(
        items, [Lookup(large_baskets, ["basket"])], spread_by=["item"]
    )
    large_basket_items = _flag_rare_items(items_with_size)
    rare_items = large_basket_items.filter("is_rare")
    rare_item_baskets = rare_items.groupBy("item").agg(
        F.collect_list("basket").alias("rare_in")
    )
    pair_counts = _sum_pair_counts(
        _small_basket_pairs(items_with_size.filter("size IS NULL"))
        .union(_common_item_pairs(large_basket_items))
        .union(_rare_item_pairs(rare_item_baskets))
    )
    lookups = [
        Lookup(rare_item_baskets.toDF(f"item_{side}", f"rare_{side}"), [f"item_{side}"])
        for side in "ab"
    ]
    both_rare_count = "coalesce(array_size(array_intersect(rare_a, rare_b)), 0)"
    return (
        join_lookups(
            materialize(pair_counts, "pairs"), lookups, spread_by=["item_a", "item_b"]
        )
        .selectExpr("item_a", "item_b", f"together + {both_rare_count} AS together")
        .filter("together > 1")
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum("together").alias("together"))


def _small_basket_pairs(small_baskets: DataFrame) -> DataFrame:
    baskets = small_baskets.groupBy("basket").agg(F.collect_list("item").alias("items"))
    return _explode_ordered_pairs(baskets, "items", "item").selectExpr(
        "item_a", "item_b", "1L AS together"
    )


def _explode_ordered_pairs(
    rows: DataFrame, array_column: str, prefix: str
) -> DataFrame:
    return (
        rows.filter(f"array_size({array_column}) > 1")
        .selectExpr("*", f"explode({array_column}) AS {prefix}_a")
        .selectExpr("*", f"explode({array_column}) AS {prefix}_b")
        .filter(f"{prefix}_a < {prefix}_b")
    )


def _flag_rare_items(items_with_size: DataFrame) -> DataFrame:
    """Return large-basket items that also occur in another basket, with an ``is_rare`` flag.

    An item is rare in a basket if pairing its large baskets is cheaper than scanning this one.
    An item is therefore rare in at most sqrt(largest basket size) baskets.
    """
    basket_counts = (
        items_with_size.groupBy("item")
        .agg(F.count("*").alias("baskets"), F.count("size").alias("large_baskets"))
        .filter("baskets > 1 AND large_baskets > 0")
    )
    joined = join_lookups(
        items_with_size.filter("size IS NOT NULL"),
        [Lookup(basket_counts, ["item"])],
        ["basket"],
    )
    return materialize(
        joined.filter("baskets IS NOT NULL").selectExpr(
            "basket", "item", "size", "large_baskets <= sqrt(size) AS is_rare"
        ),
        "large_basket_items",
    )


def _common_item_pairs(large_basket_items: DataFrame) -> DataFrame:
    """Return one row per large-basket co-occurrence in which at least one item is common."""
    return (
        _join_on_basket(
            large_basket_items.filter("NOT is_rare").select("basket", "size", "item"),
            large_basket_items.selectExpr("basket", "size", "item AS mate", "is_rare"),
        )
        .filter("is_rare OR item < mate")
        .selectExpr("least(item, mate)", "greatest(item, mate)", "1L")
    )


def _rare_item_pairs(rare_item_baskets: DataFrame) -> DataFrame:
    """Return pairs of items that are rare in the same two baskets. Counts are added later."""
    overlaps = materialize(
        _explode_ordered_pairs(rare_item_baskets, "rare_in", "basket").selectExpr(
            "struct(basket_a, basket_b) AS basket", "item"
        ),
        "overlaps",
    )
    sizes = (
        overlaps.groupBy("basket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    shared = join_lookups(overlaps, [Lookup(sizes, ["basket"])], ["item"]).filter(
        "size IS NOT NULL"
    )
    return (
        _join_on_basket(shared, shared.withColumnRenamed("item", "mate"))
        .filter("item < mate")
        .selectExpr("item", "mate", "0L")
    )


def _join_on_basket(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on ``basket``, salting the right side to spread a large basket over many tasks."""
    num_chunks = f"(size DIV {ITEMS_PER_CHUNK} + 1)"
    replicated = left.selectExpr(
        "basket", "item", f"explode(sequence(0L, {num_chunks} - 1)) AS chunk"
    )
    salted = right.withColumn("chunk", F.expr(f"pmod(xxhash64(mate), {num_chunks})"))
    repartitioned = replicated.repartition(
        get_shuffle_partitions(left.sparkSession), "basket", "chunk"
    )
    return repartitioned.join(salted, ["basket", "chunk"])
