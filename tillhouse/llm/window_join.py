"""Join document windows to benchmark item windows, avoiding join explosion on common phrases.

A phrase like "which of the following statements is true of the" can appear in thousands of items
and a third of the corpus. A plain join would produce their Cartesian product. Common windows are
therefore only joined for candidate leak pairs: those that also share a rare window, and those
whose common windows alone cover enough of the item. This preserves every matching window of a leak.
Placeholder-only windows also count as common, because any numeric table repeats them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import checkpoint_to_storage
from tillhouse.operators.lookup import Lookup, join_lookups

# Windows in more items than this are common. Affects the query plan, never which leaks are found.
FEW_ITEMS = 8

WINDOW_KEY = ["hash", "is_template"]
PAIR_KEY = ["doc_id", "item_id", "is_template"]
ITEM_TOKENS = "sequence(item.position, item.position + size(item.slots) - 1)"
ITEM_WORDS = f"filter({ITEM_TOKENS}, (token, n) -> item.slots[n] = 0)"


def join_matching_windows(
    doc_windows: DataFrame,
    item_windows: DataFrame,
    min_tokens: Column,
    min_words: Column | int = 0,
) -> DataFrame:
    """Return matching ``doc`` and ``item`` windows with ``doc_id``, ``item_id`` and ``is_template``.

    Both inputs have ``id``, ``is_template``, ``n_tokens``, ``position``, ``hash`` and ``slots``;
    ``item_windows`` should be materialized. A document-item pair may be pruned only if its matches
    cover fewer item tokens than ``min_tokens``, an expression over the item's ``n_tokens``, or fewer
    non-placeholder words than ``min_words``, an expression over ``item``. Additional input columns
    become fields of the ``doc`` and ``item`` structs.
    """
    docs = _prepare_join_side(doc_windows, "doc")
    items = _prepare_join_side(item_windows, "item")
    is_placeholder_only = ~F.bool_or(F.array_contains("item.slots", 0))
    is_common = ((F.count_distinct("item_id") > FEW_ITEMS) | is_placeholder_only).alias(
        "is_stock"
    )
    common_keys = checkpoint_to_storage(
        items.groupBy(WINDOW_KEY).agg(is_common).filter("is_stock"), "stock_windows"
    )
    if common_keys.isEmpty():
        return docs.join(items, WINDOW_KEY)
    rare_in_docs, common_in_docs = _split_rare_and_common(
        checkpoint_to_storage(docs, "doc_windows"), common_keys, "doc_id"
    )
    rare_in_items, common_in_items = _split_rare_and_common(
        items, common_keys, "item_id"
    )
    rare_matches = checkpoint_to_storage(
        rare_in_docs.join(rare_in_items, WINDOW_KEY), "rare_hits"
    )
    common_matches = (
        rare_matches.select(PAIR_KEY)
        .union(
            _find_overlapping_pairs(
                common_in_docs, common_in_items, min_tokens, F.lit(min_words)
            )
        )
        .distinct()
        .join(common_in_items, ["item_id", "is_template"])
        .join(common_in_docs, ["doc_id", *WINDOW_KEY])
    )
    return rare_matches.unionByName(common_matches)


def _prepare_join_side(windows: DataFrame, side: str) -> DataFrame:
    window_struct = F.struct(*windows.drop("id", *WINDOW_KEY).columns).alias(side)
    return windows.select(*WINDOW_KEY, F.col("id").alias(f"{side}_id"), window_struct)


def _split_rare_and_common(
    windows: DataFrame, common_keys: DataFrame, id_col: str
) -> tuple[DataFrame, DataFrame]:
    flagged = checkpoint_to_storage(
        join_lookups(windows, [Lookup(common_keys, WINDOW_KEY)], spread_by=[id_col]),
        "marked_windows",
    )
    rare = flagged.filter("is_stock IS NULL")
    common = flagged.filter("is_stock")
    return rare.drop("is_stock"), common.drop("is_stock")


def _find_overlapping_pairs(
    docs: DataFrame, items: DataFrame, min_tokens: Column, min_words: Column
) -> DataFrame:
    """Return document-item pairs meeting both coverage thresholds, scoring each distinct hash set once."""
    doc_hash_sets = (
        docs.groupBy("doc_id", "is_template")
        .agg(F.sort_array(F.collect_set("hash")).alias("hashes"))
        .withColumn("roster", F.xxhash64("hashes"))
    )
    qualifying_overlaps = (
        doc_hash_sets.drop("doc_id")
        .distinct()
        .select("roster", "is_template", F.explode("hashes").alias("hash"))
        .join(items, WINDOW_KEY)
        .groupBy("roster", "is_template", "item_id", "item.n_tokens")
        .agg(
            F.expr(
                f"size(array_distinct(flatten(collect_set({ITEM_TOKENS})))) AS covered"
            ),
            F.expr(
                f"size(array_distinct(flatten(collect_set({ITEM_WORDS})))) AS words"
            ),
            F.min(min_words).alias("needed_words"),
        )
        .filter(F.col("covered") >= min_tokens)
        .filter("words >= needed_words")
    )
    return doc_hash_sets.join(qualifying_overlaps, ["roster", "is_template"]).select(
        PAIR_KEY
    )
