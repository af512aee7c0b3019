"""Find documents that contain benchmark items, even with different numbers, names or units.

Items and documents are normalized to templates, and their token windows are joined by hash. Aligned
hits form a match, which counts only if its slots are consistent: values that repeat in the item
must repeat in the document, and values that differ in the item must differ in the document.
Literal tokens are joined in the same way, which detects lowercased copies.

Documents are never shuffled. A size-bounded Bloom filter of the item windows drops nearly all
document windows map-side, with no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import ranges, compute_window_hashes
from tillhouse.llm.frames import (
    select_id_and_text,
    checkpoint_to_storage,
    exclude_documents,
)
from tillhouse.llm.templates import Tokens, tokenize_literal_and_template
from tillhouse.llm.texts import iter_text_chunks
from tillhouse.llm.window_join import join_matching_windows

MIN_ITEM_TOKENS = 5
FILTER_BITS_PER_WINDOW = 512
MAX_FILTER_BITS = 1 << 28
WINDOW_SCHEMA = (
    "id long, is_template boolean, n_tokens long, n_words long, position long, hash long, "
    "slots array<long>"
)

# The item position and both slot values for each token in a pair of matching windows.
ALIGNED_TOKENS = """
    transform(item.slots, (value, n) ->
        named_struct('position', item.position + n, 'in_item', value, 'in_doc', doc.slots[n]))
"""
SLOT_PAIRS = """
    array_distinct(transform(filter(tokens, t -> t.in_item <> 0), t -> struct(t.in_item, t.in_doc)))
"""
WORD_POSITIONS = "filter(tokens, t -> t.in_item = 0).position"
# 1 if slot values map one-to-one; lower for each value that maps to multiple values.
SLOT_CONSISTENCY = """
    IF(size(pairs) = 0, 1D,
       least(size(array_distinct(pairs.in_item)), size(array_distinct(pairs.in_doc))) / size(pairs))
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_tokens: int = 13,
    min_coverage: float = 0.8,
    min_consistency: float = 0.8,
) -> DataFrame:
    """Return ``matched_tokens`` and ``coverage`` for each ``doc_id`` and leaked ``item_id``.

    A document leaks an item if matches with a slot consistency of at least ``min_consistency``
    cover ``min_tokens`` of its tokens, or the fraction ``min_coverage`` of a shorter item.
    Thresholds are inclusive. ``reparameterised`` is true if any slot value differs from the item's.
    Items shorter than the window are matched whole, and items under five tokens are too common to
    indicate contamination.

    Placeholders alone would match any numeric table, so the matches together must also contain half
    a window of literal words, or all of the item's. An item with none is only matched verbatim.

    Null texts, empty texts and rows with a null id never match. Duplicate rows count once, and
    different texts with the same id are evaluated together. Other columns are ignored, and the
    result is empty if either input is empty.
    """

    def generate_item_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for is_template, tokens in zip(
                (False, True), tokenize_literal_and_template(chunk["text"])
            ):
                lengths = np.diff(tokens.offsets)
                for width in range(min(MIN_ITEM_TOKENS, window), window + 1):
                    width_mask = np.minimum(lengths, window) == width
                    starts = ranges(
                        tokens.offsets[:-1][width_mask], lengths[width_mask]
                    )
                    hashes = compute_window_hashes(tokens.symbol, width)
                    yield _build_window_batch(
                        chunk["item_id"], is_template, tokens, hashes, starts, width
                    )

    items = select_id_and_text(benchmark, "item_id").filter("item_id IS NOT NULL")
    item_windows = checkpoint_to_storage(
        items.mapInArrow(generate_item_windows, WINDOW_SCHEMA), "item_windows"
    )
    n_windows, widths = item_windows.agg(
        F.count("*"), F.collect_set(F.size("slots"))
    ).first()
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows, n_windows)
    )

    def generate_doc_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            for is_template, tokens in zip(
                (False, True), tokenize_literal_and_template(chunk["text"])
            ):
                for width in widths:
                    hashes = compute_window_hashes(tokens.symbol, width)
                    starts = _probe_bloom_filter(hashes, bloom_filter.value)
                    if len(starts):
                        yield _build_window_batch(
                            chunk["doc_id"], is_template, tokens, hashes, starts, width
                        )

    candidate_windows = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .mapInArrow(generate_doc_windows, WINDOW_SCHEMA)
    )
    required_tokens = F.least(F.lit(min_tokens), min_coverage * F.col("n_tokens"))
    required_words = F.expr("greatest(1, least(item.n_words, size(item.slots) / 2))")
    matches = (
        join_matching_windows(
            candidate_windows, item_windows, required_tokens, required_words
        )
        .groupBy(
            "doc_id",
            "item_id",
            "is_template",
            "item.n_tokens",
            F.expr("doc.position - item.position AS shift"),
        )
        .agg(
            F.expr(f"array_distinct(flatten(collect_set({ALIGNED_TOKENS}))) AS tokens"),
            F.min(required_words).alias("needed_words"),
        )
        .withColumn("pairs", F.expr(SLOT_PAIRS))
        .filter(F.expr(SLOT_CONSISTENCY) >= min_consistency)
    )
    return (
        matches.groupBy("doc_id", "item_id", "is_template", "n_tokens")
        .agg(
            F.expr(
                "size(array_distinct(flatten(collect_set(tokens.position)))) AS matched"
            ),
            F.expr(
                f"size(array_distinct(flatten(collect_set({WORD_POSITIONS})))) AS words"
            ),
            F.min("needed_words").alias("needed_words"),
            F.expr("bool_or(exists(pairs, p -> p.in_item <> p.in_doc)) AS altered"),
        )
        .filter(F.col("matched") >= required_tokens)
        .filter("words >= needed_words")
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("matched").alias("matched_tokens"),
            F.max(F.col("matched") / F.col("n_tokens")).alias("coverage"),
            F.bool_or("altered").alias("reparameterised"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination`, preserving all columns."""
    return exclude_documents(docs, find_contamination(docs, benchmark, **options))


def _build_window_batch(
    ids: pa.Array,
    is_template: bool,
    tokens: Tokens,
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    """Build a batch of the windows at ``starts``, skipping any that cross a text boundary.

    ``n_words`` is the number of literal words in the window's source text.
    """
    text_idx = np.searchsorted(tokens.offsets, starts, "right") - 1
    in_bounds = starts + width <= tokens.offsets[text_idx + 1]
    text_idx = text_idx[in_bounds]
    starts = starts[in_bounds]
    slots = tokens.slot[starts[:, None] + np.arange(width)]
    n_words = np.diff(np.searchsorted(np.flatnonzero(tokens.slot == 0), tokens.offsets))
    return pa.record_batch(
        {
            "id": ids.take(text_idx),
            "is_template": np.full(len(starts), is_template),
            "n_tokens": np.diff(tokens.offsets)[text_idx],
            "n_words": n_words[text_idx],
            "position": starts - tokens.offsets[text_idx],
            "hash": hashes[starts].view(np.int64),
            "slots": pa.ListArray.from_arrays(
                np.arange(len(starts) + 1) * width, slots.ravel()
            ),
        }
    )


def _build_bloom_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    """Build a Bloom filter of at most 32 MiB, setting one bit for each half of a window's hash."""
    n_bits = min(MAX_FILTER_BITS, FILTER_BITS_PER_WINDOW << n_windows.bit_length())
    nonzero_words = (
        windows.selectExpr("explode(array(hash, shiftrightunsigned(hash, 32))) AS bit")
        .groupBy(F.expr(f"shiftright(bit & {n_bits - 1}, 6) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS value"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["value"].to_numpy()
    return bitset


def _probe_bloom_filter(hashes: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    """Return the positions of the hashes that the Bloom filter might contain."""

    def is_bit_set(hash_halves: np.ndarray) -> np.ndarray:
        bit = hash_halves.view(np.int64)
        return ((bitset[(bit >> 6) & (len(bitset) - 1)] >> (bit & 63)) & 1).astype(bool)

    positions = np.flatnonzero(is_bit_set(hashes))
    return positions[is_bit_set(hashes[positions] >> 32)]
