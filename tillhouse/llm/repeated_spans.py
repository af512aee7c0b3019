"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A *window* is the minimum-length substring starting at a given byte. A whole corpus is too large to
suffix-sort on one machine, so it is partitioned into blocks that co-locate equal windows:

1. A window's *anchor* is its minimizer, the shorter substring with the smallest hash. Equal windows
   have equal anchors, so windows whose anchor occurs only once are unique and are not shuffled.
2. Consecutive windows with the same anchor are shuffled as one text *fragment*. Fragments are
   deduplicated before the shuffle, and hot anchors are split using longer anchors to limit skew.
3. Each task sorts the suffixes of its block of fragments and finds the repeated windows.

Hashes are used only for partitioning. Window equality is checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    mix_hash,
    lengths_to_offsets,
    ranges,
    find_run_offsets,
    is_run_start,
    compute_window_hashes,
)
from tillhouse.llm.frames import hint_shuffle_hash, checkpoint_to_storage
from tillhouse.llm.shared_keys import find_key_collisions
from tillhouse.llm.suffix_array import flag_repeated_substrings
from tillhouse.llm.texts import to_binary_array, text_bytes, iter_text_chunks
from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.runtime.session import get_shuffle_partitions

BLOCK_BYTES = 2 << 20
WINDOWS_PER_CHUNK = 1 << 15
POSITION_MASK = (1 << 24) - 1
# In periodic text the same anchor recurs every few bytes, so group this many windows per fragment.
PERIODIC_WINDOWS = 1024
# Splitting a hot anchor divides the number of candidate positions by this, giving longer anchors.
ANCHOR_REDUCTION_FACTOR = 6
MIN_HOT_ANCHOR_BYTES = 1 << 16
REMOVAL_CHUNK_BYTES = 2 << 20

FRAGMENT_SCHEMA = "anchor long, text binary, doc_id long, start long, repeated boolean"
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor: ``start`` to ``end`` in text ``text_no``."""

    anchor: np.ndarray
    text_no: np.ndarray
    start: np.ndarray
    end: np.ndarray


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 200, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs at
    another position in any document, including an overlapping one. All occurrences are removed,
    including the first, and matches never cross document boundaries. Spans are maximal, zero-based
    and end-exclusive. They can split a multi-byte character, so decode ``kept`` leniently.

    Null text is treated as empty. Duplicate rows count as one document and get the same result, but
    different texts with the same id are separate documents. Rows with a null id are excluded from
    matching and keep all their bytes. Other columns are ignored. Empty input gives empty output.
    """
    keyed_docs, corpus_bytes = _assign_unique_doc_ids(docs)
    texts = keyed_docs.drop("given_id")
    choices = max(1, 2 * min_bytes // 3)

    def build_anchor_entries(batch: pa.RecordBatch) -> np.ndarray:
        runs = find_anchor_runs(*text_bytes(batch["text"]), min_bytes, choices)
        doc_ids = batch["doc_id"].to_numpy()[runs.text_no]
        return np.column_stack([runs.anchor, doc_ids, runs.start, runs.end])

    collisions = find_key_collisions(
        texts.filter("doc_id IS NOT NULL"),
        build_anchor_entries,
        ["anchor", "doc_id", "start", "end"],
        expected_entries=2 * corpus_bytes // choices,
    )
    runs = F.collect_set(F.struct("anchor", "start", "end")).alias("runs")
    candidates = checkpoint_to_storage(
        collisions.groupBy("doc_id").agg(runs), "suspects", depends_on_batches=True
    )
    fragments = (
        texts.join(hint_shuffle_hash(candidates), "doc_id")
        .select("doc_id", "text", F.inline("runs"))
        .selectExpr(
            "anchor",
            f"substring(text, int(start + 1), int(end - start + {min_bytes - 1})) AS text",
            "doc_id",
            "start",
            "false AS repeated",
        )
    )
    blocks = _assign_blocks(fragments, min_bytes, choices, block_bytes)
    unique_runs = blocks.groupBy("block").applyInArrow(
        lambda block: _find_unique_runs(block, min_bytes),
        "doc_id long, start long, end long",
    )
    boundaries = (
        candidates.select("doc_id", F.inline("runs"))
        .drop("anchor")
        .unionByName(unique_runs)
        .groupBy("doc_id")
        .agg(F.concat(F.collect_list("start"), F.collect_list("end")).alias("edges"))
    )
    with_boundaries = keyed_docs.join(
        hint_shuffle_hash(checkpoint_to_storage(boundaries, "edges")), "doc_id", "left"
    )
    return with_boundaries.mapInArrow(
        partial(_remove_spans, min_bytes=min_bytes), RESULT_SCHEMA
    )


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, choices: int
) -> AnchorRuns:
    """Group all windows into runs by anchor, the minimizer of their first ``choices`` positions."""
    n_windows = len(data) - min_bytes + 1
    runs = [np.empty((3, 0), np.int64)]
    for chunk_start in range(0, n_windows, WINDOWS_PER_CHUNK):
        chunk = data[chunk_start : chunk_start + WINDOWS_PER_CHUNK + min_bytes - 1]
        hashes = compute_window_hashes(chunk, min_bytes - choices + 1)[
            : len(chunk) - min_bytes + choices
        ]
        hashes = hashes.view(np.int64)
        minimizers = _sliding_minimum(
            (hashes & ~POSITION_MASK) | np.arange(len(hashes)), choices
        )
        start = np.flatnonzero(is_run_start(minimizers))
        anchor_pos = minimizers[start] & POSITION_MASK
        # Minimum hashes are skewed toward low values, so rehash them to get uniform keys.
        runs.append(
            np.stack(
                [
                    mix_hash(hashes[anchor_pos]).view(np.int64),
                    chunk_start + anchor_pos,
                    chunk_start + start,
                ]
            )
        )
    runs = np.hstack(runs)
    anchor, anchor_pos, start = runs[:, is_run_start(runs[1])]

    text_no = np.searchsorted(offsets, anchor_pos, "right") - 1
    end = np.minimum(
        np.append(start, n_windows)[1:], offsets[text_no + 1] - min_bytes + 1
    )
    start = np.maximum(start - offsets[text_no], 0)
    end = end - offsets[text_no]
    anchor, text_no, start, end = np.stack([anchor, text_no, start, end])[
        :, start < end
    ]

    # Keep the first run of a periodic region separate so that its anchor is detected as repeated.
    is_start = is_run_start(anchor, text_no, start // PERIODIC_WINDOWS)
    is_start[1:] |= is_start[:-1].copy()
    return AnchorRuns(
        anchor[is_start], text_no[is_start], start[is_start], end[np.roll(is_start, -1)]
    )


def _assign_unique_doc_ids(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return rows of ``given_id``, ``text`` and ``doc_id``, plus the corpus size in bytes.

    Each ``doc_id`` identifies a single text. The input ids are reused when possible, since they
    shuffle in far fewer bytes than hashes.
    """
    normalized = docs.selectExpr(
        "bigint(doc_id) AS given_id", "binary(coalesce(text, '')) AS text"
    )
    is_conflicting = F.expr("given_id IS NOT NULL AND min(digest) < max(digest)")
    corpus_bytes, has_id_conflicts = (
        normalized.selectExpr(
            "given_id", "length(text) AS size", "xxhash64(text) AS digest"
        )
        .groupBy("given_id")
        .agg(F.sum("size").alias("size"), is_conflicting.alias("is_shared"))
        .agg(F.sum("size"), F.bool_or("is_shared"))
        .first()
    )
    id_expr = (
        "IF(given_id IS NULL, NULL, xxhash64(given_id, text))"
        if has_id_conflicts
        else "given_id"
    )
    return normalized.withColumn("doc_id", F.expr(id_expr)), corpus_bytes or 0


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _assign_blocks(
    fragments: DataFrame, min_bytes: int, choices: int, block_bytes: int
) -> DataFrame:
    """Deduplicate the fragments and assign each to a ``block``.

    Hot anchors, whose fragments exceed the block size or the average partition size, are split
    first. Splitting stops once none remain or the anchor spans the whole window.
    """
    n_partitions = get_shuffle_partitions(fragments.sparkSession)
    balanced_dfs, total_bytes = [], 0
    while True:
        is_repeated = (
            "bool_or(repeated) OR min(doc_id) < max(doc_id) OR min(start) < max(start)"
        )
        merged = fragments.groupBy("anchor", "text").agg(
            F.min("doc_id").alias("doc_id"),
            F.min("start").alias("start"),
            F.expr(is_repeated).alias("repeated"),
        )
        distinct_fragments = checkpoint_to_storage(merged, "fragments")
        anchor_loads = distinct_fragments.groupBy("anchor").agg(
            F.sum(F.length("text")).alias("load")
        )
        level_bytes, max_load = (
            anchor_loads.agg(F.sum("load"), F.max("load")).fillna(0).first()
        )
        total_bytes += level_bytes
        load_limit = min(
            block_bytes, max(total_bytes // n_partitions, MIN_HOT_ANCHOR_BYTES)
        )
        if max_load <= load_limit or choices == 1:
            break
        hot_anchors = Lookup(
            checkpoint_to_storage(
                anchor_loads.filter(F.col("load") > load_limit), "crowded"
            ),
            ["anchor"],
        )
        flagged = join_lookups(
            distinct_fragments, [hot_anchors], spread_by=["doc_id", "start"]
        )
        balanced_dfs.append(flagged.filter("load IS NULL").drop("load"))
        choices = max(1, choices // ANCHOR_REDUCTION_FACTOR)
        split = partial(_split_fragments, min_bytes=min_bytes, choices=choices)
        fragments = flagged.filter("load IS NOT NULL").mapInArrow(
            split, FRAGMENT_SCHEMA
        )
    n_blocks = n_partitions * (total_bytes // (n_partitions * block_bytes) + 1)
    all_fragments = reduce(DataFrame.unionByName, balanced_dfs, distinct_fragments)
    block = F.pmod("anchor", F.lit(n_blocks)).cast("int")
    return all_fragments.withColumn("block", block).repartitionById(
        n_partitions, "block"
    )


def _split_fragments(
    batches: Iterator[pa.RecordBatch], min_bytes: int, choices: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, WINDOWS_PER_CHUNK):
        data, offsets = text_bytes(chunk["text"])
        runs = find_anchor_runs(data, offsets, min_bytes, choices)
        lengths = runs.end - runs.start + min_bytes - 1
        fragment_data = data[ranges(offsets[runs.text_no] + runs.start, lengths)]
        yield pa.record_batch(
            {
                "anchor": runs.anchor,
                "text": to_binary_array(fragment_data, lengths_to_offsets(lengths)),
                "doc_id": chunk["doc_id"].take(runs.text_no),
                "start": chunk["start"].to_numpy()[runs.text_no] + runs.start,
                "repeated": chunk["repeated"].take(runs.text_no),
            }
        )


def _find_unique_runs(block: pa.Table, min_bytes: int) -> pa.Table:
    """Return the runs of windows in a block that occur only once."""
    data, offsets = text_bytes(block["text"].combine_chunks())
    window_counts = np.maximum(np.diff(offsets) - min_bytes + 1, 0)
    positions = ranges(offsets[:-1], window_counts)
    fragment_idx = np.repeat(np.arange(len(block)), window_counts)
    is_repeated = (
        flag_repeated_substrings(data, positions, min_bytes)
        | np.asarray(block["repeated"])[fragment_idx]
    )
    positions = positions[~is_repeated]
    fragment_idx = fragment_idx[~is_repeated]
    run_offsets = find_run_offsets(fragment_idx, positions - np.arange(len(positions)))
    fragment_idx = fragment_idx[run_offsets[:-1]]
    start = (
        np.asarray(block["start"])[fragment_idx]
        + positions[run_offsets[:-1]]
        - offsets[fragment_idx]
    )
    doc_id = np.asarray(block["doc_id"])[fragment_idx]
    return pa.table(
        {"doc_id": doc_id, "start": start, "end": start + np.diff(run_offsets)}
    )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, REMOVAL_CHUNK_BYTES):
        texts = chunk["text"].to_pylist()
        spans = [
            _edges_to_spans(boundaries or [], min_bytes)
            for boundaries in chunk["edges"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["given_id"],
                "n_bytes": [len(text) for text in texts],
                "spans": pa.array(spans, SPANS_TYPE),
                "kept": [
                    _bytes_outside_spans(text, doc_spans)
                    for text, doc_spans in zip(texts, spans)
                ],
            }
        )


def _edges_to_spans(boundaries: list[int], min_bytes: int) -> list[tuple[int, int]]:
    """Convert candidate and unique run boundaries into the byte spans of repeated windows.

    Candidate runs are disjoint and contain the unique runs, so each boundary toggles between
    repeated and not repeated, and two boundaries at the same position cancel out.
    """
    toggles = set()
    for boundary in boundaries:
        toggles ^= {boundary}
    sorted_toggles, spans = sorted(toggles), []
    for start, end in zip(sorted_toggles[::2], sorted_toggles[1::2]):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end + min_bytes - 1))
    return spans


def _bytes_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(boundary for span in spans for boundary in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
