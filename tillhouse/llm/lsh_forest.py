"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each MinHash signature is split into one label per tree. Sorting a tree's labels orders its leaves
so that documents with the longest common prefix are adjacent. Each document's prefix is shortened
until its region contains enough neighbours: it stays long among many duplicates and falls back to
``MIN_DEPTH`` where the corpus is sparse. The number of pairs is linear in the corpus size, and they
connect large near-duplicate clusters transitively. In a dense region, however, unrelated documents
can sort between two near-duplicates, so its leaves are also returned for exhaustive comparison by
:mod:`tillhouse.llm.crowds`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.arrays import mix_hash, find_run_offsets, compute_window_hashes
from tillhouse.llm.frames import checkpoint_to_storage
from tillhouse.llm.minhash import SIGNATURE_SIZE
from tillhouse.llm.texts import to_binary_array, text_bytes

TREE_COUNT = 16
MAX_DEPTH = SIGNATURE_SIZE // TREE_COUNT
# All but 1 in 100,000 pairs with similarity 0.8 share a prefix of this length in at least one tree.
MIN_DEPTH = 3
REGION_NEIGHBOURS = 3
# A label is the tree index followed by its symbols, two bytes each.
LABEL_BYTES = 2 * (1 + MAX_DEPTH)
# Estimated similarity may be this far below the threshold: over four standard errors of a sketch.
SKETCH_TOLERANCE = 0.2

LEAF_COLUMNS = ["doc_id", "n_shingles", "sketch"]
# Pairs set other_id, partition-boundary leaves set label, and dense-region leaves set region.
CANDIDATE_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "other_id", "depth", "region", "n_shingles"], pa.int64())
    | dict.fromkeys(["label", "sketch"], pa.binary())
)


def compute_labels_and_sketches(signatures: np.ndarray) -> dict[str, pa.Array]:
    """Compute each signature's tree ``labels`` and a ``sketch`` of two separate hash bits per value."""
    hashed = mix_hash(signatures)
    symbols = hashed.astype(np.uint16).reshape(-1, TREE_COUNT, MAX_DEPTH)
    tree_ids = np.broadcast_to(
        np.arange(TREE_COUNT, dtype=np.uint16)[:, None], (len(symbols), TREE_COUNT, 1)
    )
    labels = np.concatenate([tree_ids, symbols], axis=2).reshape(len(symbols), -1)
    bit_planes = [
        np.packbits(((hashed >> bit) & 1).astype(bool), axis=1) for bit in (32, 33)
    ]
    return {
        "labels": to_binary_array(labels),
        "sketch": to_binary_array(np.hstack(bit_planes)),
    }


def may_be_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of the sketch pairs (see :func:`sketches_to_words`) that may meet ``threshold``."""
    mismatches = np.bitwise_count((left[0] ^ right[0]) | (left[1] ^ right[1])).sum(
        0, np.uint16
    )
    # Different values still collide on both bits 25% of the time.
    return mismatches <= int((1 - threshold + SKETCH_TOLERANCE) * 0.75 * SIGNATURE_SIZE)


def sketches_to_words(sketches: pa.Array) -> np.ndarray:
    """Convert sketches to 64-bit words, indexed by bit plane, word and leaf."""
    words = text_bytes(sketches)[0].view(np.uint64).reshape(len(sketches), 2, -1)
    return np.ascontiguousarray(words.transpose(1, 2, 0))


def find_pairs_and_dense_regions(
    leaves: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return checkpointed neighbour pairs and the leaves of dense regions, which may contain more.

    Each pair has ``doc_id``, ``other_id`` and ``depth``, the common prefix length summed over trees.
    Each dense-region leaf has a ``region``, its hashed ``MIN_DEPTH`` prefix, instead of its labels.

    ``leaves`` must have ``doc_id``, ``n_shingles``, ``labels`` and ``sketch``. Leaves are range
    partitioned by label and then id, so a skewed label is spread across many tasks. A second pass
    pairs the first and last few leaves of each partition across partition boundaries.
    """

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tail = []
        for batch in batches:
            if not tail:
                yield _build_boundary_batch(batch[:REGION_NEIGHBOURS])
            batch = pa.concat_batches([*tail, batch])
            yield _find_neighbour_pairs(batch, threshold)
            yield _find_dense_region_leaves(batch)
            tail = [batch[-REGION_NEIGHBOURS:]]
        yield from map(_build_boundary_batch, tail)

    label_expr = f"substring(labels, tree * {LABEL_BYTES} + 1, {LABEL_BYTES}) AS label"
    sorted_leaves = (
        leaves.withColumn("tree", F.explode(F.lit(list(range(TREE_COUNT)))))
        .selectExpr(*LEAF_COLUMNS, label_expr)
        .repartitionByRange("label", "doc_id")
        .sortWithinPartitions("label", "doc_id")
    )
    schema = from_arrow_schema(CANDIDATE_SCHEMA)
    candidates = checkpoint_to_storage(
        sorted_leaves.mapInArrow(generate_candidates, schema), "neighbours"
    )
    boundary_candidates = (
        candidates.where("label IS NOT NULL")
        .select(*LEAF_COLUMNS, "label")
        .repartition(1)  # Only six leaves per range partition.
        .sortWithinPartitions("label", "doc_id")
        .mapInArrow(generate_candidates, schema)
    )
    candidates = candidates.unionByName(boundary_candidates)
    pairs = candidates.where("doc_id <> other_id").groupBy("doc_id", "other_id")
    dense_leaves = (
        candidates.where("region IS NOT NULL")
        .select("region", *LEAF_COLUMNS)
        .distinct()
    )
    return (
        checkpoint_to_storage(pairs.agg(F.sum("depth").alias("depth")), "pairs"),
        dense_leaves,
    )


def compute_region_depths(
    prefix_lengths: list[np.ndarray], num_leaves: int
) -> np.ndarray:
    """Return the deepest level at which each leaf has enough neighbours, at least ``MIN_DEPTH``.

    ``prefix_lengths[k]`` holds each leaf's common prefix length with the leaf ``k + 1`` positions later.
    """
    neighbour_depths = np.zeros((2 * len(prefix_lengths), num_leaves), np.int64)
    for step, depths in enumerate(prefix_lengths):
        neighbour_depths[2 * step, : len(depths)] = depths
        neighbour_depths[2 * step + 1, num_leaves - len(depths) :] = depths
    return np.maximum(
        np.sort(neighbour_depths, axis=0)[-len(prefix_lengths)], MIN_DEPTH
    )


def _find_neighbour_pairs(leaves: pa.RecordBatch, threshold: float) -> pa.RecordBatch:
    num_leaves = len(leaves)
    doc_ids = leaves["doc_id"].to_numpy()
    labels = text_bytes(leaves["label"])[0].view(np.uint16).reshape(num_leaves, -1)
    prefix_lengths = [
        np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1
    ]
    for step in range(1, REGION_NEIGHBOURS):
        prefix_lengths.append(
            np.minimum(prefix_lengths[-1][:-1], prefix_lengths[0][step:])
        )
    region_depths = compute_region_depths(prefix_lengths, num_leaves)
    pairs = []
    for step, depths in enumerate(prefix_lengths, 1):
        # Adjacent leaves only need MIN_DEPTH; otherwise an edge between two deep regions could be missed.
        required_depth = (
            MIN_DEPTH
            if step == 1
            else np.minimum(region_depths[:-step], region_depths[step:])
        )
        left = np.flatnonzero(depths >= required_depth)
        pairs.append([left, left + step, depths[left]])
    left, right, depth = np.hstack(pairs)

    sketches = sketches_to_words(leaves["sketch"])
    return _build_candidate_batch(
        doc_id=np.minimum(doc_ids[left], doc_ids[right]),
        other_id=np.maximum(doc_ids[left], doc_ids[right]),
        depth=depth,
    ).filter(may_be_similar(sketches[..., left], sketches[..., right], threshold))


def _find_dense_region_leaves(leaves: pa.RecordBatch) -> pa.RecordBatch:
    """Return leaves that share a ``MIN_DEPTH`` prefix with at least ``REGION_NEIGHBOURS`` others."""
    labels = text_bytes(leaves["label"])[0].view(np.uint16)
    region_ids = compute_window_hashes(labels, 1 + MIN_DEPTH)[:: 1 + MAX_DEPTH].view(
        np.int64
    )
    region_sizes = np.diff(find_run_offsets(region_ids))
    batch = _build_candidate_batch(
        region=region_ids, **{name: leaves[name] for name in LEAF_COLUMNS}
    )
    return batch.filter(np.repeat(region_sizes > REGION_NEIGHBOURS, region_sizes))


def _build_boundary_batch(leaves: pa.RecordBatch) -> pa.RecordBatch:
    return _build_candidate_batch(
        **{name: leaves[name] for name in [*LEAF_COLUMNS, "label"]}
    )


def _build_candidate_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["doc_id"]), field.type)
        for field in CANDIDATE_SCHEMA
    }
    return pa.record_batch(null_columns | columns, CANDIDATE_SCHEMA)
