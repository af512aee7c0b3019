"""Exact Jaccard verification of candidate groups, without materializing a row per pair.

Each group's texts are shuffled to one task, which compares their full shingle sets and returns a
spanning forest of the similarity graph. Oversized groups are split into blocks, and the most
central member (the pivot) is replicated to each block, so large near-duplicate clusters resolve in
linear time. Members not connected to the pivot are then compared with the whole group, tile by
tile, so that no edge is missed. If there are many, as with texts generated from one template, an
exact bound first prunes those that cannot meet the threshold.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    iter_bounded_spans,
    is_duplicate_key,
    mix_hash,
    offsets_to_run_indices,
    find_run_offsets,
    is_run_start,
)
from tillhouse.llm.frames import checkpoint_to_storage, rebatch_by_group
from tillhouse.llm.minhash import to_sorted_sets
from tillhouse.llm.texts import CHUNK_BYTES, text_bytes, iter_text_chunks
from tillhouse.llm.union_find import find_component_roots
from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.runtime.session import get_shuffle_partitions

Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MEMBER_KEY_COLUMNS = ["group_id", "id"]
MEMBERS_PER_BLOCK = 512
# Longer texts are weighted as multiple members, up to half a block, to also bound block size in bytes.
MEMBER_BYTES = 2048
MATRIX_CELLS = 1 << 22
RARE_SHINGLE_DIVISOR = 48
# Up to this many blocks of unmatched members are cheaper to compare than to prune. Results are the same.
LOW_BAND_THRESHOLD = 8


def link_within_groups(
    members: DataFrame,
    shingler: Shingler,
    threshold: float,
    block_size: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return checkpointed ``(id, root)`` edges connecting transitively similar members of each group.

    ``members`` must have ``group_id``, ``id``, ``centrality`` and a ``text`` with at least one shingle.
    """
    threshold_ratio = Fraction(threshold).limit_denominator()
    compare_tiles = partial(
        _compare_tiles, shingler=shingler, threshold=threshold_ratio
    )
    weight = F.least(
        F.ceil(F.octet_length("text") / MEMBER_BYTES), F.lit(block_size // 2)
    )
    block_count = F.ceil(F.sum(weight) / block_size)

    def compute_edges(tiles: DataFrame) -> DataFrame:
        partitioned = tiles.repartition(
            get_shuffle_partitions(tiles.sparkSession), "group_id", "tile"
        )
        sort_order = [F.desc("is_probe"), F.desc("centrality"), F.desc("id")]
        sorted_tiles = partitioned.sortWithinPartitions("group_id", "tile", *sort_order)
        return checkpoint_to_storage(
            sorted_tiles.mapInArrow(compare_tiles, "group_id long, id long, root long"),
            "links",
        )

    def count_bands(df: DataFrame) -> DataFrame:
        return checkpoint_to_storage(
            df.groupBy("group_id").agg(block_count.alias("bands")), "bands"
        )

    members = checkpoint_to_storage(
        members.select("group_id", "id", "centrality", "text"), "members"
    )
    pivot = F.max(F.struct("centrality", "id")).id.alias("pivot")
    groups = members.groupBy("group_id").agg(block_count.alias("blocks"), pivot)
    large_groups = checkpoint_to_storage(groups.filter("blocks > 1"), "large_groups")
    members_with_blocks = _join_group_columns(members, large_groups).fillna(
        {"blocks": 1}
    )
    block_expr = "pmod(xxhash64(id), blocks)"
    assigned_blocks_expr = (
        f"IF(id = pivot, sequence(0, blocks - 1), array({block_expr}))"
    )
    edges = compute_edges(
        _in_tiles(members_with_blocks, assigned_blocks_expr, is_probe=True)
    )
    if large_groups.isEmpty():
        return edges.select("id", "root")

    large_group_members = members_with_blocks.filter("blocks > 1")
    pivot_edges = edges.withColumnRenamed("root", "pivot")
    unmatched = checkpoint_to_storage(
        large_group_members.filter("id <> pivot").join(
            pivot_edges, [*MEMBER_KEY_COLUMNS, "pivot"], "left_anti"
        ),
        "stragglers",
    )
    band_counts = count_bands(unmatched)
    groups_to_prune = band_counts.filter(F.col("bands") > LOW_BAND_THRESHOLD)
    if not groups_to_prune.isEmpty():
        slacks = _compute_slacks(
            _join_group_columns(large_group_members, groups_to_prune).dropna(),
            shingler,
            threshold_ratio,
        )
        unmatched = checkpoint_to_storage(
            _prune_by_slack(unmatched, slacks, slacks), "stragglers"
        )
        large_group_members = _prune_by_slack(large_group_members, slacks, unmatched)
        band_counts = count_bands(unmatched)
    probe_tiles_expr = "transform(sequence(0, blocks - 1), b -> pmod(xxhash64(id), bands) * blocks + b)"
    target_tiles_expr = (
        f"transform(sequence(0, bands - 1), band -> band * blocks + {block_expr})"
    )
    probes = _in_tiles(
        _join_group_columns(unmatched, band_counts), probe_tiles_expr, is_probe=True
    )
    targets = _in_tiles(
        _join_group_columns(large_group_members, band_counts),
        target_tiles_expr,
        is_probe=False,
    )
    return edges.unionByName(compute_edges(probes.unionByName(targets))).select(
        "id", "root"
    )


def overlaps(hashes: np.ndarray, offsets: np.ndarray, probes: int) -> np.ndarray:
    """Return the intersection size of each of the first ``probes`` sets with every other set.

    Rare elements are counted pairwise, and frequent elements by matrix multiplication.
    """
    num_sets = len(offsets) - 1
    order = np.argsort(hashes)
    order = order[is_duplicate_key(hashes[order])]
    row_idx = offsets_to_run_indices(offsets)[order]
    elements = hashes[order]
    counts = np.zeros((num_sets, num_sets), np.int64)
    if (max_rare_frequency := num_sets // RARE_SHINGLE_DIVISOR) > 1:
        frequencies = np.diff(find_run_offsets(elements))
        is_rare = np.repeat(frequencies <= max_rare_frequency, frequencies)
        rare_rows = row_idx[is_rare]
        rare_elements = elements[is_rare]
        for step in range(1, max_rare_frequency):
            matches = np.flatnonzero(rare_elements[:-step] == rare_elements[step:])
            np.add.at(
                counts.reshape(-1),
                rare_rows[matches] * num_sets + rare_rows[matches + step],
                1,
            )
        counts = counts + counts.T
        row_idx = row_idx[~is_rare]
        elements = elements[~is_rare]
    col_idx = np.cumsum(is_run_start(elements)) - 1
    for start, end in pairwise(
        find_run_offsets(col_idx // max(1, MATRIX_CELLS // num_sets))
    ):
        incidence = np.zeros(
            (num_sets, col_idx[end - 1] + 1 - col_idx[start]), np.float32
        )
        incidence[row_idx[start:end], col_idx[start:end] - col_idx[start]] = 1
        counts[:probes] += (incidence[:probes] @ incidence.T).astype(np.int64)
    return counts[:probes]


def _compute_slacks(
    members: DataFrame, shingler: Shingler, threshold: Fraction
) -> DataFrame:
    """Compute a ``slack`` per member; two members whose slacks sum below zero cannot match.

    At threshold t, the symmetric difference of two matching sets is at most (1 - t) / (1 + t) of
    their combined size, and it always includes the shingles unique to either member within the
    group. A member's slack is its share of that budget minus its unique shingles.
    """
    budget_weight = threshold.denominator - threshold.numerator
    unique_penalty = sum(threshold.as_integer_ratio())

    def compute_budgets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sizes = np.diff(to_sorted_sets(*shingler(chunk["text"]))[1])
            yield chunk.select(MEMBER_KEY_COLUMNS).append_column(
                "slack", pa.array(budget_weight * sizes)
            )

    def count_shingle_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, MEMBERS_PER_BLOCK * MEMBER_BYTES):
            hashes, offsets = to_sorted_sets(*shingler(chunk["text"]))
            member_idx = offsets_to_run_indices(offsets)
            group_hashes = hashes ^ mix_hash(chunk["group_id"].to_numpy())[member_idx]
            shingles, first_idx, frequencies = np.unique(
                group_hashes, return_index=True, return_counts=True
            )
            rows = chunk.select(MEMBER_KEY_COLUMNS).take(member_idx[first_idx])
            rows = rows.append_column("shingle", pa.array(shingles.view(np.int64)))
            yield rows.append_column("holders", pa.array(frequencies))

    texts = members.select(*MEMBER_KEY_COLUMNS, "text")
    penalties = (
        texts.mapInArrow(
            count_shingle_frequencies,
            "group_id long, id long, shingle long, holders long",
        )
        .groupBy("group_id", "shingle")
        .agg(F.min("id").alias("id"), F.sum("holders").alias("holders"))
        .filter("holders = 1")
        .select(*MEMBER_KEY_COLUMNS, F.lit(-unique_penalty))
    )
    slack_terms = texts.mapInArrow(
        compute_budgets, "group_id long, id long, slack long"
    ).union(penalties)
    return checkpoint_to_storage(
        slack_terms.groupBy(MEMBER_KEY_COLUMNS).agg(F.sum("slack").alias("slack")),
        "slacks",
    )


def _prune_by_slack(
    members: DataFrame, slacks: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Keep members whose slack is null or allows a match with their group's highest-slack candidate."""
    max_slack = checkpoint_to_storage(
        candidates.groupBy("group_id").agg(F.max("slack").alias("best")), "best_slack"
    )
    members_with_slack = _join_group_columns(
        members.join(slacks, MEMBER_KEY_COLUMNS, "left"), max_slack
    )
    return members_with_slack.filter("slack IS NULL OR slack + best >= 0").drop("best")


def _join_group_columns(members: DataFrame, groups: DataFrame) -> DataFrame:
    return join_lookups(members, [Lookup(groups, ["group_id"])], spread_by=["id"])


def _in_tiles(members: DataFrame, tiles: str, is_probe: bool) -> DataFrame:
    is_probe_col = F.lit(is_probe).alias("is_probe")
    tile_col = F.explode(F.expr(tiles)).alias("tile")
    return members.select(
        "group_id", tile_col, is_probe_col, "centrality", "id", "text"
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], shingler: Shingler, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Within each tile, link every member to the first member of its connected component."""
    for batch in rebatch_by_group(batches, ["group_id", "tile"]):
        tile_offsets = find_run_offsets(
            batch["group_id"].to_numpy(), batch["tile"].to_numpy()
        )
        for start_tile, end_tile in iter_bounded_spans(
            text_bytes(batch["text"])[1][tile_offsets], CHUNK_BYTES
        ):
            rows = batch[tile_offsets[start_tile] : tile_offsets[end_tile]]
            hashes, offsets = to_sorted_sets(*shingler(rows["text"]))
            is_probe = rows["is_probe"].to_pylist()
            ids = rows["id"].to_numpy()
            roots = np.arange(len(rows))
            for start, end in pairwise(
                (
                    tile_offsets[start_tile : end_tile + 1] - tile_offsets[start_tile]
                ).tolist()
            ):
                tile_sets = (
                    hashes[offsets[start] : offsets[end]],
                    offsets[start : end + 1] - offsets[start],
                )
                roots[start:end] = start + _find_component_roots(
                    *tile_sets, sum(is_probe[start:end]), threshold
                )
            edges = pa.record_batch(
                {"group_id": rows["group_id"], "id": ids, "root": ids[roots]}
            )
            yield edges.filter(ids != ids[roots])


def _find_component_roots(
    hashes: np.ndarray, offsets: np.ndarray, probes: int, threshold: Fraction
) -> np.ndarray:
    numerator = threshold.numerator
    denominator = threshold.denominator
    if (
        len(offsets) == 3
    ):  # Fast path: most groups are pairs, which need no overlap matrix.
        sorted_hashes = np.sort(hashes)
        overlap = np.count_nonzero(sorted_hashes[1:] == sorted_hashes[:-1])
        return np.array(
            [
                0,
                (
                    0
                    if denominator * overlap >= numerator * (len(hashes) - overlap)
                    else 1
                ),
            ]
        )
    sizes = np.diff(offsets)
    overlap = overlaps(hashes, offsets, probes)
    is_similar = denominator * overlap >= numerator * (
        sizes[:probes, None] + sizes - overlap
    )
    return find_component_roots(len(sizes), *np.nonzero(is_similar))
