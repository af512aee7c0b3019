"""Compare all leaves in an LSH forest's dense regions without materializing a row per pair.

Leaves already in the same group need no comparison, so a large cluster of near-duplicates adds no
extra cost. Each leaf outside its region's largest group is compared with the whole region, tile by
tile. Two leaves merge their groups if they pass the size filter and the same sketch test used for
neighbouring leaves. Whether a pair is verified therefore never depends on how many other leaves
share its prefix.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import find_run_offsets
from tillhouse.llm.frames import checkpoint_to_storage, rebatch_by_group
from tillhouse.llm.lsh_forest import may_be_similar, sketches_to_words
from tillhouse.llm.union_find import find_component_roots
from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.runtime.session import get_shuffle_partitions

# Approximate leaves per tile side, and probes per batch. Neither affects the resulting groups.
LEAVES_PER_BLOCK = 2048
PROBE_BATCH_SIZE = 64


def link_groups_in_dense_regions(
    dense_regions: DataFrame,
    groups: DataFrame,
    threshold: float,
    leaves_per_block: int = LEAVES_PER_BLOCK,
) -> DataFrame:
    """Return checkpointed edges ``(doc_id, other_id)`` linking candidates' groups in each region.

    ``dense_regions`` has ``region``, ``doc_id``, ``n_shingles`` and ``sketch``. ``groups`` maps
    ``doc_id`` to ``group_id``, the id of one member. Unlisted documents form singleton groups.
    """
    joined = dense_regions.join(groups, "doc_id", "left")
    leaves = checkpoint_to_storage(
        joined.withColumn("group_id", F.coalesce("group_id", "doc_id")), "crowds"
    )
    multi_group_regions = checkpoint_to_storage(
        leaves.groupBy("region", "group_id")
        .count()
        .groupBy("region")
        .agg(
            F.max(F.struct("count", "group_id")).group_id.alias("largest"),
            F.ceil(F.sum("count") / leaves_per_block).alias("blocks"),
            F.ceil((F.sum("count") - F.max("count")) / leaves_per_block).alias("bands"),
        )
        .filter("bands > 0"),
        "divided_regions",
    )
    candidates = join_lookups(
        leaves, [Lookup(multi_group_regions, ["region"])], spread_by=["doc_id"]
    ).filter("bands > 0")
    probe_tiles_expr = "transform(sequence(0, blocks - 1), b -> pmod(xxhash64(doc_id), bands) * blocks + b)"
    target_tiles_expr = "transform(sequence(0, bands - 1), b -> b * blocks + pmod(xxhash64(doc_id), blocks))"
    tiles = (
        _in_tiles(
            candidates.filter("group_id <> largest"), probe_tiles_expr, is_probe=True
        )
        .unionByName(_in_tiles(candidates, target_tiles_expr, is_probe=False))
        .repartition(
            get_shuffle_partitions(dense_regions.sparkSession), "region", "tile"
        )
        .sortWithinPartitions("region", "tile", F.desc("is_probe"), "n_shingles")
    )
    compare = partial(_compare_tiles, threshold=threshold)
    return checkpoint_to_storage(
        tiles.mapInArrow(compare, "doc_id long, other_id long").distinct(), "bridges"
    )


def _in_tiles(leaves: DataFrame, tiles_expr: str, is_probe: bool) -> DataFrame:
    probe_flag = F.lit(is_probe).alias("is_probe")
    tile = F.explode(F.expr(tiles_expr)).alias("tile")
    return leaves.select("region", tile, probe_flag, "group_id", "n_shingles", "sketch")


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Link each group in a tile to the smallest group id in its connected component."""
    for batch in rebatch_by_group(batches, ["region", "tile"]):
        group_ids = batch["group_id"].to_numpy()
        sizes = batch["n_shingles"].to_numpy()
        sketches = sketches_to_words(batch["sketch"])
        is_probe = batch["is_probe"].to_pylist()
        tile_offsets = find_run_offsets(
            batch["region"].to_numpy(), batch["tile"].to_numpy()
        )
        edges = []
        for start, end in pairwise(tile_offsets.tolist()):
            tile = group_ids[start:end], sizes[start:end], sketches[..., start:end]
            edges.append(_find_tile_edges(*tile, sum(is_probe[start:end]), threshold))
        yield pa.record_batch(list(np.hstack(edges)), names=["doc_id", "other_id"])


def _find_tile_edges(
    group_ids: np.ndarray,
    sizes: np.ndarray,
    sketches: np.ndarray,
    n_probes: int,
    threshold: float,
) -> np.ndarray:
    """Return a tile's edge endpoints. Expects probes before targets, each sorted by size."""
    ids, group_idx = np.unique(group_ids, return_inverse=True)
    roots = np.arange(len(ids))
    target_sizes = sizes[n_probes:]
    # Size filter: the smaller set must be at least `threshold` times the size of the larger one.
    min_match_size = (threshold * sizes).astype(np.int64)
    for start in range(0, n_probes, PROBE_BATCH_SIZE):
        end = min(start + PROBE_BATCH_SIZE, n_probes)
        low = n_probes + np.searchsorted(target_sizes, min_match_size[start])
        high = n_probes + np.searchsorted(
            min_match_size[n_probes:], sizes[end - 1], "right"
        )
        left, right = np.nonzero(
            may_be_similar(
                sketches[..., start:end, None], sketches[..., None, low:high], threshold
            )
        )
        left, right = left + start, right + low
        size_mask = (sizes[left] >= min_match_size[right]) & (
            sizes[right] >= min_match_size[left]
        )
        roots = find_component_roots(
            len(ids),
            roots[group_idx[left[size_mask]]],
            roots[group_idx[right[size_mask]]],
        )[roots]
    return np.stack([ids, ids[roots]])[:, ids != ids[roots]]
