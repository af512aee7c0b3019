"""Group near-duplicate embeddings by cosine similarity, using multi-probe cross-polytope LSH.

1. Identical vectors are deduplicated and counted, so duplicates add no further work.
2. Each vector is indexed in one primary bucket per hash table, and also probes a few others.
3. A bucket's query vectors (those probing it) are compared with its indexed vectors by cosine
   similarity, with large buckets split into tiles. A pair counts only in the first table that finds
   it, so pairs are never shuffled: each task returns link counts and a spanning forest.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import iter_bounded_spans, ranges, find_run_offsets
from tillhouse.llm.cross_polytope import (
    PROBES,
    HashPlan,
    compute_bucket_keys,
    build_hash_plan,
)
from tillhouse.llm.frames import checkpoint_to_storage, rebatch_by_group
from tillhouse.llm.shared_keys import find_key_collisions
from tillhouse.llm.texts import to_binary_array, text_bytes
from tillhouse.llm.union_find import connected_components, find_component_roots
from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.runtime.session import get_shuffle_partitions

TILE_SIZE = 512
HASH_CHUNK_SIZE = 1 << 17
TABLE_KEY_BYTES = 8 * PROBES
IS_VALID_VECTOR = """
    vec_id IS NOT NULL
    AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))
    AND exists(embedding, x -> x <> 0)
"""


def similar_vector_components(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per ``(vec_id, embedding)``.

    Vectors are linked if their double-precision cosine similarity is at least ``threshold``. There
    are no false positives. A pair at the threshold is found with probability ``recall``, and more
    similar pairs with higher probability. Each connected component is identified by its smallest
    id, and that vector is kept.

    Null, empty and zero vectors, and those with a null or non-finite element, are never linked, nor
    are vectors of different dimensions. Duplicate rows count once and get the same result. Rows
    with a null id are kept and have no component. Other columns are ignored. Empty input gives
    empty output.
    """
    digest = "array(xxhash64(embedding), xxhash64(size(embedding), embedding))"
    with_digest = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        f"IF({IS_VALID_VECTOR}, {digest}, NULL) AS digest",
    )
    plan = build_hash_plan(vectors.count(), threshold, recall)
    distinct_vectors = (
        with_digest.filter("digest IS NOT NULL")
        .groupBy("digest", "embedding")
        .agg(
            F.min("vec_id").alias("vec_id"), F.count_distinct("vec_id").alias("copies")
        )
    )
    schema = f"{distinct_vectors.schema.toDDL()}, keys binary"
    distinct_vectors = checkpoint_to_storage(
        distinct_vectors.mapInArrow(partial(_add_bucket_keys, plan=plan), schema),
        "vectors",
    )
    tiles = _build_tiles(distinct_vectors, plan, tile_side)
    verify = partial(_verify_tiles, threshold=threshold)
    links = checkpoint_to_storage(
        tiles.mapInArrow(verify, "vec_id long, root long, n_links long"), "links"
    )

    components = connected_components(links.select("vec_id", "root")).toDF(
        "vec_id", "component"
    )
    degrees = links.groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    results_by_digest = checkpoint_to_storage(
        distinct_vectors.join(degrees.join(components, "vec_id"), "vec_id", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "digest",
            "coalesce(others, 0) + copies - 1 AS n_links",
            "coalesce(component, vec_id) AS component",
        ),
        "answers",
    )
    joined = join_lookups(
        with_digest.drop("embedding"),
        [Lookup(results_by_digest, ["digest"])],
        spread_by=["vec_id"],
    )
    return joined.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "vec_id <=> coalesce(component, vec_id) AS kept",
    )


def _build_tiles(
    distinct_vectors: DataFrame, plan: HashPlan, tile_side: int
) -> DataFrame:
    """Assign vectors to comparison tiles, sorted by bucket and tile within each partition.

    Only buckets with an indexed vector and at least one other vector are included. A tile pairs a
    block of query vectors (``is_visitor``) with a block of indexed vectors (``is_resident``).
    Indexed vectors also query their own bucket.
    """
    probes = find_key_collisions(
        distinct_vectors.select("vec_id", "keys"),
        _build_probe_entries,
        ["bucket", "vec_id", "probe"],
        expected_entries=distinct_vectors.count() * plan.tables * PROBES,
    )
    probes = probes.distinct().withColumn("at_home", F.col("probe") % PROBES == 0)
    probes = checkpoint_to_storage(probes, "visits", depends_on_batches=True)
    grid_sizes = probes.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_side).alias("height"),
        F.ceil(F.count_if("at_home") / tile_side).alias("width"),
    )
    tile_row = "pmod(xxhash64(vec_id), height)"
    tile_column = "pmod(xxhash64(vec_id), width)"
    query_tiles = f"transform(sequence(0, width - 1), c -> {tile_row} * width + c)"
    index_tiles = f"transform(sequence(0, height - 1), r -> r * width + {tile_column})"
    tile = f"explode(IF(at_home, array_union({query_tiles}, {index_tiles}), {query_tiles}))"
    return (
        join_lookups(probes, [Lookup(grid_sizes, ["bucket"])], spread_by=["vec_id"])
        .filter("width > 0")
        .withColumn("tile", F.expr(tile))
        .join(distinct_vectors, "vec_id")
        .selectExpr(
            "bucket",
            "tile",
            f"tile DIV width = {tile_row} AS is_visitor",
            f"at_home AND tile % width = {tile_column} AS is_resident",
            "vec_id",
            "copies",
            "embedding",
            f"substring(keys, 1, int(probe DIV {PROBES}) * {TABLE_KEY_BYTES}) AS earlier_keys",
        )
        .repartition(
            get_shuffle_partitions(distinct_vectors.sparkSession), "bucket", "tile"
        )
        .sortWithinPartitions("bucket", "tile")
    )


def _add_bucket_keys(
    batches: Iterator[pa.RecordBatch], plan: HashPlan
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in iter_bounded_spans(
            batch["embedding"].offsets.to_numpy(), HASH_CHUNK_SIZE
        ):
            chunk = batch[start:end]
            values, offsets = _scale_embeddings(chunk["embedding"])
            dimensions = np.diff(offsets)
            keys = np.empty((len(chunk), plan.tables, PROBES), np.int64)
            for dimension in np.unique(dimensions):
                indices = np.flatnonzero(dimensions == dimension)
                matrix = values[ranges(offsets[indices], dimensions[indices])].reshape(
                    -1, dimension
                )
                keys[indices] = compute_bucket_keys(matrix, plan)
            yield chunk.append_column(
                "keys", to_binary_array(keys.reshape(len(chunk), -1))
            )


def _build_probe_entries(batch: pa.RecordBatch) -> np.ndarray:
    keys = text_bytes(batch["keys"])[0].view(np.int64).reshape(len(batch), -1)
    columns = np.broadcast_arrays(
        keys, batch["vec_id"].to_numpy()[:, None], range(keys.shape[1])
    )
    return np.stack(columns, axis=2).reshape(-1, 3)


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, ["bucket", "tile"]):
        bucket, tile, is_query, is_indexed, ids, copy_counts = map(
            np.asarray, batch.columns[:6]
        )
        values, offsets = _scale_embeddings(batch["embedding"])
        norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
        key_bytes, key_offsets = text_bytes(batch["earlier_keys"])
        root = np.arange(len(batch))
        n_links = np.zeros(len(batch), np.int64)
        for start, end in pairwise(find_run_offsets(bucket, tile).tolist()):
            tile_slice = slice(start, end)
            matrix = values[offsets[start] : offsets[end]].reshape(end - start, -1)
            left = np.flatnonzero(is_query[tile_slice])
            right = np.flatnonzero(is_indexed[tile_slice])
            norm_products = np.outer(norms[tile_slice][left], norms[tile_slice][right])
            cosine = matrix[left] @ matrix[right].T / norm_products
            pairs = np.nonzero(
                (cosine >= threshold)
                & (ids[tile_slice][left, None] < ids[tile_slice][right])
            )
            if len(pairs[0]):
                earlier_keys = key_bytes[key_offsets[start] : key_offsets[end]].view(
                    np.int64
                )
                earlier_keys = earlier_keys.reshape(end - start, -1, PROBES)
                left, right = _drop_seen_pairs(
                    left[pairs[0]], right[pairs[1]], earlier_keys
                )
                np.add.at(n_links[tile_slice], left, copy_counts[tile_slice][right])
                np.add.at(n_links[tile_slice], right, copy_counts[tile_slice][left])
                root[tile_slice] = start + find_component_roots(
                    end - start, left, right
                )
        links = pa.record_batch({"vec_id": ids, "root": ids[root], "n_links": n_links})
        yield links.filter(n_links > 0)


def _drop_seen_pairs(
    query_rows: np.ndarray, indexed_rows: np.ndarray, earlier_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for keys in earlier_keys.swapaxes(0, 1):
        if not len(query_rows):
            break
        is_unseen = (keys[query_rows] != keys[indexed_rows, :1]).all(axis=1)
        query_rows = query_rows[is_unseen]
        indexed_rows = indexed_rows[is_unseen]
    return query_rows, indexed_rows


def _scale_embeddings(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the vectors, scaling each by a power of two so that squaring cannot overflow."""
    offsets = embeddings.offsets.to_numpy() - embeddings.offsets[0].as_py()
    values = embeddings.flatten().cast(pa.float64()).to_numpy()
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, np.repeat(-exponents, np.diff(offsets))), offsets
