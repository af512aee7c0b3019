"""Compute the connected components of an edge list with distributed union-find."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import mix_hash
from tillhouse.llm.frames import checkpoint_to_storage
from tillhouse.operators.lookup import Lookup, join_lookups

EDGES_PER_TASK = 1_000_000
STAR_SCHEMA = "node long, root long, priority long"


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component``, the smallest node reachable from it.

    ``edges_df`` has two long columns and is read more than once, so materialise it first. Each
    iteration repartitions the edges round-robin and runs union-find within each partition. Nodes
    are then contracted into their best-ranked root, which roughly halves every chain because roots
    are ranked by a newly seeded hash. No task holds more than ``edges_per_task`` edges.
    """
    edges_df = edges_df.toDF("node", "root")
    mappings = []
    while (num_partitions := -(-edges_df.count() // edges_per_task)) > 1:
        local_union_find = partial(_union_find_partition, seed=len(mappings) + 1)
        local_roots_df = checkpoint_to_storage(
            edges_df.repartition(num_partitions).mapInArrow(
                local_union_find, STAR_SCHEMA
            ),
            "stars",
        )
        mapping_df = checkpoint_to_storage(
            local_roots_df.groupBy("node").agg(
                F.expr("min_by(root, priority) AS root")
            ),
            "moves",
        )
        contracted_df = _remap_nodes(
            local_roots_df.drop("priority"), mapping_df, ["node", "root"]
        ).filter("node <> root")
        canonical_df = contracted_df.selectExpr(
            "greatest(node, root) AS node", "least(node, root) AS root"
        )
        edges_df = checkpoint_to_storage(canonical_df.distinct(), "links")
        mappings.append(mapping_df)
    roots_df = checkpoint_to_storage(
        edges_df.coalesce(1)
        .mapInArrow(_union_find_partition, STAR_SCHEMA)
        .drop("priority"),
        "roots",
    )
    for mapping_df in reversed(mappings):
        roots_df = checkpoint_to_storage(
            _remap_nodes(mapping_df, roots_df, ["root"]), "roots"
        )
    if mappings:
        roots_df = checkpoint_to_storage(
            _remap_nodes(
                roots_df, roots_df.groupBy("root").agg(F.min("node")), ["root"]
            ),
            "roots",
        )
    return roots_df.toDF("node", "component")


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the roots of nodes ``range(num_nodes)`` using vectorised union-find with pointer jumping."""
    parent = np.arange(num_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        left, right = left[left != right], right[left != right]
    return parent


def _union_find_partition(
    batches: Iterator[pa.RecordBatch], seed: int = 0
) -> Iterator[pa.RecordBatch]:
    """Yield each node in a partition with its root: the minimum by hash if seeded, else by value."""
    endpoints = [np.stack([batch["node"], batch["root"]]) for batch in batches]
    if endpoints:
        endpoints = np.hstack(endpoints)
        sort_keys = (
            mix_hash(mix_hash(endpoints) + seed).view(np.int64) if seed else endpoints
        )
        priority, first_indices, (left, right) = np.unique(
            sort_keys, return_index=True, return_inverse=True
        )
        nodes = endpoints.ravel()[first_indices]
        root_indices = find_component_roots(len(priority), left, right)
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[root_indices],
                "priority": priority[root_indices],
            }
        )


def _remap_nodes(
    rows: DataFrame, mapping_df: DataFrame, columns: list[str]
) -> DataFrame:
    lookups = [Lookup(mapping_df.toDF(name, f"new_{name}"), [name]) for name in columns]
    remapped_columns = {name: F.coalesce(f"new_{name}", name) for name in columns}
    return (
        join_lookups(rows, lookups, spread_by=rows.columns)
        .withColumns(remapped_columns)
        .select(*rows.columns)
    )
