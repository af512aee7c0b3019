"""Find connected components of nodes linked by shared values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup, fits_broadcast, join_lookups
from tillhouse.runtime.scratch import materialize


def add_component_id(
    nodes: DataFrame, key: str, links: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the smallest ``key`` in each node's connected component.

    ``links`` has the columns ``key`` and ``link``; nodes that share a link are neighbours.
    Each is connected only to the link's smallest node, so the edge count is linear in the number
    of nodes sharing a value. Each iteration then merges every node into its smallest neighbour.
    Keys should be hashes: with randomly ordered keys, an iteration roughly halves every path.
    """
    hubs = (
        links.groupBy("link")
        .agg(F.min(key).alias("low"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = materialize(
        join_lookups(links, [Lookup(hubs, ["link"])], spread_by=[key])
        .filter(f"low < {key}")
        .selectExpr("low", f"{key} AS high"),
        "edges",
    )
    components = nodes.withColumn(output_column, F.col(key))
    while not edges.isEmpty():
        node_mapping = edges.groupBy("high").agg(F.min("low"))
        components = _remap_nodes(
            components, node_mapping, [output_column], spread_by=[key]
        )
        if not fits_broadcast(node_mapping):
            components = materialize(components, "groups")
        remapped = _remap_nodes(
            edges, node_mapping, ["low", "high"], spread_by=["low", "high"]
        )
        edges = materialize(
            remapped.filter("low <> high")
            .selectExpr("least(low, high) AS low", "greatest(low, high) AS high")
            .distinct(),
            "edges",
        )
    return components


def _remap_nodes(
    rows: DataFrame, node_mapping: DataFrame, columns: list[str], spread_by: list[str]
) -> DataFrame:
    """Apply ``node_mapping`` to the node ids in ``columns``, leaving unmapped ids unchanged."""
    lookups = [
        Lookup(node_mapping.toDF(name, f"_{name}_to"), [name]) for name in columns
    ]
    remap_exprs = {name: f"coalesce(_{name}_to, {name}) AS {name}" for name in columns}
    return join_lookups(rows, lookups, spread_by).selectExpr(
        *(remap_exprs.get(name, name) for name in rows.columns)
    )
