"""Assign documents to size-balanced shards via fixed virtual slots, using only the DataFrame API.

Each document hashes to one of a few thousand slots, and a small persisted map assigns each slot to
a shard. Rebalancing writes a new version of that map, so only documents in reassigned slots move
and every earlier layout can be reproduced.
"""

import bisect
import heapq
import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.numbering import (
    BLOCKS_PER_PARTITION,
    MAX_BLOCKS_BITS,
    add_prefix_sum,
)
from tillhouse.runtime.scratch import staged
from tillhouse.runtime.session import get_shuffle_partitions

RECORD_OVERHEAD_BYTES = 8
MAX_SLOTS = 1 << 20
UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """One version of the slot-to-shard mapping.

    Identical texts share a slot unless their hash is in ``split_texts``. The duplicates of those
    texts would fill more than half a shard, so they are distributed by ``doc_id`` instead.
    """

    version: int
    shards: int
    shard_of_slot: tuple[int, ...]
    split_texts: tuple[int, ...]


def create_slot_map(
    docs: DataFrame, map_dir: str, shards: int, slots: int = 4096
) -> SlotMap:
    """Balance document bytes across ``shards`` and write the map to ``map_dir`` as version 1.

    The slot count cannot change later, so allow on the order of a hundred slots per shard at the
    largest expected shard count. If there are no documents, slots are distributed evenly.
    """
    if not 0 < slots <= MAX_SLOTS:
        raise ValueError(f"slots must be from 1 to {MAX_SLOTS}")
    return _write_next_version(
        docs, map_dir, SlotMap(0, 0, (UNASSIGNED,) * slots, ()), shards, 0.0
    )


def rebalance(
    docs: DataFrame, map_dir: str, shards: int, tolerance: float = 0.01
) -> SlotMap:
    """Rebalance the latest map for the given documents and shard count, and write a new version.

    Slots are reassigned until every shard is within ``tolerance`` of the mean size, or no move
    improves the balance.
    """
    return _write_next_version(
        docs, map_dir, load_slot_map(docs.sparkSession, map_dir), shards, tolerance
    )


def load_slot_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> SlotMap:
    """Load a version of the slot map, defaulting to the latest."""
    versions = spark.read.parquet(map_dir)
    if version is not None:
        versions = versions.filter(F.col("version") == version)
    row = versions.orderBy(F.desc("version")).first()
    if row is None:
        raise LookupError(f"{map_dir} holds no slot map of version {version}")
    return SlotMap(
        row.version, row.shards, tuple(row.shard_of_slot), tuple(row.split_texts)
    )


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``size``, ``virtual_slot`` and ``shard`` to every row, without a shuffle.

    The size is the text's UTF-8 byte length (zero if null) plus eight. Duplicate rows and rows with
    a null id are assigned like any other. Existing columns with these three names are overwritten.
    """
    virtual_slot = _virtual_slot(F.xxhash64("text"), slot_map)
    with_slots = docs.withColumns(
        {"size": _record_size(), "virtual_slot": virtual_slot}
    )
    shard = F.get(_array_literal(slot_map.shard_of_slot, "int"), "virtual_slot")
    return with_slots.withColumn("shard", shard)


def number_within_shards(sharded_docs: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``, a gapless zero-based row number within each shard, ordered by id hash.

    Rows are numbered in blocks of that ordering, so that no task has to sort a whole shard.
    """
    target_blocks = BLOCKS_PER_PARTITION * get_shuffle_partitions(
        sharded_docs.sparkSession
    )
    block = f"shiftright(xxhash64(doc_id), {64 - min(target_blocks.bit_length(), MAX_BLOCKS_BITS)})"
    sort_keys = ["xxhash64(doc_id)", "doc_id", "virtual_slot"]
    rows = sharded_docs.select(
        "doc_id", "virtual_slot", "shard", F.struct("*").alias("row")
    )
    numbered = add_prefix_sum(
        rows, "place", "1", order_by=sort_keys, block=block, within=["shard"]
    )
    return numbered.withColumn(
        "row", F.col("row").withField(output_col, F.col("place"))
    ).select("row.*")


def write_shards(docs: DataFrame, slot_map: SlotMap, output_dir: str) -> None:
    """Write the documents as Parquet partitioned by ``shard``. ``output_dir`` must not exist."""
    sharded_docs = assign_shards(docs, slot_map)
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        output_dir
    )


def rebalance_assignment(
    shard_of_slot: Sequence[int],
    slot_bytes: Sequence[int],
    shards: int,
    tolerance: float,
) -> tuple[int, ...]:
    """Return a rebalanced slot-to-shard assignment.

    Slots without a valid shard go to the least-loaded shard, largest first. Slots are then moved
    from overloaded to underloaded shards. An empty slot counts as one byte, so that slots are
    distributed even before they hold documents.
    """
    weights = [max(size, 1) for size in slot_bytes]
    shard_slots = [[] for _ in range(shards)]
    unassigned = []
    for slot in sorted(range(len(weights)), key=weights.__getitem__):
        (
            shard_slots[shard_of_slot[slot]]
            if 0 <= shard_of_slot[slot] < shards
            else unassigned
        ).append(slot)
    loads = sorted(
        (sum(weights[slot] for slot in slots), shard)
        for shard, slots in enumerate(shard_slots)
    )
    assignment = list(shard_of_slot)
    for slot in reversed(unassigned):
        load, assignment[slot] = loads[0]
        heapq.heapreplace(loads, (load + weights[slot], assignment[slot]))

    mean = sum(weights) / shards
    overloaded = sorted((mean - load, shard) for load, shard in loads if load > mean)
    underloaded = sorted((load - mean, shard) for load, shard in loads if load <= mean)
    while overloaded and min(overloaded[0][0], underloaded[0][0]) < -tolerance * mean:
        excess = -overloaded[0][0]
        source = overloaded[0][1]
        deficit = -underloaded[0][0]
        target = underloaded[0][1]
        n_fitting = bisect.bisect_right(
            shard_slots[source], min(excess, deficit), key=weights.__getitem__
        )
        if (
            not shard_slots[source]
            or weights[shard_slots[source][0]] >= excess + deficit
        ):
            heapq.heappop(overloaded)
            continue
        slot = shard_slots[source].pop(max(n_fitting - 1, 0))
        assignment[slot] = target
        heapq.heapreplace(overloaded, (weights[slot] - excess, source))
        heapq.heapreplace(underloaded, (weights[slot] - deficit, target))
    return tuple(assignment)


def _write_next_version(
    docs: DataFrame, map_dir: str, current_map: SlotMap, shards: int, tolerance: float
) -> SlotMap:
    slots = len(current_map.shard_of_slot)
    if not 0 < shards <= slots:
        raise ValueError(f"shards must be from 1 to the number of slots, {slots}")
    doc_sizes = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _record_size().alias("size")
    )
    with staged(doc_sizes, "sizes") as sizes:
        split_texts = {*current_map.split_texts, *_find_oversized_texts(sizes, shards)}
        routing_map = replace(current_map, split_texts=tuple(sorted(split_texts)))
        by_slot = sizes.groupBy(
            _virtual_slot(F.col("text_hash"), routing_map).alias("slot")
        )
        totals = dict(
            by_slot.agg(F.sum("size")).collect()
        )  # Collects at most one row per slot.
    slot_bytes = [totals.get(slot, 0) for slot in range(slots)]
    assignment = rebalance_assignment(
        current_map.shard_of_slot, slot_bytes, shards, tolerance
    )
    new_map = SlotMap(
        current_map.version + 1, shards, assignment, routing_map.split_texts
    )
    docs.sparkSession.range(1, numPartitions=1).select(
        F.lit(shards).alias("shards"),
        _array_literal(new_map.shard_of_slot, "int").alias("shard_of_slot"),
        _array_literal(new_map.split_texts, "long").alias("split_texts"),
    ).write.parquet(f"{map_dir}/version={new_map.version}")
    return new_map


def _find_oversized_texts(sizes: DataFrame, shards: int) -> list[int]:
    """Return hashes of texts whose duplicates exceed half a shard (fewer than ``2 * shards``)."""
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    size_by_text = sizes.groupBy("text_hash").agg(F.sum("size").alias("size"))
    return [
        row.text_hash
        for row in size_by_text.filter(
            F.col("size") > total_bytes / shards / 2
        ).collect()
    ]


def _virtual_slot(text_hash: Column, slot_map: SlotMap) -> Column:
    is_split = text_hash.isin(list(slot_map.split_texts))
    routing_hash = F.when(is_split, F.xxhash64(F.col("doc_id").cast("long"))).otherwise(
        text_hash
    )
    return F.pmod(routing_hash, F.lit(len(slot_map.shard_of_slot))).cast("int")


def _record_size() -> Column:
    return (
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build an array that constant-folds to one literal, avoiding one expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
