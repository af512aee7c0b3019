"""Find key collisions in a large set of hash entries whose keys are mostly unique.

Candidate generation produces tens of entries per input row, and very few of them collide. Entries
are therefore shuffled as packed arrays, one per batch and key range, and only colliding entries are
expanded into rows.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    is_duplicate_key,
    mix_hash,
    find_run_offsets,
    is_run_start,
)
from tillhouse.llm.texts import to_binary_array, text_bytes
from tillhouse.runtime.session import get_shuffle_partitions

ENTRIES_PER_RANGE = 500_000


def find_key_collisions(
    rows: DataFrame,
    make_entries: Callable[[pa.RecordBatch], np.ndarray],
    columns: Sequence[str],
    expected_entries: int,
) -> DataFrame:
    """Return entries that share a key with a different entry. The result may contain duplicates.

    ``make_entries`` converts a batch of rows into an int64 matrix with the given ``columns``. The
    first is the key, a uniformly distributed hash. ``expected_entries`` only sizes the key ranges.

    Hot keys cannot skew a range, because each batch sends it only one entry per key. Entries that
    collide within a batch are already confirmed and are sent together to an arbitrary range. The
    shuffle therefore depends on batch boundaries, which a retry reproduces for file-backed input.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    n_key_ranges = n_partitions * (
        expected_entries // (n_partitions * ENTRIES_PER_RANGE) + 1
    )

    def pack_entries(entries: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        key_range = ((hashes.view(np.uint64) >> 32) * n_key_ranges) >> 32
        offsets = find_run_offsets(key_range)
        return pa.record_batch(
            {
                "key_range": key_range[offsets[:-1]].astype(np.int32),
                "entries": to_binary_array(entries, offsets * len(columns)),
            }
        )

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _sort_by_key(make_entries(batch))
            first_per_key = entries[is_run_start(entries[:, 0])]
            collisions = _filter_shared_keys(entries)
            yield pack_entries(first_per_key, first_per_key[:, 0])
            yield pack_entries(
                collisions, mix_hash(np.full(len(collisions), collisions.sum()))
            )

    def extract_collisions(packed: pa.Table) -> pa.Table:
        data, _ = text_bytes(packed["entries"].combine_chunks())
        collisions = _filter_shared_keys(
            _sort_by_key(data.view(np.int64).reshape(-1, len(columns)))
        )
        return pa.table(dict(zip(columns, collisions.T)))

    packed = rows.mapInArrow(partition_entries, "key_range int, entries binary")
    partitioned = packed.repartitionById(n_partitions, "key_range")
    return partitioned.groupBy("key_range").applyInArrow(
        extract_collisions, ", ".join(f"{name} long" for name in columns)
    )


def _sort_by_key(entries: np.ndarray) -> np.ndarray:
    return entries.take(np.argsort(entries[:, 0]), axis=0)


def _filter_shared_keys(entries: np.ndarray) -> np.ndarray:
    """Deduplicate key-sorted entries and keep those whose key has multiple distinct entries."""
    entries = entries[is_duplicate_key(entries[:, 0])]
    entries = entries[np.lexsort(entries.T[::-1])]
    entries = entries[is_run_start(*entries.T)]
    return entries[is_duplicate_key(entries[:, 0])]
