"""Insert-if-absent helpers for Parquet tables: find new rows and the current maximum key."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.bitmaps import bit, word
from tillhouse.model.tables import RANGE_SUFFIX, range_start
from tillhouse.operators.lookup import fits_broadcast, prefilter_table
from tillhouse.operators.numbering import get_id_range
from tillhouse.runtime.scratch import materialize

# The filter pushed down to Parquet excludes this many of the widest gaps between incoming ids.
SKIPPED_GAPS = 15


def anti_join_stored(
    stored: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``on`` columns have no match in the stored table.

    List the most selective column first. Only that column is used to prefilter a large table, so
    the branches of a union can reuse one broadcast even if they differ in another column.
    """
    stored_keys = stored.select(*on)
    if not fits_broadcast(stored_keys):
        stored_keys = prefilter_table(
            stored_keys, rows, on[:1]
        ).distinct()  # Shuffle hot keys only once.
    return rows.join(stored_keys, list(on), "left_anti")


def anti_join_by_id(stored: DataFrame, rows: DataFrame, id_column: str) -> DataFrame:
    """Like :func:`anti_join_stored` on an integer id, for wide rows of which many already exist.

    Ids are compared first, and :func:`build_id_range_filter` limits full-row reads to ranges with
    a new id. Stored ids in those ranges are removed with a bitmap, so the rows are shuffled only
    if the bitmap is too large to broadcast.
    """
    stored_ids = stored.select(id_column)
    range_filter = build_id_range_filter(
        anti_join_stored(stored_ids, rows.select(id_column), [id_column]), id_column
    )
    candidates = range_filter(rows)
    if not range_filter(stored_ids).isEmpty():
        by_word = range_filter(stored_ids).groupBy(
            F.expr(f"{word(id_column)} AS _word")
        )
        bitmap = materialize(
            by_word.agg(F.expr(f"bit_or({bit(id_column)}) AS _bits")), "stored_ids"
        )
        is_stored = f"{word(id_column)} = _word AND {bit(id_column)} & _bits <> 0"
        candidates = candidates.join(bitmap, F.expr(is_stored), "left_anti")
    return candidates.union(rows.filter(F.col(id_column).isNull()))


def get_distinct_new_rows(
    delivery: DataFrame, id_column: str, *stored: DataFrame
) -> DataFrame:
    """Deduplicate a delivery by id and drop the ids that exist in any of the stored tables.

    Each table scan is pruned to the delivery's id ranges with :func:`build_id_range_filter`.
    """
    rows = delivery.dropDuplicates([id_column])
    range_filter = build_id_range_filter(delivery, id_column)
    for table in stored:
        rows = anti_join_stored(range_filter(table), rows, [id_column])
    return rows


def build_id_range_filter(
    rows: DataFrame, id_column: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a stored table to the id ranges present in ``rows``.

    Tables that expose their range column get partition pruning: a redelivered id scans one range,
    and ids beyond the stored ranges scan nothing. Other tables skip row groups using Parquet
    statistics, to the extent that they were written in id order.
    """
    ids = F.col(id_column)
    range_column = id_column + RANGE_SUFFIX
    by_range = rows.filter(ids.isNotNull()).groupBy(
        F.expr(range_start(id_column)).alias("start")
    )
    id_ranges = sorted(
        by_range.agg(F.min(ids).alias("low"), F.max(ids).alias("high")).collect()
    )
    if not id_ranges:
        return lambda table: table.limit(0)
    gaps = sorted(pairwise(id_ranges), key=lambda pair: pair[0].high - pair[1].low)[
        :SKIPPED_GAPS
    ]
    outside_gaps = ((ids <= before.high) | (ids >= after.low) for before, after in gaps)
    id_predicate = reduce(
        operator.and_, outside_gaps, ids.between(id_ranges[0].low, id_ranges[-1].high)
    )
    in_ranges = f"{range_column} IN ({', '.join(f'{id_range.start}L' for id_range in id_ranges)})"

    def apply_filter(table: DataFrame) -> DataFrame:
        return (
            table.filter(in_ranges) if range_column in table.columns else table
        ).filter(id_predicate)

    return apply_filter


def last_key(stored: DataFrame, key: str) -> int:
    """Return the maximum key in the stored table, or 0 if it is empty."""
    return get_id_range(stored, key)[1]
