"""Skew-resistant many-to-one left joins against lookup tables with unique keys."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import get_shuffle_partitions

SAMPLE_FRACTION = 0.05
# Limits how many hot keys are salted. Any other key is under an eighth of an average partition.
HOT_KEYS_PER_PARTITION = 8
# Salt buckets hash to partitions at random; this many per partition are needed to balance them.
SALT_BUCKETS_PER_PARTITION = 64

# Prefiltering scans the input two more times, so the table must be this many times larger.
PREFILTER_SIZE_RATIO = 50
SMALL_INPUT_MAX_ROWS = 2_000_000


class Lookup(NamedTuple):
    """A lookup table and its unique join key, whose columns have the same names on both sides."""

    table: DataFrame
    on: Sequence[str]


def join_lookups(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    spread_by: Sequence[str],
    costly_rows: bool = False,
) -> DataFrame:
    """Left join each lookup to ``rows``. Unmatched rows are kept with null lookup columns.

    Tables within the session's broadcast threshold are broadcast; larger ones use a shuffle
    join. In that case each hot key, including null, is salted with the hash of ``spread_by``,
    and the matching lookup row is replicated to each salt bucket. A single sample of the rows
    finds the hot keys for all large lookups; it affects only partitioning, never the result.
    Set ``costly_rows`` to materialize the rows before sampling and avoid computing them twice.
    """
    small, large = [], []
    for lookup in lookups:
        (small if fits_broadcast(lookup.table) else large).append(lookup)
    if large and costly_rows:
        rows = materialize(rows, "looked_up")
    joined = rows
    for lookup in small:
        joined = joined.join(F.broadcast(lookup.table), list(lookup.on), "left")
    for lookup, hot_keys in zip(large, _find_hot_keys(rows, large)):
        prefiltered = Lookup(prefilter_table(lookup.table, rows, lookup.on), lookup.on)
        joined = _salted_join(joined, prefiltered, hot_keys, spread_by)
    return joined


def prefilter_table(table: DataFrame, rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Semi join the table to the keys in ``rows`` if worthwhile; otherwise return it unchanged.

    Spark cannot broadcast the left side of a left or anti join, so even a small delivery would
    shuffle a huge dimension. For a small input, its keys filter the table during the scan instead.
    """
    if fits_broadcast(table):
        return table
    keys = rows.select(*on)
    exceeds_ratio = _estimate_size_bytes(
        table
    ) > PREFILTER_SIZE_RATIO * _estimate_size_bytes(keys)
    if exceeds_ratio and fits_broadcast(keys) and keys.count() <= SMALL_INPUT_MAX_ROWS:
        return table.join(F.broadcast(keys), list(on), "left_semi")
    return table


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the optimizer sizes the table within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimate_size_bytes(table) <= threshold


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _find_hot_keys(
    rows: DataFrame, lookups: Sequence[Lookup]
) -> list[dict[int, list[int]]]:
    """Return each lookup's hot key hashes, grouped by the number of salt buckets they need.

    A constant is counted alongside the keys, so the highest count is the sample size.
    A key's first occurrence says nothing about its frequency and is excluded.
    """
    if not lookups:
        return []
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    hashes = ", ".join(_hash(lookup.on) for lookup in lookups)
    top_keys = (
        rows.sample(SAMPLE_FRACTION, seed=0)
        .selectExpr(f"posexplode(array({hashes}, 0L)) AS (lookup_no, key_hash)")
        .groupBy("lookup_no", "key_hash")
        .agg(F.count("*").alias("seen"))
        .orderBy(F.desc("seen"))
        .take(HOT_KEYS_PER_PARTITION * num_partitions * len(lookups) + 1)
    )
    total_buckets = SALT_BUCKETS_PER_PARTITION * num_partitions
    hot_keys = [{} for _ in lookups]
    for lookup_index, key_hash, key_count in top_keys:
        num_buckets = total_buckets * (key_count - 1) // top_keys[0].seen
        if num_buckets and lookup_index < len(lookups):
            hot_keys[lookup_index].setdefault(1 << num_buckets.bit_length(), []).append(
                key_hash
            )
    return hot_keys


def _salted_join(
    rows: DataFrame,
    lookup: Lookup,
    hot_keys: Mapping[int, list[int]],
    spread_by: Sequence[str],
) -> DataFrame:
    if not hot_keys:
        return rows.join(lookup.table, list(lookup.on), "left")

    def bucket_count_expr(key: Sequence[str]) -> str:
        cases = (
            f"WHEN {_hash(key)} IN ({', '.join(map(str, hashes))}) THEN {count}"
            for count, hashes in hot_keys.items()
        )
        return f"CASE {' '.join(cases)} ELSE 1L END"

    # Align the join key types, because equal numbers of different types hash differently.
    row_types = dict(rows.dtypes)
    table_key = [f"try_cast({name} AS {row_types[name]})" for name in lookup.on]
    salted = rows.selectExpr(
        "*", f"pmod({_hash(spread_by)}, {bucket_count_expr(lookup.on)}) AS _salt"
    )
    salts = f"explode(sequence(0L, {bucket_count_expr(table_key)} - 1)) AS _salt"
    replicated = lookup.table.selectExpr("*", salts)
    return salted.join(replicated, [*lookup.on, "_salt"], "left").drop("_salt")


def _hash(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"
