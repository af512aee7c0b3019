"""Distributed prefix sums and gapless row numbering.

A window over a whole table, or over one hot group, runs in a single task. These operators split
the ordered rows into blocks, sum each block independently and accumulate only the block totals.
A row's block depends only on the row itself, so results are deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.runtime.session import get_shuffle_partitions

IDS_PER_BLOCK_BITS = 14
MAX_BLOCKS_BITS = 16
BLOCKS_PER_PARTITION = 8


def add_prefix_sum(
    rows: DataFrame,
    output_column: str,
    value_expr: str,
    *,
    order_by: Sequence[str],
    block: str,
    within: Sequence[str] = (),
    extra_levels: int = 0,
    totals_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_column`` with the exclusive prefix sum of ``value_expr`` per ``within`` group.

    Rows are ordered by the integer SQL expression ``block``, then by ``order_by``; neither the
    block nor the group key may be null. A group may span up to 2^16 blocks, multiplied by 2^16 for
    each of ``extra_levels``. The input is read twice; pass ``totals_from`` to compute the block
    totals from a cheaper equivalent instead.
    """
    block_column, total, offset = (
        f"_{output_column}_{suffix}" for suffix in ("block", "total", "offset")
    )
    keys = [*within, block_column]
    totals = (
        (rows if totals_from is None else totals_from)
        .groupBy(*within, F.expr(block).alias(block_column))
        .agg(F.expr(f"sum({value_expr}) AS {total}"))
    )
    if extra_levels:
        offsets = add_prefix_sum(
            totals,
            offset,
            total,
            order_by=[block_column],
            block=f"shiftright({block_column}, {MAX_BLOCKS_BITS})",
            within=within,
            extra_levels=extra_levels - 1,
        )
    else:
        offsets = totals.withColumn(
            offset, _exclusive_sum(total, within, [block_column])
        )
    offsets = offsets.select(*keys, offset)
    if not within and not extra_levels:
        offsets = F.broadcast(offsets)  # At most 2^16 rows of two integers.
    return (
        rows.withColumn(block_column, F.expr(block))
        .withColumn(output_column, _exclusive_sum(value_expr, keys, order_by))
        .join(offsets, keys, "left")
        .selectExpr(*rows.columns, f"{offset} + {output_column} AS {output_column}")
    )


def number_by_digest(
    rows: DataFrame,
    output_column: str,
    digest: str,
    *,
    after: int = 0,
    within: Sequence[str] = (),
) -> DataFrame:
    """Number each ``within`` group from ``after`` + 1, ordered by a hexadecimal hash column.

    Hashes are uniformly distributed, so their leading bits give at most 2^16 evenly sized blocks.
    Block offsets are broadcast, so the groups must be a small fixed set, such as a model's tables.
    All other columns act as tiebreakers. The block sizes then require the same shuffle as the
    rows, so Spark reuses the exchange and computes it and its upstream plan only once.
    """
    target_blocks = BLOCKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    shift = max(0, MAX_BLOCKS_BITS - target_blocks.bit_length())
    block = f"shiftright(int(conv(left({digest}, 4), 16, 10)), {shift})"
    keys = [*within, "_block"]
    tiebreakers = [column for column in rows.columns if column not in (digest, *within)]
    numbered = rows.withColumn("_block", F.expr(block)).withColumn(
        "_place",
        F.row_number().over(Window.partitionBy(*keys).orderBy(digest, *tiebreakers)),
    )
    offsets = (
        numbered.groupBy(*keys)
        .agg(F.max("_place").alias("_size"))
        .withColumn("_offset", _exclusive_sum("_size", within, ["_block"]))
        .selectExpr(f"struct({', '.join(keys)}) AS _of", "_offset")
    )
    return numbered.join(
        F.broadcast(offsets), F.struct(*keys) == F.col("_of")
    ).selectExpr(*rows.columns, f"{after}L + _offset + _place AS {output_column}")


def add_prefix_sum_by_id(
    rows: DataFrame,
    output_column: str,
    value_expr: str,
    id_column: str,
    totals_from: DataFrame | None = None,
) -> DataFrame:
    """Apply :func:`add_prefix_sum` ordered by a unique integer id, however large or sparse.

    Unique ids bound the block size. A single min/max query determines how many levels are needed
    to bound the number of blocks too.
    """
    low, high = get_id_range(rows if totals_from is None else totals_from, id_column)
    extra_levels, shift = 0, IDS_PER_BLOCK_BITS
    while (high >> shift) - (low >> shift) >= 1 << MAX_BLOCKS_BITS:
        extra_levels = extra_levels + 1
        shift = shift + MAX_BLOCKS_BITS
    return add_prefix_sum(
        rows,
        output_column,
        value_expr,
        order_by=[id_column],
        block=f"shiftright({id_column}, {IDS_PER_BLOCK_BITS})",
        extra_levels=extra_levels,
        totals_from=totals_from,
    )


def number_by_id(
    rows: DataFrame,
    output_column: str,
    id_column: str,
    *,
    after: int = 0,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """Number the rows from ``after`` + 1, ordered by a unique id.

    If ``blocks`` is the materialized :func:`compute_id_blocks` result for the same ids, the input
    is read only once.
    """
    counted = add_prefix_sum_by_id(
        rows.withColumn("_ids", F.lit(1)), output_column, "_ids", id_column, blocks
    )
    return counted.drop("_ids").withColumn(
        output_column, F.expr(f"{output_column} + {after + 1}L")
    )


def compute_id_blocks(rows: DataFrame, id_column: str) -> DataFrame:
    """Return each block's minimum id and row count, which suffice to compute numbering offsets."""
    blocks = rows.groupBy(F.shiftright(id_column, IDS_PER_BLOCK_BITS).alias("_block"))
    return blocks.agg(
        F.min(id_column).alias(id_column), F.count("*").alias("_ids")
    ).drop("_block")


def get_id_range(rows: DataFrame, id_column: str) -> tuple[int, int]:
    """Return the minimum and maximum id, or (0, 0) if there are no rows."""
    low, high = rows.selectExpr(f"min({id_column})", f"max({id_column})").first()
    return (0, 0) if low is None else (low, high)


def _exclusive_sum(
    value_expr: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    running_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*map(F.expr, order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.expr(f"sum({value_expr})").over(running_window) - F.expr(value_expr)
