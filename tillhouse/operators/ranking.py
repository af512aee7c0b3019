"""Top-N selection and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.operators.numbering import add_prefix_sum

# Amounts within about 3% of each other share a block: under 5,000 blocks for any decimal(28,2).
BLOCKS_PER_LOG_UNIT = 32


def get_top_n(rows: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top N."""
    position = F.row_number().over(Window.orderBy(*order_by)).alias("position")
    return rows.orderBy(*order_by).limit(n).select(position, "*")


def rank_by_amount(
    rows: DataFrame, amount: str, within: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Add ``rank`` by descending non-null ``amount`` within each group, and the ``group_total``.

    Equivalent to SQL's ``rank``, but ties are aggregated before ranking and each group is split
    into blocks of similar amounts, so a skewed group is spread over many tasks. The input is read
    several times.
    """
    amount_counts = rows.groupBy(*within, amount).agg(F.count("*").alias("_tied"))
    ranked = add_prefix_sum(
        amount_counts,
        "_ahead",
        "_tied",
        order_by=[f"-{amount}"],
        block=descending_bucket_expr(amount),
        within=within,
    )
    ranks = ranked.selectExpr(*within, amount, "_ahead + 1 AS rank")
    totals = rows.groupBy(*within).agg(F.sum(amount).alias("group_total"))
    return join_lookups(
        rows, [Lookup(totals, within), Lookup(ranks, [*within, amount])], spread_by
    )


def descending_bucket_expr(amount: str) -> str:
    """Return SQL for a log-scale block number that is non-decreasing as the amount decreases."""
    return f"floor(-signum({amount}) * log1p(abs({amount})) * {BLOCKS_PER_LOG_UNIT})"
