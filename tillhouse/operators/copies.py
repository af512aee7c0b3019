"""Detect duplicate rows by digest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.runtime.scratch import materialize


def find_duplicates(rows: DataFrame, id_column: str) -> DataFrame:
    """Return rows that repeat the ``digest`` of a lower id, with the first id and ``copy_count``.

    The count includes the original. Partial aggregation avoids shuffling a whole group to one task.
    """
    first_id = f"first_{id_column}"
    digests = materialize(rows, "digests")
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min(id_column).alias(first_id), F.count("*").alias("copy_count"))
        .filter("copy_count > 1")
    )
    return (
        join_lookups(
            digests, [Lookup(duplicate_groups, ["digest"])], spread_by=[id_column]
        )
        .filter(F.col(id_column) > F.col(first_id))
        .drop("digest")
    )
