"""Union multiple DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by position, using the column names of the first."""
    return reduce(DataFrame.union, dfs)
