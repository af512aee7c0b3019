"""Table definitions: schema, storage layout and constraints."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame

RANGE_SUFFIX = "__range"
# A range spans at least 2^20 ids; larger ids are grouped by their ten leading bits.
# This keeps the number of ranges under 20,000, however large or sparse the ids are.
MIN_RANGE_BITS = 20
RANGE_LEADING_BITS = 10


class TableProvider(Protocol):
    """Provides DataFrames by table name, e.g. a warehouse, a folder or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Table:
    """A table's columns and SQL types, storage layout and constraints.

    A warehouse also range-partitions the table on each id in ``ranged_by``, so that id lookups
    during a load benefit from partition pruning, and buckets it by ``bucket_by``.

    ``references`` maps each foreign key to the table and column its non-null values must exist in.
    Parquet does not enforce constraints; ``operators.constraints`` validates them.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()
    ranged_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()
    references: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def first_column(self) -> str:
        """The name of the first column, by convention the primary key."""
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def ranges(self) -> dict[str, str]:
        """The SQL expression for each partition column derived from ``ranged_by``."""
        return {name + RANGE_SUFFIX: range_start(name) for name in self.ranged_by}

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select this table's columns in schema order, cast to their declared types."""
        return cast_columns(rows, self.columns)


def cast_columns(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select the named columns, each cast to its SQL type."""
    return rows.selectExpr(
        *(f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in columns.items())
    )


def range_start(id_column: str) -> str:
    """Return a SQL expression for the lower bound of the range containing an id."""
    bits = (
        f"greatest({MIN_RANGE_BITS}, length(bin({id_column})) - {RANGE_LEADING_BITS})"
    )
    return f"shiftleft(shiftright(bigint({id_column}), {bits}), {bits})"
