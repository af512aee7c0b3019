"""Foreign key lookups: map names and natural keys to surrogate keys, and back."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codegen import isolate_subexpression
from tillhouse.model.dimensions import ForeignKey
from tillhouse.model.tables import TableProvider
from tillhouse.operators.lookup import Lookup, join_lookups


def join_key_exprs(foreign_keys: Iterable[ForeignKey]) -> dict[str, str]:
    """Map each join key column used by :func:`resolve_foreign_keys` to its SQL expression."""
    named_exprs = (
        pair for fk in foreign_keys for pair in zip(_join_key_names(fk), fk.match)
    )
    return {name: isolate_subexpression(expr) for name, expr in named_exprs}


def resolve_foreign_keys(
    rows: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    tables: TableProvider,
    spread_by: str,
    deduplicate: bool = False,
) -> DataFrame:
    """Replace the :func:`join_key_exprs` columns with surrogate keys, or null where unmatched.

    Set ``deduplicate`` if a dimension may contain duplicate members; the lowest key is used.
    """
    lookups = []
    for fk in foreign_keys:
        parent, join_keys = fk.parent, _join_key_names(fk)
        keys_df = tables[parent.table_name].selectExpr(*parent.identity, parent.key)
        if deduplicate:
            keys_df = keys_df.groupBy(*parent.identity).agg(F.min(parent.key))
        lookups.append(Lookup(keys_df.toDF(*join_keys, fk.name), join_keys))
    resolved_df = join_lookups(rows, lookups, [spread_by])
    return resolved_df.drop(*(name for lookup in lookups for name in lookup.on))


def add_labels(
    rows: DataFrame,
    foreign_keys: Iterable[ForeignKey],
    tables: TableProvider,
    spread_by: str,
) -> DataFrame:
    """Add the name or natural key of the member that each foreign key references."""
    lookups = [
        Lookup(
            tables[fk.parent.table_name].selectExpr(
                f"{fk.parent.key} AS {fk.name}", fk.parent.label
            ),
            [fk.name],
        )
        for fk in foreign_keys
    ]
    return join_lookups(rows, lookups, [spread_by])


def replace_keys_with_labels(
    rows: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    tables: TableProvider,
    spread_by: str,
) -> DataFrame:
    """Replace each foreign key with the referenced member's name or natural key."""
    labels = {fk.name: fk.parent.label for fk in foreign_keys}
    return add_labels(rows, foreign_keys, tables, spread_by).selectExpr(
        *(labels.get(column, column) for column in rows.columns)
    )


def _join_key_names(fk: ForeignKey) -> list[str]:
    return [f"_{fk.name}_{column}" for column in fk.parent.identity]
