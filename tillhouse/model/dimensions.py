"""Dimensional model building blocks: entities, name lookups, foreign keys and the fact table."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass

from tillhouse.functions.keys import natural_key
from tillhouse.functions.parsing import clean, parse
from tillhouse.model.landing import ROW_ID
from tillhouse.model.tables import Table


@dataclass(frozen=True)
class Attribute:
    """A column read from the landing column ``source``, which defaults to ``name``."""

    name: str
    sql_type: str = "string"
    source: str | None = None

    @property
    def sources(self) -> tuple[str, ...]:
        """The landing columns that the value is derived from."""
        return (self.source or self.name,)

    @property
    def expression(self) -> str:
        """The SQL expression that cleans and casts the value."""
        return parse(self.source or self.name, self.sql_type)


@dataclass(frozen=True)
class ForeignKey:
    """A column holding the surrogate key of the ``parent`` member whose business key is ``match``.

    ``match`` is SQL over the landing columns ``sources`` and previously resolved foreign keys.
    """

    name: str
    parent: Dimension
    sources: tuple[str, ...]
    match: tuple[str, ...]
    sql_type: str = "bigint"


class Dimension(ABC):
    """A table with one row (member) per business key, each with a surrogate key."""

    name: str
    columns: tuple[Attribute | ForeignKey, ...]

    @property
    def table_name(self) -> str:
        """The physical table name."""
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        """The surrogate key column."""
        return f"{self.name}_key"

    @property
    @abstractmethod
    def label(self) -> str:
        """The string column that identifies a member to users and external systems."""

    @property
    def identity(self) -> tuple[str, ...]:
        """The business key columns, which uniquely identify a member."""
        return (self.label,)

    @property
    def attributes(self) -> tuple[Attribute, ...]:
        """The attribute columns, excluding foreign keys."""
        return tuple(column for column in self.columns if isinstance(column, Attribute))

    @property
    def attribute_expressions(self) -> list[str]:
        """SQL expressions that select each attribute from its source, aliased to its name."""
        return [
            f"{attribute.expression} AS {attribute.name}"
            for attribute in self.attributes
        ]

    @property
    def links(self) -> tuple[ForeignKey, ...]:
        """The foreign keys to other dimensions."""
        return tuple(
            column for column in self.columns if isinstance(column, ForeignKey)
        )

    @property
    def sources(self) -> tuple[str, ...]:
        """The source string columns needed to build a member."""
        return tuple(
            dict.fromkeys(name for column in self.columns for name in column.sources)
        )

    @property
    def depth(self) -> int:
        """The length of the longest foreign key chain starting at this dimension."""
        return max((fk.parent.depth + 1 for fk in self.links), default=0)

    @property
    @abstractmethod
    def table(self) -> Table:
        """The table definition, including constraints."""

    def _declare(self, required: Iterable[str] = ()) -> Table:
        column_types = {column.name: column.sql_type for column in self.columns}
        return Table(
            self.table_name,
            {self.key: "bigint", self.label: "string", **column_types},
            unique=((self.key,), self.identity),
            required=(self.key, *self.identity, *required),
            references=_foreign_key_references(self.links),
        )


@dataclass(frozen=True)
class Entity(Dimension):
    """A dimension such as customer or product, identified by a natural key over ``key_columns``.

    Only rows with a value in the landing column ``required`` produce a member. The first such row
    in load order supplies all of the member's ``columns``.
    """

    name: str
    required: str
    key_columns: tuple[str, ...]
    columns: tuple[Attribute | ForeignKey, ...]

    @property
    def label(self) -> str:
        return f"{self.name}_natural_key"

    @property
    def key_expression(self) -> str:
        """The SQL expression for the natural key of a landing row."""
        return natural_key(self.key_columns)

    @property
    def table(self) -> Table:
        return self._declare(
            attr.name for attr in self.attributes if self.required in attr.sources
        )

    def link(self) -> ForeignKey:
        """Build a foreign key to the member matching the row's natural key."""
        return ForeignKey(self.key, self, self.key_columns, (self.key_expression,))


@dataclass(frozen=True)
class NameLookup(Dimension):
    """A case-sensitive lookup of the distinct cleaned values in the landing columns ``named_in``.

    With a ``parent``, names are only unique within that parent, like cities within a country. Each
    ``named_in`` column takes its parent's name from the corresponding ``parent_named_in`` column.
    """

    name: str
    named_in: tuple[str, ...]
    parent: NameLookup | None = None
    parent_named_in: tuple[str, ...] = ()

    @property
    def label(self) -> str:
        return f"{self.name}_name"

    @property
    def identity(self) -> tuple[str, ...]:
        return (self.label, *(fk.name for fk in self.links))

    @property
    def columns(self) -> tuple[Attribute | ForeignKey, ...]:
        """The name column, plus a foreign key to the parent if there is one."""
        foreign_keys = (self.parent.link(self.parent.label),) if self.parent else ()
        return (Attribute(self.label), *foreign_keys)

    @property
    def table(self) -> Table:
        return self._declare()

    def link(
        self, source: str, name: str | None = None, within: str | None = None
    ) -> ForeignKey:
        """Build a foreign key to the member named in ``source``; ``within`` is the parent key column."""
        match = (clean(source), within) if within else (clean(source),)
        return ForeignKey(name or self.key, self, (source,), match)


@dataclass(frozen=True)
class Model:
    """A sales fact table and its dimensions. The fact's grain is one row per landing row.

    Stored members are only guaranteed to be unique when ``keeps_constraints`` is set.
    """

    name: str
    dimensions: tuple[Dimension, ...]
    fact_entities: tuple[Entity, ...]
    money_type: str
    unit_price_from_unrounded_total: bool = False
    stamps_load_time: bool = False
    keeps_constraints: bool = False

    @property
    def fact_attributes(self) -> tuple[Attribute, ...]:
        """The fact columns read directly from the landing row."""
        return (
            Attribute("source_sale_id", "int", source="id"),
            Attribute("sale_date", "date"),
            Attribute("sale_quantity", "int"),
            Attribute("sale_total_price", self.money_type),
        )

    @property
    def fact_links(self) -> tuple[ForeignKey, ...]:
        """The fact table's foreign keys, one per entity."""
        return tuple(entity.link() for entity in self.fact_entities)

    @property
    def fact(self) -> Table:
        """The fact table definition, including constraints."""
        sale_id, date, quantity, total = self.fact_attributes
        base_columns = (sale_id, date, *self.fact_links, quantity, total)
        audit_columns = {"loaded_at": "timestamp"} if self.stamps_load_time else {}
        return Table(
            "fact_sales",
            {
                "sale_key": "bigint",
                ROW_ID: "bigint",
                **{column.name: column.sql_type for column in base_columns},
                "sale_unit_price": self.money_type,
                **audit_columns,
            },
            ranged_by=(ROW_ID, "sale_key"),
            unique=(("sale_key",), (ROW_ID,)),
            required=("sale_key", ROW_ID, *audit_columns),
            references=_foreign_key_references(self.fact_links),
        )

    @property
    def tables(self) -> tuple[Table, ...]:
        """All tables in the model, in dependency order."""
        return (
            *(dimension.table for dimension in with_ancestors(self.dimensions)),
            self.fact,
        )

    @property
    def value_types(self) -> dict[str, str]:
        """The target SQL type of each numeric or date landing column."""
        attributes = [
            a for d in self.dimensions if isinstance(d, Entity) for a in d.attributes
        ]
        return {
            attribute.sources[0]: attribute.sql_type
            for attribute in (*attributes, *self.fact_attributes)
            if attribute.sql_type != "string"
        }


def with_ancestors(dimensions: Iterable[Dimension]) -> list[Dimension]:
    """Return the dimensions and all their ancestors, deduplicated and sorted by depth."""
    dimensions_by_name = {}
    for dimension in dimensions:
        ancestors = with_ancestors(fk.parent for fk in dimension.links)
        dimensions_by_name.update((dim.name, dim) for dim in (*ancestors, dimension))
    return sorted(dimensions_by_name.values(), key=lambda dimension: dimension.depth)


def _foreign_key_references(
    foreign_keys: Iterable[ForeignKey],
) -> dict[str, tuple[str, str]]:
    return {fk.name: (fk.parent.table_name, fk.parent.key) for fk in foreign_keys}
