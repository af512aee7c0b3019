"""Extract new dimension members from landing rows and assign their surrogate keys.

One query processes the members of all dimensions using a common schema: the ``dimension`` name,
a hexadecimal ``digest`` that identifies the member, and a ``description`` array of its raw source
values. These are parsed afterwards, once per member rather than once per sale.
"""

from collections.abc import Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.codegen import isolate_subexpression
from tillhouse.functions.parsing import clean, is_present
from tillhouse.model.dimensions import Dimension, Entity, NameLookup
from tillhouse.model.landing import ROW_ID
from tillhouse.model.tables import TableProvider
from tillhouse.operators.inserts import anti_join_stored
from tillhouse.operators.numbering import number_by_digest
from tillhouse.operators.unions import union_all
from tillhouse.plans.links import join_key_exprs, resolve_foreign_keys, add_labels

# Per-row sort overhead (key, row ID and metadata) is about 120 bytes, or this many short strings.
OVERHEAD_COLUMNS = 5


def deduplicate_by_natural_key(
    raw_df: DataFrame,
    entity: Entity | None,
    columns: Sequence[str],
    latest: bool = False,
) -> DataFrame:
    """Return ``columns`` of the first or latest row per natural key with the required attribute.

    All values come from the same row, including nulls. Partial aggregation keeps one row per key
    in each task before the shuffle, so hot keys do not cause skew. If ``entity`` is None, the
    input comes from :func:`extract_entity_keys` and is keyed by ``digest`` and ``dimension``.
    """
    key_columns = ["digest", "dimension"]
    keyed_df = raw_df
    if entity:
        key_columns = [entity.label]
        valid_df = raw_df.filter(is_present(entity.required))
        keyed_df = valid_df.withColumn(entity.label, F.expr(entity.key_expression))
    agg_function = "max_by" if latest else "min_by"
    # The aggregate copies its value on every row; a prebuilt struct is copied as a single block.
    struct_expr = f"struct({', '.join(columns)}) AS member"
    return (
        keyed_df.selectExpr(*key_columns, struct_expr, ROW_ID)
        .groupBy(*key_columns)
        .agg(F.expr(f"{agg_function}(member, {ROW_ID}) AS member"))
        .selectExpr(*key_columns, "member.*")
    )


def extract_entity_keys(raw_df: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Unpivot each row into one row per entity present, adding ``dimension`` and ``digest``."""
    key_exprs = {
        e.label: f"if({is_present(e.required)}, {e.key_expression}, NULL)"
        for e in entities
    }
    stack_args = ", ".join(f"'{entity.name}', {entity.label}" for entity in entities)
    return (
        raw_df.drop("dimension", "digest")
        .withColumns(
            {
                label: F.expr(isolate_subexpression(expr))
                for label, expr in key_exprs.items()
            }
        )
        .selectExpr("*", f"stack({len(entities)}, {stack_args}) AS (dimension, digest)")
        .filter("digest IS NOT NULL")
    )


def extract_members(
    raw_df: DataFrame,
    dimensions: Sequence[Dimension],
    latest: bool = False,
    source_overrides: Mapping[Entity, DataFrame] | None = None,
) -> DataFrame:
    """Extract the distinct members of the given dimensions from the landing rows.

    An entity in ``source_overrides`` is read from its own DataFrame instead of ``raw_df``. Among
    the remaining entities, those with few columns share scans.
    """
    source_overrides = source_overrides or {}
    entities = [entity for entity in dimensions if isinstance(entity, Entity)]
    scan_groups = _group_for_shared_scan(
        [entity for entity in entities if entity not in source_overrides]
    )
    member_dfs = [
        deduplicate_by_natural_key(
            source_overrides.get(entity, raw_df), entity, entity.sources, latest
        ).selectExpr(
            f"'{entity.name}' AS dimension",
            f"{entity.label} AS digest",
            f"array({', '.join(entity.sources)}) AS description",
        )
        for entity in entities
        if not any(entity in group for group in scan_groups)
    ]
    member_dfs += [
        _extract_entity_group(raw_df, group, latest) for group in scan_groups
    ]
    lookups = [lookup for lookup in dimensions if isinstance(lookup, NameLookup)]
    if lookups:
        member_dfs.append(_extract_lookup_names(raw_df, lookups))
    return union_all(member_dfs)


def find_missing_member_rows(
    raw_df: DataFrame, entities: Sequence[Entity], tables: TableProvider
) -> dict[Entity, DataFrame]:
    """Map each stored entity with missing members to the rows in the ID range that covers them.

    A single scan compares only natural keys, so existing members' attributes are never sorted
    or shuffled.
    """
    if not entities:
        return {}
    incoming_df = (
        extract_entity_keys(raw_df, entities)
        .groupBy("digest", "dimension")
        .agg(F.min(ROW_ID).alias("low"), F.max(ROW_ID).alias("high"))
    )
    existing_df = union_all(_read_stored_members(tables, entity) for entity in entities)
    missing_df = incoming_df.join(existing_df, ["digest", "dimension"], "left_anti")
    id_ranges = (
        missing_df.groupBy("dimension").agg(F.min("low"), F.max("high")).collect()
    )
    row_id = F.col(ROW_ID)
    entities_by_name = {entity.name: entity for entity in entities}
    return {
        entities_by_name[name]: raw_df.filter(row_id.between(*bounds) | row_id.isNull())
        for name, *bounds in id_ranges
    }


def assign_new_member_keys(
    incoming_df: DataFrame,
    stored_dimensions: Sequence[Dimension],
    tables: TableProvider,
) -> DataFrame:
    """Return the members missing from ``stored_dimensions``, each with a new ``member_key``.

    Keys continue without gaps from each dimension's maximum key, in digest order. The anti-join
    may scan ``incoming_df`` several times, so materialize it first if it is expensive to compute.
    """
    if not stored_dimensions:
        return number_by_digest(
            incoming_df, "member_key", "digest", within=["dimension"]
        )
    existing_df = union_all(
        _read_stored_members(tables, dimension) for dimension in stored_dimensions
    )
    missing_df = anti_join_stored(existing_df, incoming_df, ["digest", "dimension"])
    max_keys_df = existing_df.groupBy(F.col("dimension").alias("of")).agg(
        F.max("key").alias("last_key")
    )
    return (
        number_by_digest(missing_df, "place", "digest", within=["dimension"])
        .join(
            F.broadcast(max_keys_df), F.expr("dimension = of"), "left"
        )  # One row per dimension.
        .selectExpr(*incoming_df.columns, "coalesce(last_key, 0) + place AS member_key")
    )


def build_dimension_rows(
    members_df: DataFrame, dimension: Dimension, tables: TableProvider
) -> DataFrame:
    """Parse one dimension's rows from :func:`assign_new_member_keys` and resolve foreign keys."""
    dimension_df = members_df.filter(f"dimension = '{dimension.name}'").selectExpr(
        f"member_key AS {dimension.key}",
        "digest",
        *(
            f"description[{index}] AS {name}"
            for index, name in enumerate(dimension.sources)
        ),
    )
    # A city's composite join key includes its country key, so resolve simple links first.
    for link in sorted(dimension.links, key=lambda link: len(link.match)):
        join_keys = {
            name: F.expr(expr) for name, expr in join_key_exprs([link]).items()
        }
        dimension_df = resolve_foreign_keys(
            dimension_df.withColumns(join_keys), [link], tables, dimension.key
        )
    natural_key = (
        [f"digest AS {dimension.label}"] if isinstance(dimension, Entity) else []
    )
    foreign_keys = (link.name for link in dimension.links)
    return dimension_df.selectExpr(
        dimension.key, *natural_key, *dimension.attribute_expressions, *foreign_keys
    )


def _group_for_shared_scan(entities: Sequence[Entity]) -> list[list[Entity]]:
    """Return groups of two or more entities whose combined width is at most the widest entity's.

    A task sorts all attributes in its scan, so a single scan for all would need more memory.
    """

    def estimate_width(*group: Entity) -> int:
        return sum(len(entity.sources) + OVERHEAD_COLUMNS for entity in group)

    groups = []
    max_width = max(map(estimate_width, entities), default=0)
    for entity in sorted(entities, key=estimate_width):
        if groups and estimate_width(*groups[-1], entity) <= max_width:
            groups[-1].append(entity)
        else:
            groups.append([entity])
    return [group for group in groups if len(group) > 1]


def _extract_entity_group(
    raw_df: DataFrame, entities: Sequence[Entity], latest: bool
) -> DataFrame:
    """Extract several entities in one scan, padding shorter ``description`` arrays with nulls."""
    attribute_exprs = {}
    for index, sources in enumerate(
        zip_longest(*(e.sources for e in entities), fillvalue="NULL")
    ):
        when_clauses = " ".join(
            f"WHEN '{e.name}' THEN {source}" for e, source in zip(entities, sources)
        )
        attribute_exprs[f"text_{index}"] = F.expr(f"CASE dimension {when_clauses} END")
    members_df = deduplicate_by_natural_key(
        extract_entity_keys(raw_df, entities).withColumns(attribute_exprs),
        None,
        list(attribute_exprs),
        latest,
    )
    return members_df.selectExpr(
        "dimension", "digest", f"array({', '.join(attribute_exprs)}) AS description"
    )


def _extract_lookup_names(
    raw_df: DataFrame, lookups: Sequence[NameLookup]
) -> DataFrame:
    """Extract all lookup names in one scan. Lookups with no parent get an empty parent name."""
    stack_args = []
    for lookup in lookups:
        for column, parent_column in zip_longest(
            lookup.named_in, lookup.parent_named_in
        ):
            parent_expr = clean(parent_column) if parent_column else "''"
            stack_args.append(f"'{lookup.name}', {clean(column)}, {parent_expr}")
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (dimension, name, parent)"
    return (
        raw_df.selectExpr(stack_expr)
        .dropna()
        .distinct()
        .selectExpr(
            "dimension",
            f"{_name_digest('name', 'parent')} AS digest",
            "array(name, parent) AS description",
        )
    )


def _read_stored_members(tables: TableProvider, dimension: Dimension) -> DataFrame:
    dimension_df = tables[dimension.table_name]
    digest_expr = dimension.label
    if isinstance(dimension, NameLookup):
        dimension_df = add_labels(dimension_df, dimension.links, tables, dimension.key)
        digest_expr = _name_digest(*dimension.sources)
    return dimension_df.selectExpr(
        f"'{dimension.name}' AS dimension",
        f"{digest_expr} AS digest",
        f"{dimension.key} AS key",
    )


def _name_digest(name_expr: str, parent_expr: str = "''") -> str:
    return f"md5({name_expr}) || md5({parent_expr})"
