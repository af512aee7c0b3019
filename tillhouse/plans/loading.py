"""Load landing rows into a model's tables, inserting only missing rows.

Initial, resumed and incremental loads share this code path. Parent tables are written before
the tables that reference them and the fact table is written last, so an interruption at any point
leaves a consistent warehouse, and rerunning the same call completes the load.
"""

from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model.dimensions import Dimension, Entity, Model, with_ancestors
from tillhouse.model.landing import ROW_ID
from tillhouse.operators.inserts import anti_join_by_id
from tillhouse.operators.numbering import compute_id_blocks, number_by_id
from tillhouse.plans.facts import keyed_sales, resolved_sales
from tillhouse.plans.members import (
    build_dimension_rows,
    find_missing_member_rows,
    extract_members,
    assign_new_member_keys,
)
from tillhouse.runtime.concurrency import alongside, map_concurrently
from tillhouse.runtime.scratch import staged
from tillhouse.sources.warehouse import Warehouse


def load_model(
    warehouse: Warehouse, model: Model, raw: DataFrame, all_new: bool = False
) -> dict[str, int]:
    """Load landing rows into every table of the model; return the insert count per table.

    Natural keys for the sales are computed concurrently with the dimension load. Set ``all_new``
    only if none of the rows are in the fact table; this skips reading it for the anti join.
    """
    # Newly inserted members are unique. Existing ones may have duplicates unless the model
    # enforces constraints.
    deduplicate_members = not model.keeps_constraints and bool(
        _get_existing_dimensions(warehouse, model.dimensions)
    )
    warehouse.create(model.fact)
    load_members = partial(load_dimensions, mostly_stored=not all_new)
    with alongside(
        warehouse.spark, load_members, warehouse, model.dimensions, raw
    ) as dimensions_future:
        fact_df = warehouse.with_ranges(model.fact)
        new_df = (
            raw
            if all_new or fact_df.isEmpty()
            else anti_join_by_id(fact_df, raw, ROW_ID)
        )
        with staged(keyed_sales(new_df, model), "sales") as sales_df:
            insert_counts = dimensions_future.result()
            return {
                **insert_counts,
                model.fact.name: append_facts(
                    warehouse, model, sales_df, deduplicate_members
                ),
            }


def load_dimensions(
    warehouse: Warehouse,
    dimensions: Iterable[Dimension],
    raw: DataFrame,
    latest: bool = False,
    mostly_stored: bool = False,
) -> dict[str, int]:
    """Load the dimensions and their ancestors; return the insert count per table.

    A new member takes its attributes from its first row or, with ``latest``, its last. Set
    ``mostly_stored`` when most members already exist, as in a resumed load: it is then cheaper to
    find the missing members before extracting any attributes.
    """
    ordered_dims = with_ancestors(dimensions)
    existing_dims = _get_existing_dimensions(warehouse, ordered_dims)
    prefiltered_dims = [
        dim for dim in existing_dims if mostly_stored and isinstance(dim, Entity)
    ]
    missing_rows = find_missing_member_rows(raw, prefiltered_dims, warehouse)
    candidate_dims = [
        dim
        for dim in ordered_dims
        if dim in missing_rows or dim not in prefiltered_dims
    ]
    insert_counts = {dim.table_name: 0 for dim in ordered_dims}
    if not candidate_dims:
        return insert_counts
    existing_dims = [dim for dim in existing_dims if dim in candidate_dims]
    candidates_df = extract_members(raw, candidate_dims, latest, missing_rows)
    if len(ordered_dims) == 1:
        return _write_members(
            warehouse,
            ordered_dims,
            assign_new_member_keys(candidates_df, existing_dims, warehouse),
        )
    with ExitStack() as stack:
        if existing_dims:
            candidates_df = stack.enter_context(staged(candidates_df, "mentioned"))
        keyed_df = assign_new_member_keys(candidates_df, existing_dims, warehouse)
        members_df = stack.enter_context(
            staged(keyed_df, "members", partition_by=["dimension"])
        )
        unchanged_dims = _get_dimensions_without_members(existing_dims, members_df)
        dims_to_write = [dim for dim in candidate_dims if dim not in unchanged_dims]
        return insert_counts | _write_members(warehouse, dims_to_write, members_df)


def append_facts(
    warehouse: Warehouse, model: Model, sales_df: DataFrame, deduplicate_members: bool
) -> int:
    """Append one fact per new keyed sale and return the insert count.

    Surrogate keys are assigned in load order, continuing from the highest existing ``sale_key``.
    """
    with staged(compute_id_blocks(sales_df, ROW_ID), "id_blocks") as blocks_df:
        fact_df = number_by_id(
            resolved_sales(sales_df, model, warehouse, deduplicate_members),
            "sale_key",
            ROW_ID,
            after=warehouse.last_key(model.fact, "sale_key"),
            blocks=blocks_df,
        )
        return warehouse.append(
            model.fact, fact_df.withColumn("loaded_at", F.current_timestamp())
        )


def _get_existing_dimensions(
    warehouse: Warehouse, dimensions: Sequence[Dimension]
) -> list[Dimension]:
    """Recover any interrupted rewrites, then return the dimensions whose tables exist."""
    existing_tables = warehouse.finish_rewrites()
    return [dim for dim in dimensions if dim.table_name in existing_tables]


def _get_dimensions_without_members(
    dimensions: Sequence[Dimension], members_df: DataFrame
) -> list[Dimension]:
    if not dimensions:
        return []
    names = {
        row.dimension for row in members_df.select("dimension").distinct().collect()
    }
    return [dim for dim in dimensions if dim.name not in names]


def _write_members(
    warehouse: Warehouse, dims_by_depth: Sequence[Dimension], members_df: DataFrame
) -> dict[str, int]:
    def write_dimension(dim: Dimension) -> tuple[str, int]:
        warehouse.create(dim.table)
        dim_df = build_dimension_rows(members_df, dim, warehouse)
        return dim.table_name, warehouse.append(dim.table, dim_df)

    insert_counts = {}
    for _, independent_dims in groupby(dims_by_depth, key=lambda dim: dim.depth):
        insert_counts.update(
            map_concurrently(warehouse.spark, write_dimension, independent_dims)
        )
    return insert_counts
