"""Repair a star schema stored without constraints. No key is renumbered and no row is lost."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.dimensions import Entity
from tillhouse.model.landing import ROW_ID
from tillhouse.model.star import ENTITIES, STAR
from tillhouse.model.tables import Table, TableProvider
from tillhouse.operators.constraints import enforce
from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.operators.unions import union_all
from tillhouse.plans.transfer import copy_tables
from tillhouse.runtime.concurrency import map_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folders import StarFolder
from tillhouse.sources.warehouse import Warehouse

QUARANTINED_ROWS = Table(
    "set_aside_rows",
    {
        "table_name": "string",
        "reason": "string",
        "row_key": "bigint",
        "row_json": "string",
    },
)


def repair_star(source: TableProvider, target: Warehouse) -> DataFrame:
    """Overwrite the target with a repaired star schema; return ``changed_keys`` per retained sale.

    Dimensions are deduplicated by natural key, keeping the lowest surrogate key among rows with
    the required attribute. The fact table keeps the lowest key per source row. All other rows are
    quarantined in ``set_aside_rows``. Foreign keys are remapped to the surviving members, or set
    to null if there is none. The copy is published only if it satisfies all constraints, and the
    repair is idempotent.
    """
    dedup_specs = [
        *((entity.table, entity.label) for entity in ENTITIES),
        (STAR.fact, ROW_ID),
    ]
    table_defs = [
        replace(table, columns=dict(source[table.name].dtypes))
        for table, _ in dedup_specs
    ]
    flagged_dfs = map_concurrently(
        target.spark, lambda spec: _flag_rows_to_drop(source, *spec), dedup_specs
    )
    flagged_tables = {table.name: df for table, df in zip(table_defs, flagged_dfs)}
    valid_tables = {
        name: df.filter("reason IS NULL") for name, df in flagged_tables.items()
    }
    valid_tables[STAR.fact.name] = materialize(
        _remap_foreign_keys(valid_tables[STAR.fact.name], flagged_tables), "relinked"
    )
    enforce(valid_tables, table_defs)

    target.replace(
        QUARANTINED_ROWS,
        union_all(
            _build_quarantine_rows(flagged_tables[table.name], table)
            for table in table_defs
        ),
    )
    *dimensions, fact = table_defs
    copy_tables(valid_tables, target, dimensions)
    copy_tables(valid_tables, target, [fact])
    return valid_tables[fact.name].select("sale_key", "changed_keys")


def repair_stored_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the star schema in ``data_dir``; return the written facts with changed key counts."""
    target = Warehouse.scratch(spark, "star")
    changed_df = repair_star(StarFolder(spark, data_dir), target).filter(
        "changed_keys > 0"
    )
    return (
        target[STAR.fact.name]
        .join(changed_df, "sale_key", "left")
        .fillna({"changed_keys": 0})
    )


def _flag_rows_to_drop(
    source: TableProvider, table: Table, dedup_key: str
) -> DataFrame:
    """Add ``kept_key``, the surviving key for each ``dedup_key``, and any rejection ``reason``."""
    df = source[table.name]
    primary_key = table.first_column
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in table.required)
    surviving_keys_df = (
        df.filter(is_complete)
        .groupBy(dedup_key)
        .agg(F.min(primary_key).alias("kept_key"))
    )
    reason_expr = f"""CASE WHEN NOT ({is_complete}) THEN 'lacks a required value'
                      WHEN {primary_key} <> kept_key THEN 'repeats a {dedup_key}' END AS reason"""
    joined_df = join_lookups(
        df, [Lookup(surviving_keys_df, [dedup_key])], spread_by=[primary_key]
    )
    return materialize(joined_df.selectExpr("*", reason_expr), table.name)


def _remap_foreign_keys(fact_df: DataFrame, flagged_tables: TableProvider) -> DataFrame:
    def build_key_mapping(entity: Entity) -> Lookup:
        dimension_df = flagged_tables[entity.table_name]
        return Lookup(
            dimension_df.selectExpr(entity.key, f"kept_key AS new_{entity.key}"),
            [entity.key],
        )

    foreign_keys = [entity.key for entity in ENTITIES]
    changed_count_expr = " + ".join(
        f"int({key} IS DISTINCT FROM new_{key})" for key in foreign_keys
    )
    return (
        join_lookups(
            fact_df,
            [build_key_mapping(entity) for entity in ENTITIES],
            spread_by=["sale_key"],
        )
        .withColumn("changed_keys", F.expr(changed_count_expr))
        .drop(*foreign_keys)
        .withColumnsRenamed({f"new_{key}": key for key in foreign_keys})
    )


def _build_quarantine_rows(flagged_df: DataFrame, table: Table) -> DataFrame:
    return flagged_df.filter("reason IS NOT NULL").selectExpr(
        f"'{table.name}' AS table_name",
        "reason",
        f"{table.first_column} AS row_key",
        f"to_json(struct({', '.join(table.columns)})) AS row_json",
    )
