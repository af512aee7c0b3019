"""Ingest an incremental delivery with strict type validation and report each row's outcome."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.dimensions import Entity, Model
from tillhouse.model.landing import RAW_SALES, ROW_ID
from tillhouse.model.snowflake import SNOWFLAKE
from tillhouse.model.tables import Table
from tillhouse.operators.inserts import build_id_range_filter, get_distinct_new_rows
from tillhouse.operators.unions import union_all
from tillhouse.plans.builds import rebuild, require_complete
from tillhouse.plans.deliveries import load_delivery
from tillhouse.plans.members import deduplicate_by_natural_key, extract_entity_keys
from tillhouse.quality.landing import UnreadableValues, refused_values, require_readable
from tillhouse.runtime.concurrency import map_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.folders import read_feed, read_landing
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORTED_MEASURES = ("sale_quantity", "sale_total_price")
REJECTED_SALES = Table(
    "refused_sales", {**RAW_SALES.columns, "bad_columns": "string"}, ranged_by=(ROW_ID,)
)


def ingest_delivery(
    warehouse: Warehouse, model: Model, delivery: DataFrame
) -> DataFrame:
    """Load a delivery into a model and its landing table, and return each id's outcome.

    The whole delivery is tried first. If type validation fails, that attempt writes nothing:
    invalid rows are quarantined in ``refused_sales`` with their ``bad_columns``, and the rest are
    loaded. The outcome is 'known', 'refused' or 'loaded'. ``new_members`` counts the entity members
    that a loaded row introduced, and the measures come from the stored fact. Reruns are idempotent.
    """
    if RAW_SALES.name not in warehouse:
        raise LookupError(
            f"{warehouse.database} has no landing table to admit the rows to"
        )
    entities = [
        dimension for dimension in model.dimensions if isinstance(dimension, Entity)
    ]
    max_keys = map_concurrently(
        warehouse.spark,
        lambda entity: warehouse.last_key(entity.table, entity.key),
        entities,
    )
    # The optimizer underestimates one column of a wide table and would broadcast millions of ids.
    ids = delivery.select(ROW_ID).distinct().hint("merge")
    existing_facts = materialize(
        _read_facts_in_id_ranges(warehouse, model, delivery).join(ids, ROW_ID, "semi"),
        "known",
    )
    new_rows = materialize(
        get_distinct_new_rows(delivery, ROW_ID, existing_facts), "fresh"
    )
    try:
        load_delivery(
            warehouse, model, new_rows, strict=True, record_in=RAW_SALES, all_new=True
        )
        validated = new_rows.withColumn("bad_columns", F.lit(None).cast("string"))
    except UnreadableValues as error:
        log.warning("Refused a delivery, setting its bad rows aside: %s", error)
        validated = _quarantine_rejected_rows(warehouse, model, new_rows)
        valid_rows = validated.filter("bad_columns IS NULL")
        # Rows are quarantined by id, so only rows with a null id can still be invalid.
        require_readable(valid_rows.filter(F.col(ROW_ID).isNull()), model)
        load_delivery(warehouse, model, valid_rows, record_in=RAW_SALES, all_new=True)
    require_complete(warehouse, model, warehouse.qualified(RAW_SALES.name))

    loaded = validated.filter("bad_columns IS NULL")
    new_member_counts = _count_new_members(
        warehouse, loaded, dict(zip(entities, max_keys))
    )
    outcome = f"""CASE
        WHEN bad_columns IS NOT NULL THEN 'refused'
        WHEN {ROW_ID} IS NOT NULL THEN 'loaded' END AS outcome"""
    return (
        validated.selectExpr(ROW_ID, outcome, "bad_columns")
        .join(new_member_counts, ROW_ID, "left")
        .join(_read_facts_in_id_ranges(warehouse, model, loaded), ROW_ID, "left")
        .unionByName(existing_facts, allowMissingColumns=True)
        .fillna({"outcome": "known", "new_members": 0})
    )


def strict_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the snowflake schema from the landing table in ``data_dir``, then ingest its feed."""
    warehouse = Warehouse.scratch(spark, "snowflake")
    warehouse.replace(RAW_SALES, read_landing(spark, data_dir))
    rebuild(warehouse, SNOWFLAKE, warehouse.qualified(RAW_SALES.name))
    return ingest_delivery(warehouse, SNOWFLAKE, read_feed(spark, data_dir))


def _read_facts_in_id_ranges(
    warehouse: Warehouse, model: Model, rows: DataFrame
) -> DataFrame:
    """Read the id and measures of the stored facts in the id ranges present in ``rows``."""
    return build_id_range_filter(rows, ROW_ID)(
        warehouse.with_ranges(model.fact)
    ).select(ROW_ID, *REPORTED_MEASURES)


def _count_new_members(
    warehouse: Warehouse, loaded: DataFrame, max_keys: Mapping[Entity, int]
) -> DataFrame:
    """Count, per row id, the members with keys above ``max_keys`` that the row introduced."""
    new_members = union_all(
        warehouse[entity.table_name]
        .filter(F.col(entity.key) > max_key)
        .selectExpr(f"{entity.label} AS digest", f"'{entity.name}' AS dimension")
        for entity, max_key in max_keys.items()
    )
    return (
        deduplicate_by_natural_key(
            extract_entity_keys(loaded, list(max_keys)), None, [ROW_ID]
        )
        .join(new_members, ["digest", "dimension"], "semi")
        .groupBy(ROW_ID)
        .agg(F.expr("int(count(*)) AS new_members"))
    )


def _quarantine_rejected_rows(
    warehouse: Warehouse, model: Model, new_rows: DataFrame
) -> DataFrame:
    """Quarantine rejected rows once per id, and return all rows with their ``bad_columns``."""
    bad_columns = F.array_join(F.sort_array(F.collect_list("column_name")), ",").alias(
        "bad_columns"
    )
    # Materialize for an accurate size estimate: with few errors, the wide rows are not shuffled.
    errors = materialize(
        refused_values(new_rows, model).groupBy(ROW_ID).agg(bad_columns), "faults"
    )
    validated = materialize(new_rows.join(errors, ROW_ID, "left"), "judged")
    warehouse.create(REJECTED_SALES)
    rejected = validated.filter("bad_columns IS NOT NULL")
    quarantined = warehouse.with_ranges(REJECTED_SALES)
    warehouse.append(
        REJECTED_SALES, get_distinct_new_rows(rejected, ROW_ID, quarantined)
    )
    return validated
