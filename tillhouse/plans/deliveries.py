"""Idempotent incremental loads of new deliveries into an existing warehouse."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.dimensions import Entity, Model
from tillhouse.model.landing import DELIVERED_IDS, ROW_ID
from tillhouse.model.snowflake import SNOWFLAKE
from tillhouse.model.star import CUSTOMER, EXPORTED_TABLES, PRODUCT, STAR
from tillhouse.model.tables import Table
from tillhouse.operators.constraints import enforce_inserts
from tillhouse.operators.inserts import (
    anti_join_stored,
    last_key,
    build_id_range_filter,
    get_distinct_new_rows,
)
from tillhouse.operators.lookup import Lookup, join_lookups
from tillhouse.operators.unions import union_all
from tillhouse.plans.builds import IncompleteLoad, refuse_other_model
from tillhouse.plans.drafts import Draft
from tillhouse.plans.loading import load_dimensions, load_model
from tillhouse.plans.members import deduplicate_by_natural_key
from tillhouse.plans.transfer import copy_tables
from tillhouse.quality.landing import require_readable
from tillhouse.runtime.scratch import materialize, staged
from tillhouse.sources.folders import StarFolder, read_feed, read_landing
from tillhouse.sources.warehouse import Warehouse

RATING_COLUMNS = ("product_rating", "product_reviews")


def load_delivery(
    warehouse: Warehouse,
    model: Model,
    delivery_df: DataFrame,
    strict: bool = False,
    record_in: Table = DELIVERED_IDS,
    all_new: bool = False,
) -> dict[str, int]:
    """Insert a delivery's new sales and dimension members; return the insert count per table.

    Rows are deduplicated by id, and ids already in the fact table are skipped. Existing rows are
    never updated. Nothing is written unless each new row produces exactly one fact, the new rows
    satisfy any constraints the model enforces and, with ``strict``, all their values can be parsed.

    Rows are first recorded as landed in ``record_in``, and the fact table is written last. No fact
    can reference a missing member, and after an interruption the rows still count as new, so a
    rerun completes the load. Reads of both tables are limited to the delivery's id ranges.

    Set ``all_new`` only if the delivery is the materialized output of
    :func:`get_distinct_new_rows`; this avoids filtering and staging it again.
    """
    refuse_other_model(warehouse, model)
    warehouse.create(model.fact, record_in)
    fact_df = warehouse.with_ranges(model.fact)
    if all_new:
        new_rows_context = nullcontext(delivery_df)
    else:
        new_rows_context = staged(
            get_distinct_new_rows(delivery_df, ROW_ID, fact_df), "delivery"
        )
    with new_rows_context as new_df, Draft(warehouse) as draft:
        if strict:
            require_readable(new_df, model)
        insert_counts = load_model(draft, model, new_df, all_new=True)
        filter_id_ranges = build_id_range_filter(new_df, ROW_ID)
        if model.keeps_constraints:
            existing_dfs = {table.name: warehouse[table.name] for table in model.tables}
            enforce_inserts(
                {**existing_dfs, model.fact.name: filter_id_ranges(fact_df)},
                draft.new_rows,
                model.tables,
            )
        if (new_count := new_df.count()) != insert_counts[model.fact.name]:
            raise IncompleteLoad(
                f"{new_count} rows would give {insert_counts[model.fact.name]} facts"
            )
        recorded_df = filter_id_ranges(warehouse.with_ranges(record_in))
        unrecorded_df = anti_join_stored(recorded_df, new_df, [ROW_ID])
        aligned_df = unrecorded_df.unionByName(
            recorded_df.limit(0), allowMissingColumns=True
        )
        warehouse.append(record_in, aligned_df)
        return draft.commit(model)


def upsert_ratings(warehouse: Warehouse, delivery_df: DataFrame) -> DataFrame:
    """Upsert the delivery's latest ratings and review counts into the star's product dimension.

    Missing or unparseable values do not overwrite existing ones. Returns the ``product_key`` and
    ``action`` of every product that was 'inserted' or 'updated'.
    """
    refuse_other_model(warehouse, STAR)
    warehouse.finish_rewrites()
    existing_df = warehouse[PRODUCT.table_name]
    changes_df = materialize(
        _find_changed_ratings(existing_df, delivery_df), "rating_changes"
    )
    max_key = last_key(existing_df, PRODUCT.key)
    if not changes_df.isEmpty():
        updated_df = existing_df.join(changes_df, PRODUCT.key, "left").withColumns(
            {name: F.coalesce(f"new_{name}", name) for name in RATING_COLUMNS}
        )
        warehouse.replace(
            Table(PRODUCT.table_name, dict(existing_df.dtypes)), updated_df
        )
    load_dimensions(warehouse, [PRODUCT], delivery_df, latest=True)
    inserted_df = warehouse[PRODUCT.table_name].filter(F.col(PRODUCT.key) > max_key)
    return changes_df.selectExpr(PRODUCT.key, "'updated' AS action").union(
        inserted_df.selectExpr(PRODUCT.key, "'inserted'")
    )


def snowflake_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snowflake schema, apply the feed, and return before/after row counts per table."""
    warehouse = Warehouse.scratch(spark, "snowflake")
    initial_counts = load_model(warehouse, SNOWFLAKE, read_landing(spark, data_dir))
    insert_counts = load_delivery(warehouse, SNOWFLAKE, read_feed(spark, data_dir))
    counts_df = union_all(
        spark.sql(
            f"SELECT '{name}' AS table_name, {initial_counts[name]}L AS rows_before, "
            f"{insert_counts[name]}L AS rows_inserted"
        )
        for name in initial_counts
    )
    return counts_df.selectExpr("*", "rows_before + rows_inserted AS rows_after")


def append_feed_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a copy of a stored star schema and return the appended facts."""
    warehouse = Warehouse.scratch(spark, "star")
    copy_tables(StarFolder(spark, data_dir), warehouse, EXPORTED_TABLES.values())
    max_key = warehouse.last_key(STAR.fact, "sale_key")
    load_delivery(warehouse, STAR, read_feed(spark, data_dir))
    return warehouse[STAR.fact.name].filter(F.col("sale_key") > max_key)


def merge_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the landing table's new customers into a copy of a stored customer dimension."""
    warehouse = _copy_dimension(spark, data_dir, CUSTOMER)
    max_key = last_key(warehouse[CUSTOMER.table_name], CUSTOMER.key)
    load_dimensions(warehouse, [CUSTOMER], read_landing(spark, data_dir))
    return warehouse[CUSTOMER.table_name].withColumn(
        "is_new", F.col(CUSTOMER.key) > max_key
    )


def upsert_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's ratings into a copy of a stored product dimension; return all products."""
    warehouse = _copy_dimension(spark, data_dir, PRODUCT)
    actions_df = upsert_ratings(warehouse, read_feed(spark, data_dir))
    return (
        warehouse[PRODUCT.table_name]
        .select(PRODUCT.key, PRODUCT.label, *RATING_COLUMNS)
        .join(actions_df, PRODUCT.key, "left")
        .fillna({"action": "unchanged"})
    )


def _find_changed_ratings(existing_df: DataFrame, delivery_df: DataFrame) -> DataFrame:
    rating_attrs = [attr for attr in PRODUCT.attributes if attr.name in RATING_COLUMNS]
    latest_df = deduplicate_by_natural_key(
        delivery_df, PRODUCT, RATING_COLUMNS, latest=True
    ).selectExpr(
        PRODUCT.label,
        *(f"{attr.expression} AS new_{attr.name}" for attr in rating_attrs),
    )
    change_conditions = (
        f"coalesce(new_{name}, {name}) IS DISTINCT FROM {name}"
        for name in RATING_COLUMNS
    )
    return (
        join_lookups(
            existing_df, [Lookup(latest_df, [PRODUCT.label])], spread_by=[PRODUCT.key]
        )
        .filter(" OR ".join(change_conditions))
        .select(PRODUCT.key, *(f"new_{name}" for name in RATING_COLUMNS))
    )


def _copy_dimension(spark: SparkSession, data_dir: str, entity: Entity) -> Warehouse:
    warehouse = Warehouse.scratch(spark, "star")
    copy_tables(
        StarFolder(spark, data_dir), warehouse, [EXPORTED_TABLES[entity.table_name]]
    )
    return warehouse
