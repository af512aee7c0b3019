"""Tests that loads avoid redundant scans. All names and addresses are synthetic."""

import pytest

from tests.support.builders import create_df, sale, settings, write_parquet
from tests.support.comparison import assert_same_rows
from tests.support.counters import counting
from tillhouse.model.dimensions import Entity
from tillhouse.model.snowflake import SNOWFLAKE
from tillhouse.model.star import CUSTOMER, STORE
from tillhouse.model.tables import Table
from tillhouse.operators.numbering import compute_id_blocks, number_by_id
from tillhouse.plans.deliveries import snowflake_incremental_load
from tillhouse.plans.loading import load_dimensions
from tillhouse.plans.members import deduplicate_by_natural_key, extract_members
from tillhouse.runtime.scratch import materialize

ENTITIES = [
    dimension for dimension in SNOWFLAKE.dimensions if isinstance(dimension, Entity)
]
PORT = Table("port", {"key": "bigint", "name": "string"}, unique=(("key",), ("name",)))
ROUTE = Table(
    "route",
    {"origin": "bigint", "goal": "bigint"},
    references={"origin": ("port", "key"), "goal": ("port", "key")},
)


@pytest.fixture
def raw(spark, tmp_path):
    return spark.read.parquet(
        write_parquet(tmp_path / "raw.parquet", map(sale, range(100)))
    )


def create_ports_df(spark, start, end):
    return materialize(
        spark.range(start, end).selectExpr("id AS key", "hex(id) AS name"), "ports"
    )


def create_route_df(spark, origin, destination):
    return spark.sql(f"SELECT {origin}L AS origin, {destination}L AS goal")


def test_narrow_entities_share_scans(spark, raw):
    with counting(spark) as metrics:
        assert len(extract_members(raw, ENTITIES).collect()) == 6
    assert metrics["rows_read"] == 4 * 100


@pytest.mark.parametrize("latest", [False, True])
def test_shared_scan_matches_per_entity_deduplication(spark, latest):
    rows = [
        sale(1, customer_age=None, customer_pet_breed=None),
        *[sale(2, customer_age="41", store_name=" STORE name")] * 2,
        sale(3, customer_email=" ", supplier_name=None),
        sale(4, customer_pet_name="", store_name=None, supplier_city=None),
        sale(None, customer_email="eve@x.example"),
        {"source_row_id": 5},
    ]
    all_members = extract_members(create_df(spark, rows), ENTITIES, latest).collect()
    for entity in ENTITIES:
        actual = [
            (digest, *attributes[: len(entity.sources)])
            for dimension, digest, attributes in all_members
            if dimension == entity.name
        ]
        expected_df = deduplicate_by_natural_key(
            create_df(spark, rows), entity, entity.sources, latest
        )
        assert_same_rows(actual, expected_df.collect())
    assert extract_members(create_df(spark, []), ENTITIES, latest).isEmpty()


def test_small_batch_into_large_dimensions_extracts_members_once(spark, warehouse, raw):
    load_dimensions(
        warehouse, [CUSTOMER, STORE], create_df(spark, [sale(0, store_name="Old")])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}), counting(
        spark
    ) as metrics:
        inserted = load_dimensions(warehouse, [CUSTOMER, STORE], raw)
    assert inserted == {"dim_customer": 0, "dim_store": 1}
    assert metrics["rows_read"] < 3 * 100


@pytest.mark.parametrize(
    "ids", [[], [3, 1, 1, None, 70_000], [2**63 - 1, -(2**63), -1, 0, 2**40]]
)
def test_numbering_with_precomputed_blocks_scans_input_once(spark, ids):
    df = materialize(
        spark.createDataFrame([(row_id,) for row_id in ids], "id bigint"), "ids"
    )
    block_sizes_df = compute_id_blocks(df, "id")
    blocks_df = spark.createDataFrame(block_sizes_df.collect(), block_sizes_df.schema)
    with counting(spark) as metrics:
        numbered_rows = number_by_id(
            df, "key", "id", after=7, blocks=blocks_df
        ).collect()
    assert metrics["rows_read"] == len(ids)
    assert_same_rows(numbered_rows, number_by_id(df, "key", "id", after=7).collect())


def test_incremental_load_reports_row_counts_without_rescanning_tables(spark, tmp_path):
    write_parquet(tmp_path / "raw_sales.parquet", [sale(1)])
    write_parquet(
        tmp_path / "raw_sales_feed.parquet", [sale(1), *[sale(2, store_name="New")] * 2]
    )
    report_df = snowflake_incremental_load(spark, str(tmp_path))
    assert not report_df.inputFiles()
    assert {
        name: counts
        for name, *counts in report_df.filter("rows_inserted > 0").collect()
    } == {name: [1, 1, 2] for name in ("dim_store", "dim_seller", "fact_sales")}
