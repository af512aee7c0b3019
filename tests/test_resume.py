"""Tests that restarts insert exactly the missing rows without shuffling already loaded text."""

import re

import pytest

from tests.support.builders import snapshot_tables, create_df, sale, write_parquet
from tillhouse.model.snowflake import SNOWFLAKE
from tillhouse.model.star import CUSTOMER, STAR, STORE
from tillhouse.model.tables import Table
from tillhouse.operators.inserts import anti_join_by_id
from tillhouse.plans.loading import load_dimensions, load_model
from tillhouse.runtime import scratch
from tillhouse.sources.warehouse import Warehouse

EDGE_IDS = [-(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 127, 2**63 - 1]
IDS = [*EDGE_IDS, *(i << 21 for i in range(1, 41))]


def create_ids_df(spark, ids):
    return spark.createDataFrame(
        [(row_id, f"row {row_id}") for row_id in ids], "id bigint, text string"
    )


def test_restart_does_not_sort_or_shuffle_raw_text_columns(
    spark, warehouse, tmp_path, capsys, monkeypatch, no_broadcast
):
    rows = [sale(i, customer_email=f"buyer{i % 3}@x.example") for i in range(1, 9)]
    raw_df = spark.read.parquet(write_parquet(tmp_path / "raw.parquet", rows))
    load_model(warehouse, SNOWFLAKE, raw_df.filter("source_row_id <= 4"))
    original_write = scratch._write_and_read
    monkeypatch.setattr(
        scratch,
        "_write_and_read",
        lambda *args: args[0].explain("formatted") or original_write(*args),
    )
    inserted = load_model(warehouse, SNOWFLAKE, raw_df)

    assert {name: count for name, count in inserted.items() if count} == {
        "fact_sales": 4
    }
    keys = warehouse["fact_sales"].select("sale_key", "source_row_id").collect()
    assert sorted(keys) == [(i, i) for i in range(1, 9)]
    shuffles_and_sorts = re.findall(
        r"\) (?:Exchange|Sort)\nInput .*", capsys.readouterr().out
    )
    assert shuffles_and_sorts
    assert not [
        node
        for node in shuffles_and_sorts
        if re.search(r"product_description|\bmember#", node)
    ]


@pytest.mark.parametrize(
    "stored",
    [[], IDS, IDS[::2], IDS[1::2], sorted(IDS)[:20], [None, 63, 63, 5]],
    ids=["none", "all", "even", "odd", "first", "repeated"],
)
def test_anti_join_by_id_excludes_existing_ids(spark, stored):
    ids = [*IDS, 64, None, None]
    actual = anti_join_by_id(
        create_ids_df(spark, stored), create_ids_df(spark, ids), "id"
    ).collect()
    expected = [
        (row_id, f"row {row_id}")
        for row_id in ids
        if row_id is None or row_id not in stored
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize(("latest", "age"), [(False, 20), (True, 21)])
def test_prefiltering_by_key_inserts_the_same_members(spark, latest, age):
    rows = [
        sale(1, customer_email="ann@x.example"),
        sale(2, customer_email="bob@x.example", customer_age="20"),
        sale(3, customer_email=" ANN@x.example", customer_age="77"),
        sale(4, customer_email="Bob@x.example", customer_age="21"),
        sale(5, customer_email=" "),
        sale(None, customer_email="eve@x.example"),
    ]
    snapshots = []
    for mostly_stored in (False, True):
        warehouse = Warehouse.scratch(spark, "test")
        load_dimensions(warehouse, [CUSTOMER, STORE], create_df(spark, rows[:1]))
        inserted = load_dimensions(
            warehouse, [CUSTOMER, STORE], create_df(spark, rows), latest, mostly_stored
        )
        assert inserted == {"dim_customer": 2, "dim_store": 0}
        assert warehouse["dim_customer"].filter(f"customer_age = {age}").count() == 1
        snapshots.append(snapshot_tables(warehouse, [CUSTOMER.table, STORE.table]))
    assert snapshots[0] == snapshots[1]


def test_restart_restores_missing_member_when_its_sales_are_already_loaded(
    spark, warehouse
):
    raw_df = create_df(spark, [sale(1), sale(2, customer_email="bob@x.example")])
    load_model(warehouse, STAR, raw_df)
    expected = snapshot_tables(warehouse, STAR.tables)
    warehouse.replace(
        CUSTOMER.table, warehouse["dim_customer"].filter("customer_key = 1")
    )
    assert sum(load_model(warehouse, STAR, raw_df).values()) == 1
    assert snapshot_tables(warehouse, STAR.tables) == expected
