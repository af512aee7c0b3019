"""Test the state of catalog tables after writes and drops."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support.builders import create_df, write_parquet
from tillhouse.model.tables import Table
from tillhouse.operators.inserts import get_distinct_new_rows
from tillhouse.sources.warehouse import Warehouse

NUMBERS = Table("numbers", {"id": "bigint"})
BATCHES = Table(
    "batches", {"id": "bigint", "batch_id": "bigint"}, partition_by=("batch_id",)
)
RANGED = Table("ranged", {"id": "bigint"}, ranged_by=("id",))


def write_orphan_task_file(
    warehouse: Warehouse, table: Table, partition: str = ""
) -> None:
    """Simulate a killed job by leaving a completed task's output file in ``_temporary``."""
    location = warehouse.spark.catalog.getDatabase(warehouse.database).locationUri
    task_dir = Path(
        urlparse(location).path, table.name, "_temporary", "0", "task_1_0001_m_000000"
    )
    write_parquet(
        task_dir / partition / "part-00000-killed.parquet", [{"id": 0}], NUMBERS
    )


def test_append_does_not_commit_orphan_task_files(spark, warehouse):
    warehouse.create(NUMBERS)
    write_orphan_task_file(warehouse, NUMBERS)
    assert warehouse.append(NUMBERS, spark.range(2)) == 2
    assert sorted(warehouse["numbers"].collect()) == [(0,), (1,)]


def test_replace_partition_does_not_commit_orphan_task_files(spark, warehouse):
    warehouse.create(BATCHES)
    warehouse.replace_partition(BATCHES, 6, spark.range(1))
    write_orphan_task_file(warehouse, BATCHES, "batch_id=7")
    warehouse.replace_partition(BATCHES, 7, spark.range(2))
    assert sorted(warehouse["batches"].collect()) == [(0, 6), (0, 7), (1, 7)]


def test_failed_append_adds_no_rows(spark, warehouse):
    warehouse.replace(NUMBERS, spark.range(1))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('x')) id"
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.append(NUMBERS, failing_df)
    assert warehouse["numbers"].collect() == [(0,)]


@pytest.mark.parametrize(
    "table", [NUMBERS, BATCHES, RANGED], ids=lambda table: table.name
)
def test_failed_replace_preserves_existing_rows(spark, warehouse, table):
    df = spark.range(5).selectExpr("id", "id AS batch_id")
    warehouse.replace(table, df)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        warehouse.replace(
            table, df.selectExpr("if(id < 4, id, raise_error('x')) id", "batch_id")
        )
    assert warehouse[table.name].count() == 5
    assert warehouse.replace(table, warehouse[table.name].filter("id = 3")) == 1
    assert [row.id for row in warehouse[table.name].collect()] == [3]
    assert warehouse.names() == {table.name}


def test_range_partitioning_supports_any_bigint_and_hides_range_columns(
    spark, warehouse
):
    ids = [-(2**63), -1, 0, 2**20, 2**31 - 1, 2**31, 2**62 + 5, 2**63 - 1]
    warehouse.create(RANGED)
    assert warehouse.last_key(RANGED, "id") == 0
    for id_batch in (ids[:2], ids[2:]):
        df = create_df(spark, [{"id": row_id} for row_id in id_batch], RANGED)
        warehouse.append(RANGED, df)
        assert warehouse.last_key(RANGED, "id") == id_batch[-1]
        assert get_distinct_new_rows(df, "id", warehouse.with_ranges(RANGED)).isEmpty()
    assert sorted(warehouse["ranged"].collect()) == [(row_id,) for row_id in ids]


def test_drop_removes_only_named_tables_and_views(warehouse):
    warehouse.create(NUMBERS, BATCHES)
    warehouse.create_views(
        {"all": "SELECT * FROM {ids}"}, {"ids": warehouse.qualified("numbers")}
    )
    warehouse.drop("all", "numbers", "absent")
    assert warehouse.names() == {"batches"}
