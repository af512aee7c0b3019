"""Tests for the contents and file layout of the published marts and the wide export."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support.builders import settings, stopping_at
from tests.support.comparison import assert_same_rows
from tillhouse.plans.export import export_wide_sales
from tillhouse.plans.marts import MARTS, publish_marts
from tillhouse.sources.folders import StarFolder
from tillhouse.sources.warehouse import Warehouse

parametrize_marts = pytest.mark.parametrize(
    "mart", MARTS, ids=lambda mart: mart.table.name
)


@pytest.fixture(scope="module")
def star(spark, awkward_dir) -> StarFolder:
    return StarFolder(spark, awkward_dir)


@pytest.fixture(scope="module")
def reports(spark, star) -> Warehouse:
    """Return multi-file marts published by an interrupted run followed by a successful rerun."""
    reports = Warehouse.scratch(spark, "reports")
    with stopping_at("report_store_sales"):
        publish_marts(star, reports)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_counts = publish_marts(star, reports)
    assert row_counts == {name: reports[name].count() for name in reports.names()}
    return reports


@parametrize_marts
def test_published_marts_have_no_duplicates_or_nulls(reports, star, mart):
    published_df = reports[mart.table.name]
    assert published_df.dtypes == list(mart.table.columns.items())
    computed_rows = mart.rows(star).collect()
    expected = [
        [0 if value is None else value for value in row] for row in computed_rows
    ]
    assert_same_rows(published_df.collect(), expected)


@parametrize_marts
def test_published_marts_are_ordered_by_sort_key(reports, mart):
    sort_keys = [
        tuple(row[name] for name in mart.table.sort_by)
        for file in sorted(reports[mart.table.name].inputFiles())
        for row in pq.read_table(urlparse(file).path).to_pylist()
    ]
    assert sort_keys == sorted(sort_keys) != []


def test_wide_table_is_partitioned_by_month_and_fully_overwritten(star, warehouse):
    for _ in range(2):
        assert export_wide_sales(star, warehouse) == star["fact_sales"].count()
    assert warehouse["wide_sales"].count() == star["fact_sales"].count()
    partitions = {
        Path(file).parts[-3:-1] for file in warehouse["wide_sales"].inputFiles()
    }
    months = [
        (2022, 1),
        (2022, 12),
        (2023, 1),
        (2023, 3),
        ("__HIVE_DEFAULT_PARTITION__",) * 2,
    ]
    assert partitions == {
        (f"sale_year={year}", f"sale_month={month}") for year, month in months
    }
