"""Tests for incremental loads: preservation of existing rows, failure recovery, and idempotency."""

import pytest

from tests.support.builders import create_df, sale, stopping_at, unreadable
from tests.support.comparison import assert_matches_sql, connect_duckdb
from tillhouse.model.landing import ROW_ID
from tillhouse.model.snowflake import CUSTOMER
from tillhouse.model.star import PRODUCT, STAR
from tillhouse.model.tables import MIN_RANGE_BITS
from tillhouse.plans.admission import ingest_delivery
from tillhouse.plans.deliveries import load_delivery, upsert_ratings
from tillhouse.plans.deliveries_sql import (
    APPENDED_FACTS_SQL,
    REFRESHED_TIME_MART_SQL,
    UPSERTED_RATINGS_SQL,
)
from tillhouse.plans.time_mart import (
    add_to_time_mart,
    read_time_mart,
    prepare_time_mart_sales,
    initialize_time_mart,
    update_time_mart,
)
from tillhouse.sources.folders import StarFolder, read_feed

# One ID in each of twelve range partitions.
MULTI_RANGE_IDS = [(i << MIN_RANGE_BITS) + 1 for i in range(12)]


@pytest.fixture
def feed(spark, awkward_dir):
    return read_feed(spark, awkward_dir)


@pytest.fixture
def original(spark, awkward_dir) -> StarFolder:
    return StarFolder(spark, awkward_dir)


@pytest.mark.parametrize("stop", ["monthly_totals", "report_time_sales"])
def test_time_mart_update_is_idempotent_after_failure(
    original, warehouse, feed, awkward_dir, stop
):
    fact_df = original["fact_sales"]
    initialize_time_mart(warehouse, fact_df)
    with stopping_at(stop):
        update_time_mart(warehouse, fact_df, feed)
    for _ in range(2):
        update_time_mart(warehouse, fact_df, feed)
    assert_matches_sql(
        read_time_mart(warehouse), connect_duckdb(awkward_dir), REFRESHED_TIME_MART_SQL
    )


def list_interior_range_files(*dfs) -> list[str]:
    boundary_partitions = [
        f"{ROW_ID}__range={row_id - 1}/"
        for row_id in (MULTI_RANGE_IDS[0], MULTI_RANGE_IDS[-1])
    ]
    files = [
        f
        for df in dfs
        for f in df.inputFiles()
        if not any(partition in f for partition in boundary_partitions)
    ]
    assert len(files) == len(dfs) * (len(MULTI_RANGE_IDS) - 2)
    return files


def test_ledger_scan_prunes_partitions_not_in_delivery(spark, warehouse):
    add_to_time_mart(
        warehouse, prepare_time_mart_sales(create_df(spark, map(sale, MULTI_RANGE_IDS)))
    )
    delivery_df = create_df(
        spark, [sale(MULTI_RANGE_IDS[0]), sale(MULTI_RANGE_IDS[-1] + 1)]
    )
    with unreadable(list_interior_range_files(warehouse["counted_sales"])):
        add_to_time_mart(warehouse, prepare_time_mart_sales(delivery_df))
    assert read_time_mart(warehouse).first().sales_count == len(MULTI_RANGE_IDS) + 1
