"""Test that streams match batch results regardless of batching and recover from failures."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import Stopped, stopping_at, write_parquet
from tests.support.comparison import assert_matches_sql, connect_duckdb
from tillhouse.model.landing import ROW_ID, SALES_FEED, TEXT_COLUMNS
from tillhouse.model.star import STAR
from tillhouse.plans.landing_sql import LANDING_TABLE_SQL
from tillhouse.plans.time_mart import read_time_mart
from tillhouse.sources.folders import StarFolder
from tillhouse.streaming.csv_ingest import compute_file_control_totals, start_csv_ingest
from tillhouse.streaming.customers import start_customer_merge
from tillhouse.streaming.customers_sql import CURRENT_CUSTOMERS_SQL
from tillhouse.streaming.facts import start_fact_load
from tillhouse.streaming.facts_sql import ARRIVED_SALES_SQL
from tillhouse.streaming.monitors import (
    start_load_quality_stream,
    start_time_sales_stream,
)
from tillhouse.streaming.monitors_sql import LOAD_QUALITY_SQL, TIME_SALES_SQL
from tillhouse.streaming.runner import feed_stream


def delete_last_commit(checkpoint: Path) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


def await_query(query) -> None:
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        if Stopped.__name__ in str(exc):
            raise Stopped from exc
        raise


@pytest.fixture
def rough_run(spark, tmp_path):
    """Stream the feed as three files, lowest IDs last, injecting a batch replay and a failure."""
    feed_rows = generate_edge_case_tables()["raw_sales_feed"]
    late_rows = [row for row in feed_rows if row[ROW_ID] < 2**40 + 20]
    early_rows = [row for row in feed_rows if row not in late_rows]
    inbox = tmp_path / "inbox"
    checkpoint = tmp_path / "checkpoint"

    def run(start_stream, fail_at: str, after_first_batch=lambda: None):
        def process_available():
            await_query(
                start_stream(
                    feed_stream(spark, str(inbox), max_batch_bytes=1), str(checkpoint)
                )
            )

        write_parquet(inbox / "first.parquet", early_rows[0::2], SALES_FEED)
        process_available()
        first_batch_result = after_first_batch()
        delete_last_commit(checkpoint)
        process_available()
        write_parquet(inbox / "second.parquet", early_rows[1::2], SALES_FEED)
        write_parquet(inbox / "third.parquet", late_rows, SALES_FEED)
        with stopping_at(fail_at):
            process_available()
        process_available()
        return first_batch_result

    return run


def test_each_sale_is_loaded_once(spark, warehouse, rough_run, awkward_dir):
    star = StarFolder(spark, awkward_dir)
    rough_run(
        lambda feed, checkpoint: start_fact_load(feed, star, warehouse, checkpoint),
        "fact_arrived_sales",
    )
    assert_matches_sql(
        warehouse["fact_arrived_sales"], connect_duckdb(awkward_dir), ARRIVED_SALES_SQL
    )


def test_customer_merge_preserves_surrogate_keys_and_uses_lowest_row_id(
    warehouse, rough_run, awkward_dir
):
    def get_customer_keys() -> dict[str, int]:
        customers_df = warehouse["current_customers"].select(
            "customer_natural_key", "customer_key"
        )
        return dict(customers_df.collect())

    first_batch_keys = rough_run(
        lambda feed, checkpoint: start_customer_merge(feed, warehouse, checkpoint),
        "customer_versions",
        get_customer_keys,
    )

    assert first_batch_keys.items() < get_customer_keys().items()
    assert sorted(get_customer_keys().values()) == list(
        range(1, len(get_customer_keys()) + 1)
    )
    expected_sql = f"SELECT * EXCLUDE (customer_key) FROM ({CURRENT_CUSTOMERS_SQL})"
    customers_df = warehouse["current_customers"].drop("customer_key")
    assert_matches_sql(customers_df, connect_duckdb(awkward_dir), expected_sql)
    assert (
        "Exchange" not in customers_df._jdf.queryExecution().executedPlan().toString()
    )


def test_streaming_time_mart_matches_batch_result(warehouse, rough_run, awkward_dir):
    rough_run(
        lambda feed, checkpoint: start_time_sales_stream(feed, warehouse, checkpoint),
        "monthly_totals",
    )
    mart_df = read_time_mart(warehouse).drop("new_sales")
    assert_matches_sql(mart_df, connect_duckdb(awkward_dir), TIME_SALES_SQL)
    assert sorted(warehouse["report_time_sales"].collect()) == sorted(
        mart_df.fillna(0).collect()
    )


def test_load_quality_counts_duplicates_but_not_replays(
    warehouse, rough_run, awkward_dir
):
    rough_run(
        lambda feed, checkpoint: start_load_quality_stream(feed, warehouse, checkpoint),
        "daily_quality",
    )
    assert_matches_sql(
        warehouse["view_load_quality"], connect_duckdb(awkward_dir), LOAD_QUALITY_SQL
    )


def test_each_csv_file_is_ingested_once(warehouse, awkward_dir, tmp_path, caplog):
    inbox = tmp_path / "inbox"
    checkpoint = tmp_path / "checkpoint"
    inbox.mkdir()
    file_contents_sql = """SELECT file_no, string_agg(line_text, chr(10) ORDER BY line_no)
                     FROM csv_lines GROUP BY file_no ORDER BY file_no DESC"""
    files = connect_duckdb(awkward_dir).sql(file_contents_sql).fetchall()
    for file_batch in (files[:4], files[4:]):
        for file_no, text in file_batch:
            (inbox / f"till {file_no}.csv").write_text(text + "\n", encoding="utf-8")
        start_csv_ingest(str(inbox), warehouse, str(checkpoint)).awaitTermination()
        delete_last_commit(checkpoint)

    expected_sql = (
        f"SELECT * EXCLUDE (source_row_id, file_no) FROM ({LANDING_TABLE_SQL})"
    )
    assert_matches_sql(
        warehouse["raw_sales"].select(*TEXT_COLUMNS),
        connect_duckdb(awkward_dir),
        expected_sql,
    )
    assert sorted(
        row.landed_rows for row in compute_file_control_totals(warehouse).collect()
    ) == [1, 40, 40, 60]
    row_ids = sorted(row[0] for row in warehouse["raw_sales"].select(ROW_ID).collect())
    assert row_ids == list(range(1, len(row_ids) + 1))
    assert "till 10.csv (html)" in caplog.text
