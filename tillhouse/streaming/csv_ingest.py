"""Ingest CSV files exactly once as they arrive in a directory, rejecting malformed files."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import MONEY, sum_money
from tillhouse.functions.parsing import to_decimal
from tillhouse.model.landing import LANDED_FILES
from tillhouse.model.tables import Table, TableProvider
from tillhouse.plans.landing import LOAD_AUDIT, log_skipped_files, log_rejected_files
from tillhouse.runtime.scratch import staged
from tillhouse.sources.csv_files import (
    CSV_FILES,
    audit_files,
    parse_landing_rows,
    assign_record_numbers,
    numbered_lines,
    read_text,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import MAX_BATCH_BYTES, start


def _partition_by_batch(table: Table) -> Table:
    return replace(
        table,
        columns={**table.columns, "batch_id": "bigint"},
        partition_by=("batch_id",),
    )


STREAMED_LANDING = _partition_by_batch(LANDED_FILES)
STREAMED_AUDIT = _partition_by_batch(LOAD_AUDIT)


def ingest_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    """Audit a micro-batch of complete files and load it into the landing table.

    File and row offsets depend only on earlier batches, and each batch overwrites its own
    partitions, so replays are idempotent.
    """
    prior_audit = warehouse[STREAMED_AUDIT.name].filter(F.col("batch_id") < batch_id)
    file_no_offset, row_id_offset = prior_audit.selectExpr(
        "count(*)", "coalesce(sum(if(rejection IS NULL, data_records, 0)), 0)"
    ).first()
    with numbered_lines(batch, file_no_offset) as lines, staged(
        assign_record_numbers(lines), "records"
    ) as record_lines:
        warehouse.replace_partition(STREAMED_AUDIT, batch_id, audit_files(record_lines))
        audit = warehouse[STREAMED_AUDIT.name].filter(F.col("batch_id") == batch_id)
        log_rejected_files(audit)
        warehouse.replace_partition(
            STREAMED_LANDING,
            batch_id,
            parse_landing_rows(record_lines, audit, row_id_offset),
        )


def start_csv_ingest(
    input_dir: str,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
    pattern: str = CSV_FILES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Append incoming files to ``raw_sales`` and record each in ``file_audit``.

    Files must appear atomically, by a move or an atomic upload. They are tracked by path, so the
    same content under another name is ingested again. Empty files and files not matching
    ``pattern`` are logged on each startup.
    """
    log_skipped_files(warehouse.spark, input_dir, pattern)
    warehouse.create(STREAMED_LANDING, STREAMED_AUDIT)
    reader = warehouse.spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    return start(
        read_text(reader, input_dir, pattern),
        lambda batch, batch_id: ingest_batch(warehouse, batch, batch_id),
        checkpoint,
        interval,
    )


def compute_file_control_totals(tables: TableProvider) -> DataFrame:
    """Return the row count and revenue of each file with at least one ingested record."""
    totals = (
        tables[STREAMED_LANDING.name]
        .groupBy("file_no")
        .agg(
            F.expr("count(*) AS landed_rows"),
            F.expr(f"{sum_money(to_decimal('sale_total_price', MONEY))} AS revenue"),
        )
    )
    return (
        tables[STREAMED_AUDIT.name]
        .select("file_no", "file_name")
        .join(totals, "file_no")
    )
