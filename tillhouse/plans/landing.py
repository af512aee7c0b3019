"""Audit delivered CSV files and load them into the landing table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.landing import LANDED_FILES
from tillhouse.model.tables import Table
from tillhouse.runtime.concurrency import map_concurrently
from tillhouse.runtime.scratch import staged
from tillhouse.sources.csv_files import (
    CSV_FILES,
    audit_files,
    get_malformed_lines,
    parse_landing_rows,
    assign_record_numbers,
    list_skipped_files,
)
from tillhouse.sources.folders import read_csv_lines
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FILE_AUDIT = Table(
    "file_audit",
    {
        "file_no": "bigint",
        "file_name": "string",
        "data_records": "bigint",
        "bad_records": "bigint",
        "first_bad_line": "bigint",
        "status": "string",
    },
)
# Audit schema written during a load; adds each rejected file's rejection reason.
LOAD_AUDIT = Table(FILE_AUDIT.name, {**FILE_AUDIT.columns, "rejection": "string"})
QUARANTINE = Table(
    "quarantined_lines",
    {
        "file_no": "bigint",
        "file_name": "string",
        "first_line": "bigint",
        "line_no": "bigint",
        "line_text": "string",
        "problem": "string",
    },
)


def audit_delivery(warehouse: Warehouse, lines_df: DataFrame) -> None:
    """Validate every file without loading it; write ``file_audit`` and ``quarantined_lines``."""
    with staged(assign_record_numbers(lines_df), "records") as numbered_df:
        map_concurrently(
            warehouse.spark,
            lambda output: warehouse.replace(*output),
            [
                (FILE_AUDIT, audit_files(numbered_df)),
                (QUARANTINE, get_malformed_lines(numbered_df)),
            ],
        )


def land_delivery(warehouse: Warehouse, lines_df: DataFrame) -> int:
    """Overwrite the landing table with the records from valid files and return the row count.

    A file with a malformed record or an unclosed quote is rejected entirely. The reason is written
    to ``file_audit`` and logged.
    """
    with staged(assign_record_numbers(lines_df), "records") as numbered_df:
        warehouse.replace(LOAD_AUDIT, audit_files(numbered_df))
        audit_df = warehouse[LOAD_AUDIT.name]
        log_rejected_files(audit_df)
        return warehouse.replace(
            LANDED_FILES, parse_landing_rows(numbered_df, audit_df)
        )


def log_rejected_files(audit_df: DataFrame) -> None:
    """Log a warning for each rejected file, followed by the total count."""
    rejected_count = 0
    for row in audit_df.filter("rejection IS NOT NULL").toLocalIterator(
        prefetchPartitions=True
    ):
        log.warning("Rejected %s (%s): %s", row.file_name, row.status, row.rejection)
        rejected_count += 1
    if rejected_count:
        log.warning(
            "%d files were rejected; %s lists them", rejected_count, LOAD_AUDIT.name
        )


def log_skipped_files(
    spark: SparkSession, folder: str, pattern: str = CSV_FILES
) -> None:
    """Log a warning for each file in the folder that is skipped without being audited."""
    for name in list_skipped_files(spark, folder, pattern):
        log.warning("Passed over %s: it is empty or not named like %s", name, pattern)


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the CSV files in ``data_dir``, quarantine malformed records and return the audit."""
    warehouse = Warehouse.scratch(spark, "landing")
    audit_delivery(warehouse, read_csv_lines(spark, data_dir))
    return warehouse[FILE_AUDIT.name]


def load_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files in ``data_dir`` and return the landing table."""
    warehouse = Warehouse.scratch(spark, "landing")
    land_delivery(warehouse, read_csv_lines(spark, data_dir))
    return warehouse[LANDED_FILES.name]
