"""Detect resent data: duplicate files, which load again, and resent rows, which are skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.landing import ROW_ID, TEXT_COLUMNS
from tillhouse.operators.copies import find_duplicates
from tillhouse.sources.folders import read_csv_lines, read_feed, read_landing

# Offsets that split a line's hash into chunks of 15 hex digits, the most that safely fit a bigint.
HASH_CHUNK_OFFSETS = (1, 16, 31)


def copied_files(lines: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file line for line and would double-count its sales.

    A file's digest is the XOR of the hashes of its numbered lines, so no task needs a whole file.
    """
    chunk_exprs = (
        f"bit_xor(bigint(conv(substr(hash, {offset}, 15), 16, 10)))"
        for offset in HASH_CHUNK_OFFSETS
    )
    file_digests = (
        lines.selectExpr("*", "sha2(line_no || ':' || line_text, 256) AS hash")
        .groupBy("file_no")
        .agg(
            F.expr("min_by(file_name, line_no) AS file_name"),
            F.expr("count(*) AS line_count"),
            F.expr(f"concat_ws(':', {', '.join(chunk_exprs)}) AS digest"),
        )
    )
    return find_duplicates(file_digests, "file_no")


def ignored_changes(raw: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return each value that differs between a resent row and the landing row with the same ID.

    Loads skip existing IDs, so these corrections never reach the warehouse. Text is compared as
    stored. A semi join on the IDs filters the landing table before its wide rows are joined.
    """
    values_expr = f"array({', '.join(TEXT_COLUMNS)})"
    matched_rows = raw.join(delivery.select(ROW_ID), ROW_ID, "left_semi")
    landed = matched_rows.selectExpr(ROW_ID, f"{values_expr} AS landed_value")
    resent = delivery.selectExpr(ROW_ID, f"{values_expr} AS resent_value").distinct()
    return (
        # Force a sort-merge join: Spark estimates an array's size as one element and would
        # otherwise broadcast a delivery that is far too large.
        landed.join(resent.hint("merge"), ROW_ID)
        .filter("landed_value <> resent_value")
        .withColumn("column_name", F.lit(list(TEXT_COLUMNS)))
        .selectExpr(
            ROW_ID, "inline(arrays_zip(column_name, landed_value, resent_value))"
        )
        .filter("landed_value IS DISTINCT FROM resent_value")
    )


def find_duplicate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`copied_files` on the delivered CSV files in ``data_dir``."""
    return copied_files(read_csv_lines(spark, data_dir))


def find_changed_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`ignored_changes` on the landing table and feed in ``data_dir``."""
    return ignored_changes(read_landing(spark, data_dir), read_feed(spark, data_dir))
