"""Intermediate tables in the folder that ``spark.checkpoint.dir`` shares between executors.

A written table cuts lineage, survives lost executors and gives the optimizer a true size.
"""

import functools
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def generate_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{label}_{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to a scratch directory and read them back. It is deleted when Spark exits."""
    scratch_dir = generate_scratch_path(rows.sparkSession, label)
    materialized = _write_and_read(rows, scratch_dir)
    file_system, path = _get_filesystem_and_path(rows.sparkSession, scratch_dir)
    file_system.deleteOnExit(path)
    return materialized


@contextmanager
def staged(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the scratch directory when the context exits."""
    scratch_dir = generate_scratch_path(rows.sparkSession, label)
    try:
        yield _write_and_read(rows, scratch_dir, partition_by)
    finally:
        file_system, path = _get_filesystem_and_path(rows.sparkSession, scratch_dir)
        file_system.delete(path, True)


def _get_filesystem_and_path(spark: SparkSession, folder: str) -> tuple:
    """Return a directory's Hadoop FileSystem and Path; PySpark has no public API for them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _write_and_read(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _get_scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.startswith("local"):
        return _get_process_temp_dir().name
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local mode, deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="tillhouse-")
