"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The Hive catalog persists tables and views across jobs. Batch jobs do not need the Spark UI.
DEFAULT_SETTINGS = {
    "spark.sql.catalogImplementation": "hive",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_or_create_session(app_name: str, settings: Mapping[str, str]) -> SparkSession:
    """Get or create a Spark session; ``settings`` override :data:`DEFAULT_SETTINGS`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**DEFAULT_SETTINGS, **settings}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used as the degree of parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
