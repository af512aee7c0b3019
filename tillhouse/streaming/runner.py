"""Read the sales feed as a stream and process its micro-batches with ``foreachBatch``.

Spark replays the last batch on restart. Every job in this package is idempotent and persists its
state in tables, so none needs a watermark or drops late-arriving rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.landing import SALES_FEED
from tillhouse.sources.folders import get_table_path

MAX_BATCH_BYTES = 256 * 1024**3


def feed_stream(
    spark: SparkSession, folder: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a directory, processing any backlog in size-limited batches."""
    reader = spark.readStream.schema(SALES_FEED.ddl).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    return reader.parquet(folder)


def read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed in ``data_dir``. The path is a glob so it can also match a single file."""
    return feed_stream(spark, get_table_path(data_dir, f"{{{SALES_FEED.name}}}"))


def start(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that triggers every ``interval``, such as "1 minute".

    Without an interval, the query processes all available data and stops. The ``checkpoint``
    directory tracks processed files and must not be shared between jobs or targets.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(handle_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).start()
