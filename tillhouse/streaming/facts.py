"""Load incoming sales exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.dimensions import Model
from tillhouse.model.landing import ROW_ID
from tillhouse.model.star import STAR
from tillhouse.model.tables import Table, TableProvider
from tillhouse.operators.inserts import get_distinct_new_rows
from tillhouse.plans.deliveries import load_delivery
from tillhouse.plans.facts import keyed_sales, resolved_sales
from tillhouse.runtime.scratch import generate_scratch_path, staged
from tillhouse.sources.folders import StarFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start, read_feed_stream

ARRIVED_SALES = Table(
    "fact_arrived_sales",
    {
        name: sql_type
        for name, sql_type in STAR.fact.columns.items()
        if name not in ("sale_key", "source_sale_id")
    },
    ranged_by=(ROW_ID,),
)


def start_fact_load(
    feed: DataFrame,
    dimensions: TableProvider,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append new sales to ``fact_arrived_sales``, resolving keys against read-only dimensions.

    Rows are deduplicated by ID against the target table, so redelivered rows and replayed batches
    add no duplicates.
    """
    warehouse.create(ARRIVED_SALES)

    def load_batch(batch: DataFrame, _: int) -> None:
        new_sales = get_distinct_new_rows(
            batch, ROW_ID, warehouse.with_ranges(ARRIVED_SALES)
        )
        with staged(new_sales, "sales") as staged_sales:
            warehouse.append(
                ARRIVED_SALES, resolved_sales(staged_sales, STAR, dimensions)
            )

    return start(keyed_sales(feed, STAR), load_batch, checkpoint, interval)


def start_model_load(
    feed: DataFrame,
    model: Model,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each micro-batch's new dimension members and facts into a star or snowflake schema."""
    return start(
        feed,
        lambda batch, _: load_delivery(warehouse, model, batch),
        checkpoint,
        interval,
    )


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed in ``data_dir`` against its stored dimensions and return the loaded facts."""
    warehouse = Warehouse.scratch(spark, "arrivals")
    checkpoint = generate_scratch_path(spark, "checkpoint")
    feed = read_feed_stream(spark, data_dir)
    dimensions = StarFolder(spark, data_dir)
    start_fact_load(feed, dimensions, warehouse, checkpoint).awaitTermination()
    return warehouse[ARRIVED_SALES.name]
