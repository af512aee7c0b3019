"""Small streaming aggregates over the feed: monthly sales and daily data quality metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.parsing import is_present, to_date
from tillhouse.model.landing import ROW_ID
from tillhouse.model.star import ENTITIES
from tillhouse.model.tables import Table
from tillhouse.plans.tally import DELIVERY_NO, IncrementalAggregate, define_ledger_table
from tillhouse.plans.time_mart import (
    MONTHLY_SALES,
    add_to_time_mart,
    read_time_mart,
    prepare_time_mart_sales,
)
from tillhouse.runtime.scratch import generate_scratch_path
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start, read_feed_stream

# Maps each metric to its SQL predicate. Metrics count deduplicated sales per ingestion date.
QUALITY_COUNTS = {
    "distinct_rows": "true",
    "undated_rows": "sold_on IS NULL",
    "late_rows": "sold_on < landed_day",
    **{
        f"missing_{entity.name}": f"NOT {is_present(entity.required)}"
        for entity in ENTITIES
    },
}

DAILY_QUALITY = IncrementalAggregate(
    ledger=define_ledger_table(
        "checked_sales",
        {"landed_day": "date", **dict.fromkeys(QUALITY_COUNTS, "boolean")},
    ),
    totals=Table(
        "daily_quality",
        {
            "landed_day": "date",
            **dict.fromkeys(QUALITY_COUNTS, "bigint"),
            DELIVERY_NO: "bigint",
        },
    ),
    summarise=lambda sales: sales.groupBy("landed_day").agg(
        *(F.expr(f"count_if({name}) AS {name}") for name in QUALITY_COUNTS)
    ),
)

# These counts include duplicates, so replays are identified by batch ID rather than row ID.
DAILY_ARRIVALS = Table(
    "daily_arrivals",
    {"landed_day": "date", "received_rows": "bigint", "batch_id": "bigint"},
    partition_by=("batch_id",),
)

LOAD_QUALITY = "view_load_quality"
_LOAD_QUALITY_VIEW = f"""
    SELECT *
    FROM (SELECT landed_day, sum(received_rows) AS received_rows FROM {{arrivals}} GROUP BY ALL)
    JOIN (SELECT landed_day, {", ".join(f"sum({name}) AS {name}" for name in QUALITY_COUNTS)}
          FROM {{quality}} GROUP BY ALL)
    USING (landed_day)"""


def start_time_sales_stream(
    feed: DataFrame, reports: Warehouse, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``report_time_sales``, ignoring duplicates and counting late sales by sale month."""
    reports.create(MONTHLY_SALES.ledger, MONTHLY_SALES.totals)
    return start(
        prepare_time_mart_sales(feed),
        lambda batch, _: add_to_time_mart(reports, batch),
        checkpoint,
        interval,
    )


def start_load_quality_stream(
    feed: DataFrame, reports: Warehouse, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``view_load_quality``: duplicate, late and incomplete rows per UTC ingestion date."""
    reports.create(DAILY_QUALITY.ledger, DAILY_QUALITY.totals, DAILY_ARRIVALS)
    reports.create_views(
        {LOAD_QUALITY: _LOAD_QUALITY_VIEW},
        {
            "arrivals": reports.qualified(DAILY_ARRIVALS.name),
            "quality": reports.qualified(DAILY_QUALITY.totals.name),
        },
    )
    quality_flags = feed.selectExpr(
        "*", "date(landed_at) AS landed_day", f"{to_date('sale_date')} AS sold_on"
    ).selectExpr(
        ROW_ID,
        "landed_day",
        *(f"{predicate} AS {name}" for name, predicate in QUALITY_COUNTS.items()),
    )

    def update_metrics(batch: DataFrame, batch_id: int) -> None:
        received_counts = batch.groupBy("landed_day").agg(
            F.count("*").alias("received_rows")
        )
        reports.replace_partition(DAILY_ARRIVALS, batch_id, received_counts)
        DAILY_QUALITY.add(reports, batch)

    return start(quality_flags, update_metrics, checkpoint, interval)


def stream_time_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed in ``data_dir`` into an empty time mart and return it, preserving nulls."""
    reports = Warehouse.scratch(spark, "reports")
    checkpoint = generate_scratch_path(spark, "checkpoint")
    start_time_sales_stream(
        read_feed_stream(spark, data_dir), reports, checkpoint
    ).awaitTermination()
    return read_time_mart(reports).drop("new_sales")


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed in ``data_dir`` and return data quality metrics per ingestion date."""
    reports = Warehouse.scratch(spark, "reports")
    checkpoint = generate_scratch_path(spark, "checkpoint")
    start_load_quality_stream(
        read_feed_stream(spark, data_dir), reports, checkpoint
    ).awaitTermination()
    return reports[LOAD_QUALITY]
