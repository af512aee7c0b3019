"""Incrementally maintain a customer dimension with stable surrogate keys.

A customer's attributes come from the record with the lowest row ID, which may arrive last.
Updating in place would rewrite the full dimension on every batch. Instead, each superseding
version is appended to ``customer_versions`` under the existing surrogate key, and the
``current_customers`` view selects the one with the lowest row ID. Versions are bucketed by natural
key, so neither a batch nor the view shuffles them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model.landing import ROW_ID
from tillhouse.model.star import CUSTOMER
from tillhouse.model.tables import Table
from tillhouse.operators.inserts import last_key
from tillhouse.operators.lookup import prefilter_table
from tillhouse.operators.numbering import number_by_digest
from tillhouse.plans.members import deduplicate_by_natural_key
from tillhouse.runtime.scratch import generate_scratch_path
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import start, read_feed_stream

CUSTOMER_VERSIONS = Table(
    "customer_versions",
    {**CUSTOMER.table.columns, ROW_ID: "bigint"},
    bucket_by=(CUSTOMER.label,),
)
CURRENT_CUSTOMERS = "current_customers"

_ATTRIBUTES = ", ".join(attribute.name for attribute in CUSTOMER.attributes)
_CURRENT_CUSTOMERS_VIEW = f"""
    SELECT customer_key, customer_natural_key, earliest.*
    FROM (SELECT customer_key, customer_natural_key,
                 min_by(struct({_ATTRIBUTES}), {ROW_ID}) AS earliest
          FROM {{versions}}
          GROUP BY ALL)"""


def merge_customers(warehouse: Warehouse, batch: DataFrame) -> int:
    """Append new customers and lower-row-ID versions of existing ones; return the row count."""
    versions = warehouse[CUSTOMER_VERSIONS.name]
    incoming = deduplicate_by_natural_key(batch, CUSTOMER, (*CUSTOMER.sources, ROW_ID))
    existing = (
        prefilter_table(versions, incoming, [CUSTOMER.label])
        .groupBy(CUSTOMER.label)
        .agg(
            F.min(CUSTOMER.key).alias(CUSTOMER.key), F.min(ROW_ID).alias("described_by")
        )
    )
    new_customers = incoming.join(existing, CUSTOMER.label, "left_anti")
    earlier_versions = incoming.join(existing, CUSTOMER.label).filter(
        f"{ROW_ID} < described_by"
    )
    max_key = last_key(versions, CUSTOMER.key)
    changes = (
        number_by_digest(new_customers, CUSTOMER.key, CUSTOMER.label, after=max_key)
        .unionByName(earlier_versions.drop("described_by"))
        .selectExpr(
            CUSTOMER.key, CUSTOMER.label, *CUSTOMER.attribute_expressions, ROW_ID
        )
    )
    return warehouse.append(CUSTOMER_VERSIONS, changes)


def start_customer_merge(
    feed: DataFrame, warehouse: Warehouse, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of incoming sales into the customer dimension."""
    warehouse.create(CUSTOMER_VERSIONS)
    warehouse.create_views(
        {CURRENT_CUSTOMERS: _CURRENT_CUSTOMERS_VIEW},
        {"versions": warehouse.qualified(CUSTOMER_VERSIONS.name)},
    )
    customer_stream = feed.select(ROW_ID, *CUSTOMER.sources)
    return start(
        customer_stream,
        lambda batch, _: merge_customers(warehouse, batch),
        checkpoint,
        interval,
    )


def stream_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed in ``data_dir`` into an empty customer dimension and return it."""
    warehouse = Warehouse.scratch(spark, "customers")
    checkpoint = generate_scratch_path(spark, "checkpoint")
    feed = read_feed_stream(spark, data_dir)
    start_customer_merge(feed, warehouse, checkpoint).awaitTermination()
    return warehouse[CURRENT_CUSTOMERS]
