"""Update the time mart incrementally, matching a full rebuild without reaggregating all facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import MONEY, MONEY_TOTAL
from tillhouse.model.landing import ROW_ID
from tillhouse.model.star import STAR
from tillhouse.model.tables import Table, TableProvider
from tillhouse.operators.inserts import last_key
from tillhouse.plans.marts import (
    MONTH_EXPRS,
    TIME_SALES,
    monthly_measures,
    aggregate_sales,
)
from tillhouse.plans.tally import DELIVERY_NO, IncrementalAggregate, define_ledger_table
from tillhouse.sources.folders import StarFolder, read_feed
from tillhouse.sources.warehouse import Warehouse

SALE_COLUMNS = {"sale_date": "date", "sale_quantity": "int", "sale_total_price": MONEY}
TOTAL_COLUMNS = {
    "sales": "bigint",
    "items": "bigint",
    "amount": MONEY_TOTAL,
    "priced_sales": "bigint",
}

MONTHLY_SALES = IncrementalAggregate(
    ledger=define_ledger_table("counted_sales", SALE_COLUMNS),
    totals=Table(
        "monthly_totals",
        {
            "sale_year": "int",
            "sale_month": "int",
            **TOTAL_COLUMNS,
            DELIVERY_NO: "bigint",
        },
    ),
    summarise=lambda sales: aggregate_sales(sales, *MONTH_EXPRS),
)

# Single-row high-water mark: the last sale key in the initial load, written once it completes.
TIME_MART_BASELINE = Table("time_mart_start", {"last_sale_key": "bigint"})


def prepare_time_mart_sales(raw: DataFrame) -> DataFrame:
    """Select the landing columns the time mart needs, cast to their star schema types."""
    attributes = [
        column for column in STAR.fact_attributes if column.name in SALE_COLUMNS
    ]
    return raw.selectExpr(
        ROW_ID, *(f"{column.expression} AS {column.name}" for column in attributes)
    )


def initialize_time_mart(reports: Warehouse, fact: DataFrame) -> None:
    """Publish the mart from a stored fact table and save exact totals for incremental updates."""
    reports.drop(TIME_MART_BASELINE.name)
    last_sale_key = last_key(fact, "sale_key")
    MONTHLY_SALES.restart(reports, fact.filter(F.col("sale_key") <= last_sale_key))
    TIME_SALES.publish(reports, read_time_mart(reports))
    reports.replace(
        TIME_MART_BASELINE,
        reports.spark.sql(f"SELECT {last_sale_key} AS last_sale_key"),
    )


def add_to_time_mart(
    reports: Warehouse, sales: DataFrame, *already_counted: DataFrame
) -> None:
    """Add sales to their monthly totals, however late they arrive, and publish the mart.

    ``sales`` is the output of :func:`prepare_time_mart_sales`. Previously added sales are
    skipped, as are those whose IDs appear in ``already_counted``.
    """
    MONTHLY_SALES.add(reports, sales, *already_counted)
    TIME_SALES.publish(reports, read_time_mart(reports))


def update_time_mart(reports: Warehouse, fact: DataFrame, delivery: DataFrame) -> None:
    """Add a delivery to a stored fact table's mart, initializing the mart if needed.

    Only fact rows in the baseline are treated as already counted, so the delivery may be
    appended to the fact table before or after this call. After rebuilding the fact table, call
    :func:`initialize_time_mart`.
    """
    if (
        TIME_MART_BASELINE.name not in reports
        or reports[TIME_MART_BASELINE.name].isEmpty()
    ):
        initialize_time_mart(reports, fact)
    (last_sale_key,) = reports[TIME_MART_BASELINE.name].first()
    baseline_sales = fact.filter(F.col("sale_key") <= last_sale_key)
    add_to_time_mart(reports, prepare_time_mart_sales(delivery), baseline_sales)


def read_time_mart(reports: TableProvider) -> DataFrame:
    """Return the mart with nulls preserved; ``new_sales`` counts sales added since the baseline."""
    totals = (
        reports[MONTHLY_SALES.totals.name]
        .groupBy("sale_year", "sale_month")
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS),
            F.expr(f"sum(if({DELIVERY_NO} > 0, sales, 0)) AS new_sales"),
        )
    )
    return monthly_measures(totals, "new_sales")


def refresh_time_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the time mart of a stored star schema, add the feed to it, and return the result."""
    reports = Warehouse.scratch(spark, "reports")
    fact = StarFolder(spark, data_dir)["fact_sales"]
    update_time_mart(reports, fact, read_feed(spark, data_dir))
    return read_time_mart(reports)
