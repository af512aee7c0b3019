"""CLI commands that write data. See ``cli.arguments`` for their parameter definitions."""

from pyspark.sql import DataFrame

from tillhouse.functions.sql_functions import register_sql_functions
from tillhouse.model.snowflake import SNOWFLAKE
from tillhouse.model.star import STAR
from tillhouse.model.tables import TableProvider
from tillhouse.plans import (
    admission,
    chains,
    deliveries,
    marts,
    repair,
    time_mart,
    transfer,
)
from tillhouse.plans.builds import rebuild, resume, stored_model
from tillhouse.plans.export import export_wide_sales
from tillhouse.plans.history import write_address_history
from tillhouse.plans.landing import FILE_AUDIT, audit_delivery, land_delivery
from tillhouse.sources.database import Database
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.csv_ingest import start_csv_ingest
from tillhouse.streaming.customers import start_customer_merge
from tillhouse.streaming.facts import start_fact_load, start_model_load
from tillhouse.streaming.monitors import (
    start_load_quality_stream,
    start_time_sales_stream,
)


def audit_csv(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Validate delivered CSV files and quarantine invalid records, without loading the files."""
    audit_delivery(warehouse, lines)
    return warehouse[FILE_AUDIT.name].orderBy("file_no")


def load_csv(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the landing table with the records from valid CSV files."""
    land_delivery(warehouse, lines)
    return warehouse[FILE_AUDIT.name].orderBy("file_no")


def build_star(landing: str, warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Rebuild the star schema: six dimensions, the sales fact table and eight views."""
    rebuild(warehouse, STAR, landing, strict)
    return warehouse["view_schema_summary"]


def build_snowflake(
    landing: str, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Rebuild the snowflake schema: twelve dimensions, the sales fact table and seven views."""
    rebuild(warehouse, SNOWFLAKE, landing, strict)
    return warehouse["view_schema_summary"]


def resume_build(landing: str, warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Insert missing rows into a star or snowflake schema after a failure or new landing data."""
    resume(warehouse, stored_model(warehouse), landing, strict)
    return warehouse["view_fact_quality"]


def build_marts(star: TableProvider, reports: Warehouse) -> DataFrame:
    """Rebuild the six report marts."""
    marts.publish_marts(star, reports)
    return marts.compute_control_totals(reports)


def csv_to_snowflake(
    lines: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Run load-csv and build-snowflake."""
    return chains.run_snowflake_chain(warehouse, lines, strict)


def csv_to_marts(
    lines: DataFrame, warehouse: Warehouse, reports: Warehouse
) -> DataFrame:
    """Run load-csv, build-star and build-marts."""
    return chains.run_report_chain(warehouse, reports, lines)


def add_delivery(
    delivery: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Insert a delivery's new sales and dimension members into a star or snowflake schema."""
    deliveries.load_delivery(warehouse, stored_model(warehouse), delivery, strict)
    return warehouse["view_schema_summary"]


def admit_delivery(delivery: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Land and load a delivery, quarantining rows that fail strict type validation."""
    outcomes_df = admission.ingest_delivery(
        warehouse, stored_model(warehouse), delivery
    )
    return outcomes_df.groupBy("outcome").count()


def repair_star(star: TableProvider, warehouse: Warehouse) -> DataFrame:
    """Copy a star schema, deduplicating dimensions and sales and removing orphaned foreign keys."""
    repair.repair_star(star, warehouse)
    return (
        warehouse[repair.QUARANTINED_ROWS.name].groupBy("table_name", "reason").count()
    )


def update_ratings(delivery: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert a delivery's latest product ratings and review counts into the star schema."""
    return deliveries.upsert_ratings(warehouse, delivery).groupBy("action").count()


def update_time_mart(
    delivery: DataFrame, star: TableProvider, reports: Warehouse, restart: bool = False
) -> DataFrame:
    """Incrementally add a delivery to the monthly mart without re-aggregating the fact table."""
    fact_df = (
        star.with_ranges(STAR.fact)
        if isinstance(star, Warehouse)
        else star[STAR.fact.name]
    )
    if restart:
        time_mart.initialize_time_mart(reports, fact_df)
    time_mart.update_time_mart(reports, fact_df, delivery)
    return time_mart.read_time_mart(reports).orderBy("sale_year", "sale_month")


def build_address_history(raw: DataFrame, warehouse: Warehouse) -> None:
    """Rebuild the SCD Type 2 history of each customer's country and postal code."""
    write_address_history(warehouse, raw)


def export_wide(star: TableProvider, reports: Warehouse) -> None:
    """Overwrite the denormalized table of sales and dimension attributes, partitioned by month."""
    export_wide_sales(star, reports)


def build_database_star(database: Database, workspace: Warehouse) -> None:
    """Rebuild a relational database's star schema from its landing table."""
    transfer.refresh_database_star(database, workspace)


def build_database_marts(
    database: Database, report_database: Database, workspace: Warehouse
) -> None:
    """Rebuild the marts in one relational database from the star schema in another."""
    transfer.refresh_database_marts(database, report_database, workspace)


def stream_csv(
    inbox: str, warehouse: Warehouse, checkpoint: str, interval: str | None = None
) -> None:
    """Ingest each incoming CSV file into the landing table exactly once."""
    start_csv_ingest(inbox, warehouse, checkpoint, interval).awaitTermination()


def stream_deliveries(
    feed: DataFrame, warehouse: Warehouse, checkpoint: str, interval: str | None = None
) -> None:
    """Stream new sales and dimension members into a star or snowflake schema."""
    model = stored_model(warehouse)
    start_model_load(feed, model, warehouse, checkpoint, interval).awaitTermination()


def stream_facts(
    feed: DataFrame,
    star: TableProvider,
    warehouse: Warehouse,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Load incoming sales exactly once, resolving dimension keys against a static star schema."""
    start_fact_load(feed, star, warehouse, checkpoint, interval).awaitTermination()


def stream_customers(
    feed: DataFrame, warehouse: Warehouse, checkpoint: str, interval: str | None = None
) -> None:
    """Upsert customers from the sales stream into a customer dimension."""
    start_customer_merge(feed, warehouse, checkpoint, interval).awaitTermination()


def stream_time_mart(
    feed: DataFrame, reports: Warehouse, checkpoint: str, interval: str | None = None
) -> None:
    """Maintain a monthly mart from the sales stream."""
    start_time_sales_stream(feed, reports, checkpoint, interval).awaitTermination()


def stream_quality(
    feed: DataFrame, reports: Warehouse, checkpoint: str, interval: str | None = None
) -> None:
    """Count duplicates, late-arriving rows and missing data per day in the sales stream."""
    start_load_quality_stream(feed, reports, checkpoint, interval).awaitTermination()


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run Spark SQL against a warehouse, with the cleaning rules registered as SQL functions."""
    session = warehouse.spark.newSession()
    register_sql_functions(session)
    session.sql(f"USE {warehouse.database}")
    return session.sql(statement)


JOBS = (
    audit_csv,
    load_csv,
    build_star,
    build_snowflake,
    resume_build,
    build_marts,
    csv_to_snowflake,
    csv_to_marts,
    add_delivery,
    admit_delivery,
    repair_star,
    update_ratings,
    update_time_mart,
    build_address_history,
    export_wide,
    build_database_star,
    build_database_marts,
    stream_csv,
    stream_deliveries,
    stream_facts,
    stream_customers,
    stream_time_mart,
    stream_quality,
    sql,
)
