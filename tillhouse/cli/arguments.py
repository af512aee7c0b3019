"""Help text and value converters for CLI arguments, keyed by command parameter name."""

import tomllib
from collections.abc import Callable
from contextlib import AbstractContextManager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.tables import TableProvider
from tillhouse.plans.landing import log_skipped_files
from tillhouse.sources.csv_files import numbered_lines, read_text
from tillhouse.sources.database import Database
from tillhouse.sources.folders import StarFolder
from tillhouse.sources.warehouse import Warehouse, format_parquet_relation, quote_name
from tillhouse.streaming.runner import feed_stream


class Argument(NamedTuple):
    """A CLI argument's help text and the function that resolves its value in a Spark session."""

    help: str
    open: Callable[[SparkSession, str], object] = lambda spark, text: text


def _open_csv_lines(
    spark: SparkSession, folder: str
) -> AbstractContextManager[DataFrame]:
    """Read numbered CSV lines, raising on an empty folder to avoid truncating the landing table."""
    log_skipped_files(spark, folder)
    text = read_text(spark.read, folder)
    if text.isEmpty():
        raise FileNotFoundError(f"{folder} holds no CSV files")
    return numbered_lines(text)


def _resolve_relation(spark: SparkSession, text: str) -> str:
    return (
        format_parquet_relation(text)
        if "/" in text
        else ".".join(map(quote_name, text.split(".")))
    )


def _read_table(spark: SparkSession, text: str) -> DataFrame:
    return spark.table(_resolve_relation(spark, text))


def _open_warehouse(spark: SparkSession, text: str) -> Warehouse:
    database, _, location = text.partition("=")
    return Warehouse(spark, database, location or None)


def _open_star(spark: SparkSession, text: str) -> TableProvider:
    return (
        StarFolder(spark, text)
        if "/" in text
        else _open_existing_warehouse(spark, text)
    )


def _open_existing_warehouse(spark: SparkSession, text: str) -> Warehouse:
    if not spark.catalog.databaseExists(text):
        raise LookupError(f"There is no database {text}")
    return Warehouse(spark, text)


def _open_database(spark: SparkSession, settings_file: str) -> Database:
    """Open a database from a TOML settings file, which keeps passwords out of process lists."""
    return Database(
        spark, **tomllib.loads(Path(settings_file).read_text(encoding="utf-8"))
    )


_TABLE_HELP = "DATABASE.TABLE, or a Parquet path with a slash in it"
_TARGET_HELP = "a catalog database, created if absent; NAME=FOLDER says where"
_JDBC_HELP = "a TOML file with its JDBC url and, if needed, connections and [options]"

ARGUMENTS = {
    "lines": Argument("a folder of CSV files", _open_csv_lines),
    "inbox": Argument("the folder in which CSV files arrive"),
    "feed": Argument(
        "the folder in which Parquet files of landing rows arrive", feed_stream
    ),
    "landing": Argument(f"the landing table: {_TABLE_HELP}", _resolve_relation),
    "raw": Argument(f"the landing table: {_TABLE_HELP}", _read_table),
    "delivery": Argument(f"later landing rows: {_TABLE_HELP}", _read_table),
    "star": Argument(
        "the star: a catalog database, or a folder of wh_*.parquet", _open_star
    ),
    "published": Argument(
        "the catalog database that holds the marts", _open_existing_warehouse
    ),
    "products": Argument(f"the star's product dimension: {_TABLE_HELP}", _read_table),
    "warehouse": Argument(f"the warehouse: {_TARGET_HELP}", _open_warehouse),
    "reports": Argument(f"where reports go: {_TARGET_HELP}", _open_warehouse),
    "workspace": Argument(f"where working copies go: {_TARGET_HELP}", _open_warehouse),
    "database": Argument(f"the relational database: {_JDBC_HELP}", _open_database),
    "report_database": Argument(
        f"the relational database of the marts: {_JDBC_HELP}", _open_database
    ),
    "statement": Argument("a Spark SQL statement"),
    "checkpoint": Argument("a shared folder in which this stream keeps its progress"),
    "interval": Argument(
        "keep running, this often, e.g. '1 minute'; else stop when done"
    ),
    "strict": Argument("fail on an unreadable number or date, instead of storing null"),
    "restart": Argument(
        "forget earlier deliveries and start over from the stored fact"
    ),
    "count": Argument(
        "how many to list (default %(default)s)", lambda spark, text: int(text)
    ),
}
