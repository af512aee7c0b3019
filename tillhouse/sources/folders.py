"""Read input tables stored in a data directory as ``<name>.parquet`` files or directories.

Every read uses an explicit schema, so nothing is inferred and a type mismatch raises an error.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.landing import CSV_LINES, RAW_SALES, SALES_FEED
from tillhouse.model.star import EXPORTED_TABLES
from tillhouse.model.tables import Table
from tillhouse.sources.warehouse import format_parquet_relation

STAR_PREFIX = "wh_"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read Parquet files using the table's declared schema."""
    return spark.read.schema(table.ddl).parquet(path)


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing table."""
    return read_parquet(spark, get_table_path(data_dir, RAW_SALES.name), RAW_SALES)


def get_landing_relation(data_dir: str) -> str:
    """Return the landing table's SQL relation, for use in queries and views."""
    return format_parquet_relation(get_table_path(data_dir, RAW_SALES.name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entire incremental sales feed as a single batch."""
    return read_parquet(spark, get_table_path(data_dir, SALES_FEED.name), SALES_FEED)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contents of the source CSV files, one row per line."""
    return read_parquet(spark, get_table_path(data_dir, CSV_LINES.name), CSV_LINES)


@dataclass(frozen=True)
class StarFolder:
    """A star schema in a data directory: ``star["dim_pet"]`` reads ``wh_dim_pet.parquet``."""

    spark: SparkSession
    data_dir: str

    def __getitem__(self, name: str) -> DataFrame:
        path = get_table_path(self.data_dir, STAR_PREFIX + name)
        return read_parquet(self.spark, path, EXPORTED_TABLES[name])
