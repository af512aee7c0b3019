"""Manage Parquet tables and their views in a Spark catalog database."""

import dataclasses
import logging
import re
import secrets
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.model.tables import RANGE_SUFFIX, Table, cast_columns
from tillhouse.runtime.concurrency import map_concurrently
from tillhouse.runtime.scratch import generate_scratch_path
from tillhouse.runtime.session import get_shuffle_partitions

log = logging.getLogger(__name__)

REWRITE_SUFFIX = "__rewritten"


class Warehouse:
    """Managed tables in one database, created if missing. Concurrent writers are not supported.

    The catalog owns the files: tables are only dropped or overwritten by name. A table is created
    before it is populated, so dropping it also removes files left by an interrupted write.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = quote_name(database)
        location_clause = (
            f" LOCATION {_quote_sql_literal(location)}" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}{location_clause}")

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        scratch_dir = generate_scratch_path(spark, label)
        return cls(spark, scratch_dir.rpartition("/")[2], scratch_dir)

    def __getitem__(self, name: str) -> DataFrame:
        rows = self.spark.table(self.qualified(name))
        range_columns = [
            column for column in rows.columns if column.endswith(RANGE_SUFFIX)
        ]
        return rows.drop(*range_columns) if range_columns else rows

    def __contains__(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def with_ranges(self, table: Table) -> DataFrame:
        """Read the table with its range partition columns, for loads that must see every row.

        A write interrupted after moving its files may not have registered their partitions in the
        catalog, so partitions are recovered first.
        """
        name = self.qualified(table.name)
        if set(table.ranges) & set(self.spark.table(name).columns):
            self.spark.catalog.recoverPartitions(name)
        return self.spark.table(name)

    def last_key(self, table: Table, key: str) -> int:
        """Return the maximum key, or 0. For a range-partitioned key, scan only the top range."""
        table_df = self.with_ranges(table)
        range_column = key + RANGE_SUFFIX
        partition_dfs = [table_df]
        if range_column in table_df.columns:
            partitions = self.spark.sql(
                f"SHOW PARTITIONS {self.qualified(table.name)}"
            ).collect()
            range_starts = {
                int(n)
                for (name,) in partitions
                for n in re.findall(rf"{range_column}=(-?\d+)", name)
            }
            partition_dfs = (
                table_df.filter(F.col(range_column) == start)
                for start in sorted(range_starts, reverse=True)
            )
        max_keys = (df.agg(F.max(key)).first()[0] for df in partition_dfs)
        return next((value for value in max_keys if value is not None), 0)

    def names(self) -> set[str]:
        """Return the names of the warehouse's tables and views."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.database}").collect()
        return {row.tableName for row in tables if not row.isTemporary}

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"{self.database}.{quote_name(name)}"

    def create(self, *tables: Table) -> None:
        """Create any missing tables, empty and with their declared schemas."""
        map_concurrently(self.spark, self._create, tables)

    def drop(self, *names: str) -> None:
        """Drop the named tables and views, if they exist, in the given order.

        A table's staging table is dropped first, so a partial rewrite is never treated as complete.
        """
        existing_names = self.names()
        names_to_drop = dict.fromkeys(
            name + suffix for name in names for suffix in (REWRITE_SUFFIX, "")
        )
        for name in (name for name in names_to_drop if name in existing_names):
            is_view = (
                self.spark.catalog.getTable(self.qualified(name)).tableType == "VIEW"
            )
            self.spark.sql(
                f"DROP {'VIEW' if is_view else 'TABLE'} {self.qualified(name)}"
            )

    def append(self, table: Table, rows: DataFrame) -> int:
        """Cast the rows to the target table's schema, append them and return the row count."""
        target_types = dict(self.spark.table(self.qualified(table.name)).dtypes)
        range_columns = {
            name: F.expr(sql)
            for name, sql in table.ranges.items()
            if name in target_types
        }
        rows = cast_columns(
            rows.withColumns(range_columns) if range_columns else rows, target_types
        )
        if table.sort_by:
            rows = rows.orderBy(*table.sort_by)
        elif table.bucket_by:
            rows = rows.repartition(*table.bucket_by)
        elif partition_columns := [*table.partition_by, *range_columns]:
            rows = rows.hint("rebalance", *partition_columns).sortWithinPartitions(
                *partition_columns, *table.ranged_by
            )
        observation = Observation()
        self._insert(
            "INTO", table, rows.observe(observation, F.count("*").alias("rows"))
        )
        row_count = observation.get["rows"]
        log.info("%s: wrote %d rows", self.qualified(table.name), row_count)
        return row_count

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Create or replace the table with the given rows and return the row count.

        The old table is dropped only after its staging table is fully written, so the rows may be
        derived from it and a failed write leaves it intact. If the job stops between the drop and
        the rename, the next replacement or :meth:`finish_rewrites` promotes the staging table.
        """
        staging_table = dataclasses.replace(table, name=table.name + REWRITE_SUFFIX)
        if table.name not in self:
            if staging_table.name not in self:
                self._create(table)
                return self.append(table, rows)
            self._promote_successor(table.name)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(staging_table.name)}")
        self._create(staging_table)
        row_count = self.append(staging_table, rows)
        self.spark.sql(f"DROP TABLE {self.qualified(table.name)}")
        self._promote_successor(table.name)
        return row_count

    def replace_partition(
        self, table: Table, partition_value: int, rows: DataFrame
    ) -> None:
        """Overwrite a single partition with the given rows, making replays idempotent."""
        (partition_column,) = table.partition_by
        columns = {
            name: sql_type
            for name, sql_type in table.columns.items()
            if name != partition_column
        }
        partition_clause = f"PARTITION ({partition_column} = {partition_value:d})"
        self._insert("OVERWRITE", table, cast_columns(rows, columns), partition_clause)

    def finish_rewrites(self) -> set[str]:
        """Finish any :meth:`replace` interrupted after its drop; return all table and view names."""
        names = self.names()
        for name in {name.removesuffix(REWRITE_SUFFIX) for name in names} - names:
            self._promote_successor(name)
            names ^= {name, name + REWRITE_SUFFIX}
        return names

    def create_views(
        self, views: Mapping[str, str], relations: Mapping[str, str]
    ) -> None:
        """Create or replace views, substituting ``relations`` for ``{name}`` placeholders."""

        def create_view(name: str) -> None:
            query = views[name].format_map(relations)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

        map_concurrently(self.spark, create_view, views)

    def _create(self, table: Table) -> None:
        columns = ", ".join([table.ddl, *(f"{name} bigint" for name in table.ranges)])
        layout = ""
        if partition_columns := [*table.partition_by, *table.ranges]:
            layout += f" PARTITIONED BY ({', '.join(partition_columns)})"
        if table.bucket_by:
            num_buckets = get_shuffle_partitions(self.spark)
            layout += f" CLUSTERED BY ({', '.join(table.bucket_by)}) INTO {num_buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table.name)} ({columns}) "
            f"USING parquet{layout}"
        )

    def _promote_successor(self, name: str) -> None:
        staging_name = self.qualified(name + REWRITE_SUFFIX)
        self.spark.sql(f"ALTER TABLE {staging_name} RENAME TO {self.qualified(name)}")

    def _insert(
        self, mode: str, table: Table, rows: DataFrame, partition_clause: str = ""
    ) -> None:
        """Insert the rows using a unique application attempt ID.

        Hadoop's output committer commits every completed task of an attempt, and all jobs default
        to attempt 0. With a shared ID, the next write would also commit a killed job's task output.
        """
        attempt_option = (
            f"'mapreduce.job.application.attempt.id' = '{secrets.randbits(31)}'"
        )
        target = (
            f"{self.qualified(table.name)} WITH ({attempt_option}) {partition_clause}"
        )
        rows.sparkSession.sql(
            f"INSERT {mode} {target} SELECT * FROM {{rows}}", rows=rows
        )
        # Micro-batches write through a separate session, leaving our cached file listing stale.
        if rows.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.qualified(table.name))


def quote_name(name: str) -> str:
    """Quote the name as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def format_parquet_relation(path: str) -> str:
    """Return the SQL relation for querying Parquet files by path, without a catalog entry."""
    return f"parquet.{quote_name(path)}"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
