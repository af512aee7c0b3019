"""Builders for small test tables. All people, companies and addresses are fictional."""

from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.model.landing import (
    CSV_LINES,
    RAW_SALES,
    ROW_ID,
    SALES_FEED,
    TEXT_COLUMNS,
)
from tillhouse.model.star import EXPORTED_TABLES
from tillhouse.model.tables import Table
from tillhouse.sources.warehouse import REWRITE_SUFFIX, Warehouse

DATA_TABLES = {
    **{table.name: table for table in (RAW_SALES, SALES_FEED, CSV_LINES)},
    **{f"wh_{name}": table for name, table in EXPORTED_TABLES.items()},
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}

DEFAULT_SALE = {
    **{name: name.replace("_", " ").title() for name in TEXT_COLUMNS},
    **{
        name: f"{name}@shop.example" for name in TEXT_COLUMNS if name.endswith("_email")
    },
    "id": "1",
    "customer_age": "30",
    "sale_customer_id": "1",
    "sale_seller_id": "1",
    "sale_product_id": "1",
    "sale_date": "5/4/2024",
    "sale_quantity": "2",
    "sale_total_price": "10.00",
    "product_price": "5.00",
    "product_quantity": "100",
    "product_weight": "1.25",
    "product_rating": "4.5",
    "product_reviews": "12",
    "product_release_date": "1/2/2020",
    "product_expiry_date": "12/31/2030",
}
CSV_HEADER = ",".join(TEXT_COLUMNS)


class Stopped(Exception):
    """Raised to simulate a killed job."""


def sale(row_id: int, **changes) -> dict:
    """Build a landing row from valid defaults and the given column overrides."""
    return {ROW_ID: row_id, **DEFAULT_SALE, **changes}


def format_csv_record(row: Mapping[str, str | None]) -> str:
    """Format a landing row as a CSV record, quoting fields only when required."""

    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        is_safe_unquoted = value and not any(char in value for char in ',"\n')
        return value if is_safe_unquoted else '"' + value.replace('"', '""') + '"'

    return ",".join(format_field(row[name]) for name in TEXT_COLUMNS)


def build_csv_text(*records: Mapping | str) -> str:
    """Build CSV text with a header. Each record is a landing row or a preformatted string."""
    lines = (
        record if isinstance(record, str) else format_csv_record(record)
        for record in records
    )
    return "\n".join([CSV_HEADER, *lines])


def build_csv_line_rows(files: Mapping[int, str]) -> list[dict]:
    """Build ``csv_lines`` rows from a mapping of file number to file contents."""
    return [
        {
            "file_no": file_no,
            "file_name": f"till ({file_no}).csv",
            "line_no": line_no,
            "line_text": line,
        }
        for file_no, text in files.items()
        for line_no, line in enumerate(text.split("\n"), start=1)
    ]


def create_df(
    spark: SparkSession, rows: Iterable[dict], table: Table = RAW_SALES
) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with nulls."""
    return spark.createDataFrame(_to_arrow_table(rows, table), table.ddl)


def write_parquet(path: Path, rows: Iterable[dict], table: Table = RAW_SALES) -> str:
    """Write the rows to a single Parquet file with the table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, table), path)
    return str(path)


def write_data_folder(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write each table as a directory of two Parquet part files."""
    for name, rows in tables.items():
        for part in range(2):
            path = data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            write_parquet(path, list(rows)[part::2], DATA_TABLES[name])
    return str(data_dir)


def snapshot_tables(
    warehouse: Warehouse, tables: Iterable[Table], *ignored_columns: str
) -> dict[str, list]:
    """Collect each table's rows in a deterministic order, excluding ``ignored_columns``."""
    return {
        table.name: sorted(
            warehouse[table.name].drop(*ignored_columns).collect(), key=repr
        )
        for table in tables
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at(table_name: str):
    """Inject a failure just before an append to the named table and assert that it is raised."""
    original_append = Warehouse.append

    def append_or_fail(self, table, rows):
        if table.name.removesuffix(REWRITE_SUFFIX) == table_name:
            raise Stopped(table_name)
        return original_append(self, table, rows)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Warehouse, "append", append_or_fail)
        yield


@contextmanager
def unreadable(files: Iterable[str]):
    """Temporarily corrupt test-created files so that any job reading them fails."""
    originals = {
        path: path.read_bytes() for path in (Path(urlsplit(f).path) for f in files)
    }
    assert originals
    try:
        for path, content in originals.items():
            path.write_bytes(bytes(len(content)))
        yield
    finally:
        for path, content in originals.items():
            path.write_bytes(content)


def _to_arrow_table(rows: Iterable[dict], table: Table) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)
