"""Compare a DataFrame with the result of a DuckDB query over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "raw_sales",
    "raw_sales_feed",
    "csv_lines",
    "wh_fact_sales",
    "wh_dim_customer",
    "wh_dim_seller",
    "wh_dim_product",
    "wh_dim_store",
    "wh_dim_supplier",
    "wh_dim_pet",
)
DUCKDB_TYPES = {"string": "varchar", "int": "integer"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the schema and rows match the query, ignoring row order and float rounding error."""
    expected = connection.sql(sql)
    actual_schema = [
        (name, DUCKDB_TYPES.get(dtype, dtype)) for name, dtype in actual.dtypes
    ]
    expected_schema = [
        (name, str(dtype).lower())
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(actual.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match, ignoring order."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"


def format_schema(rows: DataFrame) -> str:
    """Format column names and types as a DDL-style string."""
    return ", ".join(" ".join(column) for column in rows.dtypes)


def _sort_key(row) -> list:
    values = (round(value, 4) if isinstance(value, float) else value for value in row)
    return [(value is None, value) for value in values]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
