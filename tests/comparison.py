"""Helpers for comparing Spark results with DuckDB results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.statements import build_statement


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def run_reference_sql(name: str, data_dir) -> pa.Table:
    """Run the named SQL file in DuckDB against the tables in ``data_dir``."""
    with connect(data_dir) as connection:
        return pa.table(connection.sql(build_statement(name)))


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Doubles use a relative tolerance; other values must be equal."""
    table = actual.toArrow()
    assert table.schema.names == expected.schema.names, table.schema.names
    assert (
        table.schema.types == expected.schema.types
    ), f"{table.schema.types} != {expected.schema.types}"
    assert_rows_equal(_rows(table), _rows(expected))


def assert_rows_equal(actual, expected) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.9e}" if isinstance(value, float) else repr(value)
        for value in row
    ]
