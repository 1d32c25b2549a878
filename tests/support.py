"""Helpers to build small DataFrames and compare results with expected rows or DuckDB queries."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.operators.frames import create_literal_df
from starmart.storage.warehouse import Warehouse
from tests.odd_tables import TABLE_SCHEMAS

_SPARK_TYPE_NAMES = {"varchar": "string", "timestamp": "timestamp_ntz"}


def create_duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each exported table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a small DataFrame from rows and a DDL schema string."""
    return create_literal_df(spark, rows, StructType.fromDDL(schema))


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``read_counter`` each time a job reads one."""

    def increment_counter(_) -> bool:
        read_counter.add(1)
        return True

    return df.filter(F.udf(increment_counter, "boolean", useArrow=False)(df.columns[0]))


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse from persisted state only, simulating a job restart."""
    return Warehouse.open(warehouse.spark, warehouse.root, warehouse.name)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame as plain tuples, preserving row order."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return list(zip(*columns, strict=True))


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order.

    Floats are compared with a small tolerance. All other values must be equal.
    """
    actual = _sort_rows(collect_rows(df))
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def fetch_sql_rows(query: str, folder: str) -> list[tuple]:
    with create_duckdb_connection(folder) as connection:
        return connection.sql(query).fetchall()


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with create_duckdb_connection(folder) as connection:
        result = connection.sql(query)
        types = [str(column_type).lower() for column_type in result.types]
        types = [_SPARK_TYPE_NAMES.get(name, name) for name in types]
        expected_dtypes = list(zip(result.columns, types, strict=True))
        assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
        assert_rows(df, result.fetchall())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [0.0 if isinstance(value, float) else value for value in row]
        float_values = [
            value for value in row if isinstance(value, float) and not math.isnan(value)
        ]
        return [(value is not None, value) for value in exact_values], float_values

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-10)
    return found == expected
