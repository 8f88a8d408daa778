"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillbook.sources.schemas import SCHEMAS

# Maps DuckDB type names to Spark type names where they differ.
SPARK_TYPES = {"integer": "int", "varchar": "string", "bigint[]": "array<bigint>"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def _row_sort_key(row: tuple) -> list:
    return [(value is None, 0 if value is None else value) for value in row]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-5)
    return found == expected


def assert_same_rows(found: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, including duplicates, ignoring order and float rounding error."""
    found, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (found, expected)
    )
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `result_df` has the same column names, types and rows as the DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        duckdb_dtypes = zip(
            expected.columns, (str(dtype).lower() for dtype in expected.types)
        )
        expected_dtypes = [
            (name, SPARK_TYPES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
        ]
        assert (
            result_df.dtypes == expected_dtypes
        ), f"{result_df.dtypes} is not {expected_dtypes}"
        assert_same_rows(result_df.collect(), expected.fetchall())
