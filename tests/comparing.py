"""Compare Spark results with DuckDB results computed from the same files."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in a data folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as a sorted list of tuples."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, ignoring floating-point rounding errors."""

    def sort_key(value: object) -> tuple:
        if value is None:
            return (0, 0)
        return (1, float(f"{value:.7e}") if isinstance(value, float) else value)

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` contains the query's columns, with matching order, types and rows."""
    with connect(data_dir) as connection:
        columns = [row[:2] for row in connection.execute(f"DESCRIBE {sql}").fetchall()]
        expected = connection.execute(sql).fetchall()
    expected_types = {
        name: _SPARK_TYPES.get(dtype.lower(), dtype.lower()) for name, dtype in columns
    }
    actual_types = [
        (name, dtype) for name, dtype in df.dtypes if name in expected_types
    ]
    assert actual_types == list(
        expected_types.items()
    ), f"{actual_types} != {list(expected_types.items())}"
    assert_same_rows(collect_sorted_rows(df, *expected_types), expected)
