"""Helpers for order-insensitive row comparison and for running reference SQL in DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from platterlake.sources.datasets import SCHEMAS


def run_sql(sql: str, data_dir: Path | str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query over the tables in a data directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            source = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
    return connection.sql(sql)


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance * 1e-3)
    return type(left) is type(right) and left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates. Only floats may differ, within ``tolerance``."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows = sorted(map(tuple, rows), key=_row_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        rows_match = len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
        assert rows_match, f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: Path | str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.columns
    assert_rows_equal(actual, expected.fetchall())
