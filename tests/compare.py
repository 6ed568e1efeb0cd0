"""Helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def _sort_key(value):
    """Return a sort key that tolerates floating-point rounding differences."""
    if isinstance(value, dict):
        return 1, [_sort_key(item) for item in value.values()]
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 4))
    return (0, 0) if value is None else (1, value)


def _values_equal(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            map(_values_equal, left.values(), right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(left)
            and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns in the same order, and the same rows in any order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        sorted(actual.to_pylist(), key=_sort_key),
        sorted(expected.to_pylist(), key=_sort_key),
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"\nfound    {actual_row}\nexpected {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(
    actual: DataFrame | pa.Table, sql: str, data_dir: str | Path
) -> None:
    with connect(data_dir) as connection:
        assert_same_rows(actual, connection.sql(sql).to_arrow_table())
