"""Compare Spark and DuckDB results row by row, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def create_duckdb_session(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB session and load every exported table into it.

    Views are unsafe here because DuckDB relies on Parquet min/max statistics, which ignore NaN.
    """
    session = duckdb.connect()
    for export_path in Path(data_dir).glob("*.parquet"):
        files = export_path / "*.parquet" if export_path.is_dir() else export_path
        session.read_parquet(str(files)).create(export_path.stem)
    return session


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 9))
    return (1, value)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(
        zip(*table.to_pydict().values()),
        key=lambda row: [_sort_key(value) for value in row],
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-13) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, within a small tolerance for doubles."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    expected = expected.select(actual.column_names)
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
