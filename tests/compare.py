"""Helpers for comparing Spark results with DuckDB queries over the same Parquet files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each ``<table>.parquet`` in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(data_dir: str, query: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(query).to_arrow_table()


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual = _strip_timezones(
        actual.toArrow() if isinstance(actual, DataFrame) else actual
    )
    expected = _strip_timezones(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    diffs = [
        (left, right)
        for left, right in zip(actual_rows, expected_rows)
        if not all(map(_values_equal, left, right))
    ]
    assert diffs[:3] == []
    assert len(actual_rows) == len(expected_rows)


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_columns = [field.name for field in table.schema if field.type != pa.float64()]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_columns])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-14)
    return left == right
