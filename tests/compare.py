"""Helpers for comparing query results regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

# Half a unit in the ninth decimal place, so scores that were rounded differently do not compare equal.
TOLERANCE = 5e-10

_SPARK_TYPES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
    "double[]": "array<double>",
    "bigint[]": "array<bigint>",
    'struct("name" varchar, "value" varchar)[]': "array<struct<name:string,value:string>>",
}


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows, including duplicates. Floats must match to nine decimal places."""
    actual_rows, expected_rows = (
        sorted(rows_of(rows), key=_order) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _same(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_equals_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of running `sql` in DuckDB on `data_dir`."""
    expected = connect_duckdb(data_dir).execute(sql)
    columns = [(name, str(dtype).lower()) for name, dtype, *_ in expected.description]
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in columns
    ]
    assert_same_rows(actual_df, expected.fetchall())


def rows_of(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet file or directory in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def sql_of(query) -> str | None:
    """Return the query's reference SQL from its companion `_sql` module, or None if it has none."""
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _order(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _same(one, other) -> bool:
    if isinstance(other, dict):
        return _same(one, tuple(other.values()))
    if isinstance(one, tuple | list) and isinstance(other, tuple | list):
        return len(one) == len(other) and all(map(_same, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=TOLERANCE)
    return one == other
