"""Helpers for comparing Spark results with DuckDB results or expected rows computed in a test."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from loglantern.queries.sql import prepend_ctes
from loglantern.sources.tables import SCHEMAS, table_path


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with naive UTC timestamps, regardless of session or system time zone."""
    records = df.toArrow().to_pylist()
    return [
        {key: _normalize_value(value) for key, value in row.items()} for row in records
    ]


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples."""
    return [tuple(row.values()) for row in collect_records(df)]


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if Path(table_path(data_dir, name)).exists():
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the shared CTEs."""
    with database(data_dir) as connection:
        return connection.sql(prepend_ctes(sql)).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing float rounding error."""
    actual_rows = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} is not {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match a self-contained query; return the row count."""
    spark_types = {"VARCHAR": "string", "INTEGER": "int"}
    with database(data_dir) as connection:
        result = connection.sql(sql)
        expected_types = [
            spark_types.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(
            zip(result.columns, expected_types, strict=True)
        ), df.dtypes
        expected = result.fetchall()
    assert_same_rows(df, expected)
    return len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain`` in formatted mode."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float columns first so that rounding error cannot change the order."""
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return exact_values, [value for value in row if isinstance(value, float)]
