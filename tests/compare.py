"""Helpers for comparing a job's result with its reference SQL query."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from linewatch.plain_sql import plain_sql

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(source: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the source folder."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(source).glob("*.parquet"):
        files = path / "**" / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', hive_partitioning = false)"
        )
    return connection


def query_reference_rows(name: str, source: str) -> list[dict]:
    """Run the named reference SQL query and return its rows."""
    with connect(source) as connection:
        return connection.sql(plain_sql(name)).to_arrow_table().to_pylist()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, using float values only to break ties."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance of 1e-9."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    if len(actual) != len(expected) or not all(map(_is_same_row, actual, expected)):
        extra = sort_rows(set(actual) - set(expected))
        missing = sort_rows(set(expected) - set(actual))
        raise AssertionError(
            f"{len(actual)} rows, expected {len(expected)}; extra {extra[:3]}, missing {missing[:3]}"
        )


def assert_matches_sql(result: DataFrame, sql: str, source: str) -> int:
    """Assert that a result's column names, types and rows match a SQL query, and return the row count."""
    with connect(source) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        rows = result.collect()
        assert_same_rows(rows, expected.fetchall())
    return len(rows)


def _is_same_row(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
