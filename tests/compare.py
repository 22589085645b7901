"""Helpers for comparing results as multisets of rows, ignoring order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from chalkbook import crosscheck

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def open_duckdb(data_dir: str):
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def query_reference_rows(
    name: str, data_dir: str, query: str = "FROM result"
) -> list[tuple]:
    """Run ``query`` with the reference SQL for ``name`` available as the CTE ``result``, and return its rows."""
    return (
        open_duckdb(data_dir)
        .sql(f"WITH result AS ({crosscheck.statement(name)}) {query}")
        .fetchall()
    )


def assert_matches_reference(actual_df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the reference SQL for ``name``."""
    expected = open_duckdb(data_dir).sql(crosscheck.statement(name))
    expected_types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(actual_df, expected.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order. Floats are compared with a tolerance."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), (got, wanted)
    assert len(actual) == len(expected)


def sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted with nulls first. Floats come last in the sort key because they are inexact."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0,) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
