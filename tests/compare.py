"""Helpers for comparing a job's result with its reference SQL or with expected rows."""

import math
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from milepost import sql_forms


def run_sql(data_dir: str | Path, statement: str) -> list[dict]:
    """Run a DuckDB statement on a lake and return its rows. It may use the shared definitions."""
    return _execute_sql(data_dir, sql_forms.prepend_shared_terms(statement)).to_pylist()


def assert_matches_sql(result: DataFrame, data_dir: str | Path, statement: str):
    """Assert that the result has the statement's columns and rows, ignoring omitted columns."""
    expected = _execute_sql(data_dir, statement)
    actual = result.drop(*sql_forms.get_omitted_columns(statement)).toArrow()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]):
    """Assert that the rows are equal in any order, with a tolerance for floating-point sums."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == {
                name: _with_tolerance(value) for name, value in expected_row.items()
            }
    assert len(actual) == len(expected)


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected = result.select(*columns) if columns else result
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def by_key(result: DataFrame, key: str, *columns: str) -> dict:
    """Collect one column, or tuples of several, into a dict by ``key``, which must be unique."""
    collected = result.select(key, *columns).collect()
    mapping = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in collected}
    assert len(mapping) == len(collected)
    return mapping


def _execute_sql(data_dir: str | Path, statement: str):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def _sort_key(row: dict) -> str:
    return repr([_format_for_sorting(value) for value in row.values()])


def _format_for_sorting(value):
    if isinstance(value, list):
        return [_format_for_sorting(element) for element in value]
    return f"{value + 0.0:.9g}" if isinstance(value, float) else value


def _with_tolerance(value):
    if isinstance(value, list):
        return [_with_tolerance(element) for element in value]
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-11, nan_ok=math.isnan(value))
    return value
