"""Helpers for comparing results within a floating-point tolerance, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC regardless of the local time zone."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(record.values()) for record in collect_records(df)]


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(df, expected)


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    actual, expected = (
        sorted(
            map(
                _normalize_value,
                collect_tuples(rows) if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value):
    """Return a sort key that compares non-float columns first, so floating-point noise cannot reorder rows."""
    if isinstance(value, tuple):
        exact_values = [0.0 if isinstance(item, float) else item for item in value]
        return 1, [_sort_key(item) for item in (*exact_values, *value)]
    if value is None:
        return 0, ""
    if isinstance(value, float):
        return (3, "") if math.isnan(value) else (2, value)
    return 4, str(value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
