"""Helpers for comparing Spark results with reference results."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts, converting timezone-aware timestamps to naive UTC."""
    return _normalize_rows(df.toArrow().to_pylist())


def sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted((tuple(row.values()) for row in records(df)), key=_sort_key)


def query_duckdb(snapshot: str, sql: str) -> list[dict]:
    """Run SQL in DuckDB on a snapshot's tables."""
    with duckdb.connect() as connection:
        for file in Path(snapshot).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return _normalize_rows(connection.sql(sql).to_arrow_table().to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and small floating-point errors."""
    assert len(actual) == len(expected)
    ordered = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for got, wanted in zip(*ordered):
        assert list(got) == list(wanted)
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"{got} != {wanted}"


def _normalize_rows(rows: list[dict]) -> list[dict]:
    def to_naive_utc(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    return [{name: to_naive_utc(value) for name, value in row.items()} for row in rows]


def _sort_key(values) -> list:
    return [(value is not None, value) for value in values]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
