"""Helpers for comparing a Spark result with its reference SQL query."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

SQL_INPUTS = (
    "raw_statistics",
    "raw_reference_data",
    "trending_pulls",
    "category_pulls",
    "quality_rules",
)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SQL_INPUTS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return pa.table(connection.sql(statement))


def records(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples in a deterministic order, with timestamps normalized to naive UTC."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = [
        tuple(map(_normalize_value, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, base types and rows match, ignoring row order and floating-point rounding."""
    actual_table, expected_table = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_types(actual_table) == _column_types(expected_table)
    assert actual_table.num_rows == expected_table.num_rows
    for actual_row, expected_row in zip(records(actual_table), records(expected_table)):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").partition("[")[0])
        for field in table.schema
    ]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return [
        (is_not_null, type(value).__name__, value)
        for is_not_null, value in non_float_values
    ], str(row)


def _is_close(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return value == wanted
