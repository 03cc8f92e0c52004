"""Helpers for comparing Spark results with DuckDB queries over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "transactions",
    "raw_messages",
    "order_lines",
    "agg_messages",
    "stored_minutes",
    "past_transactions",
    "past_minutes",
)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, loading the tables it references from ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(data_dir, f"{table_name}.parquet")
            if table_name in sql:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {table_name} AS SELECT * FROM '{file_pattern}'"
                )
        return pa.table(connection.sql(sql))


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dicts with naive UTC timestamps, regardless of the system time zone."""
    return _with_naive_times(result).to_pylist()


def to_sorted_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as sorted tuples, nulls first."""
    return sorted((tuple(row.values()) for row in to_records(result)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = _with_naive_times(actual), _with_naive_times(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert all(map(_values_match, found, wanted)), f"{found} != {wanted}"


def _with_naive_times(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that rounding errors in sums cannot reorder rows."""
    exact_keys, float_keys = [], []
    for value in row:
        if isinstance(value, float):
            exact_keys.append((True, 0))
            float_keys.append((math.isnan(value), 0.0 if math.isnan(value) else value))
        else:
            exact_keys.append((value is not None, 0 if value is None else value))
    return exact_keys, float_keys


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
