"""Compare a query's result with its SQL statement."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from vehiclepaths.schemas import INPUT_SCHEMAS


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as database:
        database.execute("SET TimeZone = 'UTC'")
        for table in INPUT_SCHEMAS:
            database.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(database.sql(statement))


def _sort_key(value, digits: int) -> str:
    """Text that orders rows alike on both sides although their floats differ in the last digits."""
    if isinstance(value, float):
        return f"{value + 0.0:.{digits}g}"
    if isinstance(value, dict):
        return _sort_key(
            sorted(value.values(), key=lambda field: isinstance(field, float)), digits
        )
    if isinstance(value, list):
        return f"[{','.join(_sort_key(each, digits) for each in value)}]"
    return repr(value) if isinstance(value, str) else str(value)


def _sorted_rows(table: pa.Table) -> list[dict]:
    return sorted(
        table.to_pylist(), key=lambda row: (_sort_key(row, 4), _sort_key(row, 9))
    )


def _values_match(actual, expected) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return all(_values_match(actual[name], expected[name]) for name in expected)
    return False


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Equal column names, types and rows, in any row order. Computed floats may differ in the last digits."""
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows = _sorted_rows(actual.toArrow())
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}\nexpected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"
