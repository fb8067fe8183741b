"""Helpers for order-independent row comparison with a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            # Parquet statistics omit NaN. Without can_have_nan, DuckDB skips range filters that the statistics satisfy.
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}', can_have_nan = true)"
            )
        return connection.sql(sql).to_arrow_table()


def to_row_tuples(table: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected, tolerance: float = TOLERANCE) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(to_row_tuples(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, tolerance: float = TOLERANCE
) -> None:
    """Assert that the DataFrame's column names, types and rows match the SQL query's result."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected, tolerance)


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> dict[str, Future]:
    """Run ``check`` on the ``name`` parameter of each selected test using this fixture; return futures by name.

    Checks run concurrently because jobs on small tables are dominated by single-threaded query planning.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check, name)
            for name in [test.callspec.params["name"] for test in reversed(tests)]
        }


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6f}" for value in row if isinstance(value, float)
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float | int):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
