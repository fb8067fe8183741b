"""Compare jobs with their reference SQL, where available, run by DuckDB on the same dirty input tables."""

from __future__ import annotations

from concurrent.futures import Future
from importlib import import_module
from importlib.util import find_spec

import pytest

from marketgauge.catalog import JOBS
from tests.comparing import assert_matches_sql, run_checks_concurrently


def get_reference_sql(name: str) -> str | None:
    """Return the query named after the job from its sibling ``sql`` module, or None if there is none."""
    module_name = JOBS[name].__module__.rpartition(".")[0] + ".sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, rough_dir) -> dict[str, Future]:
    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, rough_dir), get_reference_sql(name), rough_dir
        )

    return run_checks_concurrently(request, compare_with_sql)


@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "indicator_table",
        "market_item_availability",
        "rolling_quarter_scores",
        "survey_csv_load",
        "price_outliers",
        "interview_gps_check",
    ],
)
def test_job_matches_reference_sql_with_low_group_size_limits(
    spark, rough_dir, tight_limits, name
):
    assert_matches_sql(JOBS[name](spark, rough_dir), get_reference_sql(name), rough_dir)
