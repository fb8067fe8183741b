from __future__ import annotations

import random
from itertools import count

import pytest
from pyspark.sql.types import StructType

from marketgauge.catalog import JOBS
from marketgauge.schemas import (
    CLEANING_LOG_SCHEMA,
    ITEMS,
    MARKET_LOCATIONS_SCHEMA,
    ROUND_SCORES_SCHEMA,
)
from tests.builders import START, make_interview, write_rows
from tests.event_log import EventLogMetrics, recorded


@pytest.fixture(scope="session")
def survey_dir(spark, tmp_path_factory) -> str:
    """Write 600 synthetic interviews across 20 markets and 3 rounds, including one revision and one near-duplicate."""
    rng = random.Random(5)
    data_dir = tmp_path_factory.mktemp("survey")

    def make_random_interview(interview_id: int) -> dict:
        prices = {f"{item}_price_unit_ssp": rng.uniform(1, 900) for item in ITEMS}
        availability = {
            f"{item}_available": rng.choice(["available", "limited", "unavailable"])
            for item in ITEMS
        }
        return make_interview(
            interview_id,
            survey_round=1 + interview_id % 3,
            location=f"M{interview_id % 20}",
            **prices,
            **availability,
        )

    interviews = [make_random_interview(i) for i in range(599)]
    interviews += [
        {**interviews[59], "interview_id": 599, "rice_price_unit_ssp": 7.0},
        {**interviews[1], "revision": 2},
    ]
    base_edit = {
        "logged_at": START,
        "edit_kind": "change",
        "question": "rice_price_unit_ssp",
        "new_value": "5",
    }
    cleaning_log = [
        {**base_edit, "log_id": i, "interview_id": 599 - i} for i in range(9)
    ]
    locations = [
        {"state": "S", "county": "C", "location": f"M{i}", "x": i, "y": 1}
        for i in range(20)
    ]
    verdicts = [{"interview_id": i, "is_fake": i % 5 == 0} for i in range(40)]
    write_rows(data_dir / "interviews.parquet", interviews)
    write_rows(data_dir / "cleaning_log.parquet", cleaning_log, CLEANING_LOG_SCHEMA)
    write_rows(
        data_dir / "market_locations.parquet", locations, MARKET_LOCATIONS_SCHEMA
    )
    write_rows(
        data_dir / "interview_verdicts.parquet",
        verdicts,
        StructType.fromDDL("interview_id long, is_fake boolean"),
    )
    write_rows(data_dir / "published_scores.parquet", [], ROUND_SCORES_SCHEMA)
    return str(data_dir)


@pytest.fixture
def record(spark, tmp_path):
    """Provide a function that builds and collects a DataFrame, returning its rows and Spark event log metrics."""
    log_counter = count()

    def collect_with_metrics(build_df) -> tuple[list, EventLogMetrics]:
        with recorded(spark, tmp_path / f"log-{next(log_counter)}") as metrics:
            rows = build_df().collect()
        return rows, metrics

    return collect_with_metrics


@pytest.fixture
def run_job(spark, survey_dir, record):
    return lambda job_name: record(lambda: JOBS[job_name](spark, survey_dir))
