"""Micro-batch tests for streaming jobs: late data, duplicates, retractions and crash recovery."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from marketgauge.catalog import STREAMS
from marketgauge.runtime.workspace import resolve_output_folder
from marketgauge.schemas import CLEANING_LOG_SCHEMA
from marketgauge.streaming import sql
from marketgauge.streaming.intake import CorrectionMatches, LatestInterviews
from marketgauge.streaming.job import StreamJob
from marketgauge.streaming.monitoring import (
    DailyIntake,
    FieldworkSessions,
    ShortageAlerts,
)
from tests.builders import START, at, make_interview, survey, write_rows
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    run_checks_concurrently,
)
from tests.event_log import recorded

MINUTES_PER_DAY = 24 * 60
FILE_COUNTER = count()


def run_micro_batch(job: StreamJob, interviews=(), log=()):
    """Write one batch to the input directory, process all available data and return the job's result."""
    input_dir = job.folder / "inbox"
    file_name = f"{next(FILE_COUNTER)}.parquet"
    write_rows(Path(f"{input_dir}/interviews/{file_name}"), interviews)
    write_rows(Path(f"{input_dir}/cleaning_log/{file_name}"), log, CLEANING_LOG_SCHEMA)
    job.catch_up(input_dir)
    return job.result()


def test_keeps_highest_revision_regardless_of_arrival_order(folder):
    job = LatestInterviews(folder)
    second_revision = make_interview(1, revision=2, received_at=at(9), remarks="edited")
    run_micro_batch(job, [second_revision, second_revision])
    result_df = run_micro_batch(
        job, [make_interview(1, received_at=at(5)), second_revision]
    )
    assert_same_rows(
        result_df.select("revision", "n_revisions", "first_received_at"),
        [(2, 2, at(5))],
    )
    assert_same_rows(job.current.read().select("remarks"), [("edited",)])


def test_late_rows_update_past_days_and_duplicates_count_once(folder):
    job = DailyIntake(folder)
    on_time = make_interview(
        1, ended_at=at(MINUTES_PER_DAY - 1), received_at=at(4 * MINUTES_PER_DAY - 1)
    )
    run_micro_batch(job, [on_time, on_time, make_interview(2, state=None)])
    late = make_interview(3, ended_at=at(0), received_at=at(60 * MINUTES_PER_DAY))
    result_df = run_micro_batch(job, [on_time, late, {**late, "revision": 2}])
    assert_same_rows(
        result_df,
        [
            (START.date(), "S", 2, 1, 1, at(60 * MINUTES_PER_DAY)),
            (None, None, 1, 0, 0, START),
        ],
    )


def test_shortage_alert_is_retracted_when_later_reports_contradict_it(folder):
    def make_reports(interview_ids, availability):
        return [
            make_interview(interview_id, ended_at=START, rice_available=availability)
            for interview_id in interview_ids
        ]

    job = ShortageAlerts(folder)
    alerts_df = run_micro_batch(
        job, make_reports([1, 2, 3], "unavailable") + make_reports([4, 5], "limited")
    )
    assert_same_rows(
        alerts_df,
        [
            (window_start, "S", "C", "rice", 5, 3)
            for window_start in (START, at(-7 * MINUTES_PER_DAY))
        ],
    )
    assert_same_rows(
        run_micro_batch(
            job, make_reports([6], "available") + make_reports([1], "unavailable")
        ),
        [],
    )


def test_late_interview_merges_two_sessions(folder):
    def make_interview_at(minute, duration=30):
        return make_interview(
            minute,
            enumerator_id=7,
            started_at=at(minute),
            ended_at=at(minute + duration),
        )

    job = FieldworkSessions(folder)
    assert (
        run_micro_batch(
            job,
            [
                make_interview_at(0),
                make_interview_at(180, duration=5),
                make_interview_at(271),
            ],
        ).count()
        == 3
    )
    sessions_df = run_micro_batch(
        job,
        [
            make_interview_at(90),
            make_interview_at(0),
            {**make_interview_at(200), "revision": 2},
        ],
    )
    assert_same_rows(
        sessions_df, [(7, at(0), at(180), 3, 1), (7, at(271), at(271), 1, 0)]
    )


def test_correction_matches_late_interview_and_can_be_superseded(folder):
    job = CorrectionMatches(folder)
    log = [
        {"log_id": 1, "interview_id": 5, "logged_at": at(200)},
        {"log_id": 2, "logged_at": at(0)},
    ]
    unmatched = (2, None, None, None, False)
    assert_same_rows(
        run_micro_batch(job, log=log), [(1, 5, None, None, False), unmatched]
    )
    assert_same_rows(
        run_micro_batch(job, [make_interview(5, received_at=at(0.01))]),
        [(1, 5, 1, 11_999, False), unmatched],
    )
    revisions = [
        make_interview(5, revision=2, received_at=at(200)),
        make_interview(5, revision=3, received_at=at(201)),
    ]
    assert_same_rows(run_micro_batch(job, revisions), [(1, 5, 2, 0, True), unmatched])


def test_folder_count_and_rows_read_stay_bounded_as_history_grows(
    spark, folder, tmp_path
):
    job, rows_read = CorrectionMatches(folder), []
    for batch_id in range(30):
        ids_df = spark.range(1_000 * batch_id, 1_000 * (batch_id + 1), numPartitions=1)
        revisions_df = ids_df.selectExpr(
            "id AS interview_id",
            "timestamp(0) AS at",
            "1 AS revision",
            "bigint(NULL) AS log_id",
        )
        events_df = revisions_df.union(
            ids_df.filter("id % 50 = 0").selectExpr(
                "id - 500", "timestamp(9)", "NULL", "id"
            )
        )
        if batch_id not in (2, 29):
            job.events.append(events_df, batch_id)
            continue
        with recorded(spark, tmp_path / f"log-{batch_id}") as metrics:
            job.store(events_df, batch_id)
        rows_read.append(metrics.rows_read)
    assert_same_rows(
        job.result().select("seen_revision", "wait_seconds"), [(1, 9)] * 40
    )
    assert len(job.events.parts()) < 12 and job.events.read().count() == 30 * 1_020
    assert rows_read[1] < 1.5 * rows_read[0]


@pytest.fixture(scope="module")
def crashes(request, spark, sample_dir):
    def crash_and_resume(name: str) -> None:
        class CrashingJob(STREAMS[name]):
            def store(self, batch_df, batch_id):
                super().store(batch_df, batch_id)
                if batch_id == 1:
                    raise InterruptedError

        folder = resolve_output_folder(spark, None)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            CrashingJob(folder).replay(sample_dir)
        assert_matches_sql(
            STREAMS[name](folder).replay(sample_dir),
            getattr(sql, name.upper()),
            sample_dir,
        )

    return run_checks_concurrently(request, crash_and_resume)


@pytest.mark.parametrize("name", STREAMS)
def test_replaying_written_but_uncommitted_batch_is_idempotent(crashes, name):
    crashes[name].result()
