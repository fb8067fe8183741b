from __future__ import annotations

import re

from marketgauge.operators.revisions import latest_revisions
from marketgauge.runtime.limits import MAX_TASK_ROWS
from marketgauge.sources.tables import read_interviews
from tests.conftest import session_settings


def test_interviews_without_duplicates_are_not_shuffled(spark, survey_dir, record):
    raw_interviews = read_interviews(spark, survey_dir)
    rows, run = record(lambda: latest_revisions(raw_interviews))
    _, full_shuffle_run = record(lambda: raw_interviews.repartition(4, "interview_id"))
    assert sorted(row[:2] for row in rows) == [
        (interview_id, 2 if interview_id == 1 else 1) for interview_id in range(600)
    ]
    assert run.shuffled("Bytes") < full_shuffle_run.shuffled("Bytes") / 5


def test_moving_window_partitions_scale_with_exploded_row_count(spark, run_job):
    with session_settings(spark, {MAX_TASK_ROWS.setting: 200}):
        rows, run = run_job("rolling_quarter_scores")
    assert sorted(row.n_interviews for row in rows) == [10] * 20 + [20] * 20 + [30] * 20
    assert re.search(r"location#\d+, 9\), REPARTITION", "".join(run.plans))
