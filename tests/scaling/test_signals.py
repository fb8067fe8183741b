from __future__ import annotations

from datetime import timedelta

import pytest

from marketgauge.plans.quality.fieldwork import find_overlapping_slots
from marketgauge.runtime.limits import MAX_GROUP_ROWS, MAX_TASK_ROWS
from marketgauge.runtime.workspace import create_small_dataframe
from tests.builders import START
from tests.conftest import session_settings


@pytest.mark.parametrize("name", ["suspect_interview_model", "fake_interview_risk"])
def test_peer_comparison_avoids_join(run_job, name):
    rows, run = run_job(name)
    assert sorted(row.interview_id for row in rows) == list(range(600))
    assert not any(
        "usual_prices" in columns for columns in run.inputs_of("(?:Broadcast)?Exchange")
    )


def test_signal_join_partitions_scale_with_interview_count(spark, run_job):
    with session_settings(spark, {MAX_TASK_ROWS.setting: 60}):
        rows, run = run_job("fake_interview_risk")
    assert len(rows) == 600 and run.partitions_by("interview_id") == run.partitions_by(
        "hand"
    ) == {12}


@pytest.mark.parametrize("max_rows, is_banded", [(5, False), (4, True)])
def test_overlap_check_uses_banded_join_only_above_group_row_limit(
    spark, record, max_rows, is_banded
):
    intervals = [
        (1, 0, 200),
        (1, 70, 80),
        (1, 200, 210),
        (1, 300, 310),
        (1, 300, 310),
        (2, 0, 9),
        (2, 5, 20),
        (3, 0, 9),
    ]
    data = [
        (enumerator_id, *[START + timedelta(minutes=offset) for offset in offsets])
        for enumerator_id, *offsets in intervals
    ]
    interviews = create_small_dataframe(
        spark, data, "enumerator_id long, started_at timestamp, ended_at timestamp"
    )
    with session_settings(spark, {MAX_GROUP_ROWS.setting: max_rows}):
        rows, run = record(lambda: find_overlapping_slots(interviews))
    assert [(row.enumerator_id, row.n) for row in sorted(rows)] == [
        (1, 1),
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 1),
    ]
    assert ("Join" in "".join(run.plans)) == is_banded
