from __future__ import annotations

from marketgauge.runtime.limits import MAX_TASK_ROWS
from tests.conftest import session_settings


def test_aggregation_and_round_pairing_partitions_scale_with_row_count(spark, run_job):
    with session_settings(spark, {MAX_TASK_ROWS.setting: 12}):
        rows, run = run_job("score_change_drivers")
    assert len(rows) == 20 * 2 * 14 and all(
        row.previous_round == row.survey_round - 1 for row in rows
    )
    assert run.partitions_by("location") == {100, 5}
