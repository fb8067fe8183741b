from __future__ import annotations

from marketgauge.runtime.limits import MAX_TASK_ROWS
from marketgauge.schemas import ITEMS
from tests.conftest import session_settings


def test_interview_and_item_history_partitions_scale_with_row_count(spark, run_job):
    with session_settings(spark, {MAX_TASK_ROWS.setting: 60}):
        rows, run = run_job("shortage_risk_model")
    assert len(rows) == 20 * len(ITEMS) and all(0 < row.risk < 1 for row in rows)
    assert run.partitions_by("location") == {20, 9}
