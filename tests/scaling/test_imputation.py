from __future__ import annotations

import re

from marketgauge.runtime.limits import MAX_TASK_ROWS
from tests.conftest import session_settings


def test_price_imputation_partitions_scale_with_row_count(spark, run_job):
    with session_settings(spark, {MAX_TASK_ROWS.setting: 102}):
        rows, run = run_job("price_imputation")
    assert len(rows) == 20 * 3 * 34
    assert re.search(r"location#\d+, 10\), REPARTITION", "".join(run.plans))
