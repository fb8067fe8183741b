from __future__ import annotations

from marketgauge.functions.aggregates import group_median
from marketgauge.operators.leave_one_out import leave_one_out_measures
from marketgauge.operators.summaries import Measure
from marketgauge.runtime.workspace import create_small_dataframe


def test_leave_one_out_avoids_join_for_small_groups(spark, record):
    data = [(1, None, 1.0), (2, None, 3.0), (3, None, 9.0), (4, "alone", 5.0)]
    df = create_small_dataframe(spark, data, "id long, k string, v double")
    rows, run = record(
        lambda: leave_one_out_measures(
            df, ["k"], "id", {"median": Measure(group_median, "v")}
        )
    )
    assert sorted(rows) == [
        (1, None, 2, 6.0),
        (2, None, 2, 5.0),
        (3, None, 2, 2.0),
        (4, "alone", 0, None),
    ]
    assert "Join" not in "".join(run.plans)
