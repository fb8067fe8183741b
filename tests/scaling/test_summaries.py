from __future__ import annotations

import math
import random

import pytest

from marketgauge.functions.aggregates import group_median, group_mode, row_count
from marketgauge.operators.summaries import Measure, summarise
from marketgauge.runtime.limits import MAX_TASK_ROWS
from marketgauge.runtime.workspace import create_small_dataframe
from tests.conftest import session_settings


@pytest.mark.parametrize("n_groups", [100, 800])
def test_rows_per_task_stay_bounded_as_survey_grows(spark, record, n_groups):
    survey = spark.range(n_groups * 20).selectExpr(
        "id DIV 20 AS k", "double(id % 20) AS v"
    )
    with session_settings(spark, {MAX_TASK_ROWS.setting: 500}):
        rows, run = record(
            lambda: summarise(survey, ["k"], {"median": Measure(group_median, "v")})
        )
    assert sorted(rows) == [(key, 20, 9.5) for key in range(n_groups)]
    assert run.most_rows_shuffled_to_a_task < 1_000


def test_list_based_median_and_mode_match_spark_builtins_without_window(spark, record):
    rng = random.Random(3)
    strings = [None, "", "a", "a ", "B", "é", '"']
    doubles = [None, -2.5, 0.1, 7.0, 1.7e308, math.inf, math.nan]
    column_choices = strings, strings, doubles, [None, 1, 2, 5]
    data = [
        (rng.randrange(400), *map(rng.choice, column_choices)) for _ in range(1_500)
    ]
    df = create_small_dataframe(
        spark, data, "k int, a string, b string, x double, n int"
    )
    measures = {
        "texts": Measure(group_mode, ["b", "a"]),
        "number": Measure(group_mode, "n"),
        "medians": Measure(group_median, ["x", "n"]),
    }
    rows, run = record(lambda: summarise(df, ["k"], measures))
    expected = (
        df.groupBy("k")
        .agg(row_count(), *[measure.expression() for measure in measures.values()])
        .collect()
    )
    assert sorted(repr(tuple(row)) for row in rows) == sorted(
        repr(tuple(row)) for row in expected
    )
    assert "Window" not in "".join(run.plans)
