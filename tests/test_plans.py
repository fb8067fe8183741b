"""Tests for the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from marketgauge.catalog import JOBS
from marketgauge.functions.aggregates import group_median
from marketgauge.operators.joins import salted_join
from marketgauge.operators.summaries import Measure, summarise
from marketgauge.plans.panel import read_latest_interviews
from marketgauge.plans.scoring.scorecard import score_markets
from marketgauge.sources.tables import read_boundaries_by_layer, read_interviews
from tests.conftest import session_settings
from tests.event_log import recorded


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


def test_scoring_has_two_scans_no_python_udfs_and_constant_shuffle_count(
    spark, sample_dir, plan_of
):
    survey = read_interviews(spark, sample_dir)
    scores = score_markets(survey)
    plan = plan_of(scores)
    fewer_items_plan = plan_of(
        score_markets(
            survey.drop(*[name for name in survey.columns if re.match("[bt]", name)])
        )
    )
    assert count_nodes(plan, "Exchange") == count_nodes(fewer_items_plan, "Exchange")
    assert not re.search("Python|Pandas|Arrow", plan)
    scores.collect()
    executed_plan = "".join(
        re.findall(
            "== Final Plan ==(.*?)== Initial Plan ==", plan_of(scores), re.DOTALL
        )
    )
    assert executed_plan.count("Scan parquet") == 2


def test_indicator_prunes_columns_and_shuffles_once(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["access_roads"](spark, sample_dir))
    assert (
        "struct<state:string,county:string,location:string,accessibility_physical__hazardous_roads:int>"
        in plan
    )
    assert count_nodes(plan, "Exchange") == 1


def test_layer_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    assert "EqualTo(layer,states)" in plan_of(
        read_boundaries_by_layer(spark, sample_dir, "states")
    )


def test_interviews_are_partially_deduplicated_before_shuffle(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 1, Partial",
        plan_of(read_latest_interviews(spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "survey_coverage",
        "market_ranking",
        "county_score_map",
        "nearest_functional_market",
    ],
)
def test_jobs_avoid_cross_joins_and_single_partition_shuffles(
    spark, sample_dir, plan_of, tmp_path, name
):
    with recorded(spark, tmp_path / "log") as event_log:
        result = JOBS[name](spark, sample_dir)
    assert not re.search("CartesianProduct|NestedLoopJoin", "".join(event_log.plans))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|SinglePartition", plan_of(result)
    )


def test_large_markets_do_not_rescan_survey(spark, sample_dir, tight_limits, plan_of):
    scores = score_markets(read_interviews(spark, sample_dir))
    main_plan = plan_of(scores).split("===== Subqueries =====")[0]
    # Excluding the national price subquery: one survey scan for small markets, four scans of materialized large ones.
    assert (
        main_plan.count("interviews.parquet"),
        count_nodes(main_plan, "Scan parquet"),
    ) == (1, 5)


def test_hot_key_median_uses_counts_instead_of_collecting_values(spark, plan_of):
    df = spark.range(30_000).selectExpr("IF(id < 25000, 0, id) AS k", "double(id) AS v")
    medians = summarise(df, ["k"], {"median": Measure(group_median, "v")})
    assert count_nodes(plan_of(medians), "Union") == 1
    assert medians.where("k = 0").first()["median"] == 12_499.5


@pytest.fixture
def plain_shuffles(spark, tight_limits):
    """Disable auto-broadcast and AQE so that broadcasts and partition coalescing or splitting cannot mask skew."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(spark, settings):
        yield


def count_rows_per_partition(df) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize(
    "spread_by, fullest",
    [("id", range(800)), ("k", [2000])],
    ids=["salted", "constant salt"],
)
def test_salted_join_distributes_hot_key_across_partitions(
    spark, plain_shuffles, plan_of, spread_by, fullest
):
    facts = spark.range(2000).selectExpr("id", "int(id < 0) AS k")
    lookup = spark.range(3).selectExpr("int(id) AS k")
    joined = salted_join(facts, lookup, ["k"], [spread_by])
    assert count_nodes(plan_of(joined), "SortMergeJoin") == 1
    assert (
        sum(partition_sizes := count_rows_per_partition(joined)) == 2000
        and max(partition_sizes) in fullest
    )
