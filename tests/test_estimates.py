"""Tests comparing samples, sketches and model fits with exact numpy and pandas results on the same data."""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pandas as pd
import pytest

from marketgauge.functions.aggregates import group_median, group_mode
from marketgauge.method.standard import STANDARD
from marketgauge.operators.joins import null_safe_join
from marketgauge.plans.geography import sql as geography_sql
from marketgauge.plans.geography.areas import county_score_fill
from marketgauge.plans.prices.levels import market_price_levels
from marketgauge.plans.prices.sql import MARKET_PRICES
from marketgauge.plans.quality.fieldwork import sample_callbacks
from marketgauge.plans.reports.sketches import (
    QUANTILES,
    approx_price_quantiles,
    estimate_distinct_vendors,
)
from marketgauge.plans.scoring.explanations import compute_interview_influence
from marketgauge.plans.scoring.scorecard import Scorecard
from marketgauge.runtime.workspace import create_small_dataframe
from marketgauge.schemas import MARKET_KEYS
from tests.builders import make_interview, survey, write_rows
from tests.comparing import assert_same_rows, run_sql
from tests.conftest import TIGHT_LIMITS, session_settings


def test_callbacks_are_deterministic_unbiased_ten_percent_stratified_sample(spark):
    group_sizes = {"one": 1, "ten": 10, "eleven": 11, None: 5000}
    locations = [
        location for location, size in group_sizes.items() for _ in range(size)
    ]
    schema = "survey_round int, state string, county string, location string, interview_id bigint"
    interviews = create_small_dataframe(
        spark,
        [(1, "S", None, location, i) for i, location in enumerate(locations)],
        schema,
    )

    sample = sample_callbacks(interviews).collect()
    expected = [
        (location, i + 1, size)
        for location, size in group_sizes.items()
        for i in range(math.ceil(size / 10))
    ]
    assert_same_rows(
        [(row.location, row.draw_no, row.n_interviews) for row in sample], expected
    )
    assert all(locations[row.interview_id] == row.location for row in sample)
    assert len({row.interview_id for row in sample}) == len(sample)
    ranks = [
        (row.interview_id - locations.index(None) + 0.5) / group_sizes[None]
        for row in sample
        if row.location is None
    ]
    assert abs(np.mean(ranks) - 0.5) < 1.2 / math.sqrt(len(ranks))
    with session_settings(spark, TIGHT_LIMITS):
        assert_same_rows(sample_callbacks(interviews.repartition(7)), sample)


def test_approx_price_quantiles_are_within_tolerance_after_incremental_load(
    spark, folder, tmp_path
):
    rng = random.Random(4)
    prices_by_round = {
        1: [rng.lognormvariate(5, 1) for _ in range(4000)],
        2: [rng.gauss(0, 99) for _ in range(3000)],
    }
    for survey_round, prices in prices_by_round.items():
        rows = [
            make_interview(
                0, survey_round=survey_round, state=None, tea_price_unit_ssp=p
            )
            for p in [*prices, math.nan, None]
        ]
        write_rows(tmp_path / str(survey_round) / "interviews.parquet", rows)
        quantile_rows = approx_price_quantiles(
            spark, str(tmp_path / str(survey_round)), str(folder), rounds=[survey_round]
        ).collect()

    prices = np.array([*prices_by_round[1], *prices_by_round[2]])
    assert sorted(row[:4] for row in quantile_rows) == [
        ("tea", level, None, len(prices)) for level in ("country", "state")
    ]
    for row, (name, rank) in product(quantile_rows, QUANTILES.items()):
        assert (prices <= row[name]).mean() == pytest.approx(rank, abs=0.01)


def test_distinct_vendor_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(120_000).selectExpr(
        "'S' AS state", "int(id % 2) AS survey_round", "id % 50001 AS vendor_id"
    )
    df = df.union(
        create_small_dataframe(
            spark, [(None, 0, None)], "state string, survey_round int, vendor_id bigint"
        )
    )
    counts = {row[:3]: row[3:] for row in estimate_distinct_vendors(df).collect()}
    assert len(counts) == 8
    assert counts["state", None, None] == (1, 0)
    assert counts["all", None, None] == (120_001, pytest.approx(50_001, rel=0.03))
    assert counts["state_round", "S", 1] == (60_000, pytest.approx(50_001, rel=0.03))
    counts_with_duplicates = estimate_distinct_vendors(
        df.union(df).repartition(5)
    ).drop("n_rows")
    assert_same_rows(
        counts_with_duplicates,
        [(*key, n_vendors) for key, (_, n_vendors) in counts.items()],
    )


def test_price_levels_match_direct_least_squares_fit(spark, rough_dir):
    prices = run_sql(f"FROM {MARKET_PRICES}", rough_dir).to_pandas()
    market_codes, markets = pd.factorize(
        pd.Series(list(zip(*(prices[key] for key in MARKET_KEYS))))
    )
    design_matrix = np.hstack(
        [
            np.eye(len(markets))[market_codes],
            pd.get_dummies(prices["item"] + prices.survey_round.astype(str)),
        ]
    )
    effects = np.linalg.lstsq(design_matrix, np.log(prices.price))[0][: len(markets)]
    levels = np.exp(effects - effects.mean())
    expected = [
        (*market, n, level)
        for market, n, level in zip(markets, np.bincount(market_codes).tolist(), levels)
    ]
    assert_same_rows(market_price_levels(spark, rough_dir), expected)


def test_imputed_county_scores_equal_mean_of_neighbours(spark, larger_dir):
    counties = (
        county_score_fill(spark, larger_dir)
        .toArrow()
        .to_pandas()
        .set_index("feature_id")
    )
    observed_scores = (
        run_sql(geography_sql.OWN_SCORES, larger_dir)
        .to_pandas()
        .set_index("feature_id")
        .own_score
    )
    edges = run_sql(geography_sql.COUNTY_NEIGHBOURS, larger_dir).to_pandas()
    endpoint_ids = np.concatenate([edges.feature_a, edges.feature_b])
    neighbours = counties.loc[np.roll(endpoint_ids, len(edges))].groupby(endpoint_ids)

    assert sorted(counties.index) == sorted(observed_scores.index)
    assert counties.score[counties.hops == 0].to_dict() == pytest.approx(
        observed_scores.dropna().to_dict()
    )
    imputed_ids = counties.index[counties.hops > 0]
    assert len(imputed_ids) > 10
    assert np.allclose(
        counties.score[imputed_ids], neighbours.score.mean()[imputed_ids], rtol=1e-10
    )
    assert (counties.hops[imputed_ids] == neighbours.hops.min()[imputed_ids] + 1).all()


def make_random_interview(interview_id: int, rng: random.Random) -> dict:
    return make_interview(
        interview_id,
        accessibility_physical__hazardous_roads=int(rng.random() < 0.25),
        affordability_financial__cannot_pay=int(rng.random() < 0.5),
        resilience_supply_chain__roads=int(rng.random() < 0.25),
        modalities_which__barter=rng.choice([0, 1, 1, None]),
        nfi_supplier_single=rng.choice(["yes", "no", None]),
        rice_available=rng.choice(["available", "limited", "unavailable", "NA", None]),
        rice_price_unit_ssp=rng.choice([None, rng.uniform(20, 200)]),
        rice_stock_current=float(rng.randint(0, 8)),
        rice_restock_duration=3.0,
    )


def test_interview_influence_matches_leave_one_out_rescoring(spark, either_limits):
    rng = random.Random(11)
    group_sizes = {"one": 1, "two": 2, "five": 5, None: 14}
    locations = [
        location for location, size in group_sizes.items() for _ in range(size)
    ]
    interviews = survey(
        spark,
        [
            make_random_interview(i, rng) | {"location": location}
            for i, location in enumerate(locations)
        ],
    )
    pairs_df = null_safe_join(
        interviews,
        interviews.selectExpr("location", "interview_id AS left_out"),
        ["location"],
    )
    scorecard = Scorecard(interviews.schema, STANDARD.indicators)
    measures_df = scorecard.measure(
        pairs_df.where("interview_id <> left_out"), ["left_out"], benchmark=interviews
    )
    expected = [
        (0, None),
        *scorecard.scores(measures_df, STANDARD, ["left_out"])
        .select("left_out", "total_score")
        .collect(),
    ]
    assert_same_rows(
        compute_interview_influence(interviews).select("interview_id", "total_without"),
        expected,
    )
