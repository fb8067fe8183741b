"""Tests for the trained models: holdout accuracy, absence of target leakage, and reproducibility."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.method.questionnaire import Questionnaire
from marketgauge.plans.models.fake_risk import (
    get_majority_verdicts,
    fake_interview_risk,
)
from marketgauge.plans.models.forecast import score_forecast
from marketgauge.plans.models.imputation import (
    imputation_errors,
    impute_prices,
    price_imputation,
)
from marketgauge.plans.models.regression import LinearModel
from marketgauge.plans.models.shortage_risk import (
    build_risk_examples,
    shortage_risk_model,
    build_supply_panel,
)
from marketgauge.plans.models.suspects import (
    compute_interview_signals,
    rank_by_anomaly_score,
)
from marketgauge.plans.models.typology import (
    assign_market_types,
    market_typology,
    read_type_centroids,
)
from marketgauge.plans.panel import read_latest_interviews
from marketgauge.runtime.workspace import save_step, create_small_dataframe
from marketgauge.schemas import (
    INTERVIEWS_SCHEMA,
    ITEMS,
    MARKET_KEYS,
    MARKET_LOCATIONS_SCHEMA,
    PILLARS,
)
from marketgauge.sources.tables import read_interviews, read_table
from tests.builders import at, make_interview, survey
from tests.comparing import assert_same_rows

QUESTIONNAIRE = Questionnaire(INTERVIEWS_SCHEMA)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_report(folder, name):
    return folder.spark.read.parquet(str(folder / name)).first()


def override_last_round(df: DataFrame, overrides: dict) -> DataFrame:
    is_last_round = F.col("survey_round") == df.agg(F.max("survey_round")).first()[0]
    return df.withColumns(
        {
            name: F.when(is_last_round, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


def test_market_clusters_beat_quantile_baseline_and_centroids_are_reusable(
    spark, larger_dir, folder
):
    clustered = market_typology(spark, larger_dir, str(folder))
    markets = to_pandas(clustered)
    profiles = markets[list(PILLARS)]

    def compute_inertia(cluster_labels) -> float:
        return (
            ((profiles - profiles.groupby(cluster_labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert sorted(markets.market_type.unique()) == [0, 1, 2, 3, 4]
    assert compute_inertia(markets.market_type) < compute_inertia(
        pd.qcut(profiles.sum(axis=1), 5, labels=False)
    )
    reassigned = assign_market_types(
        clustered.withColumnRenamed("market_type", "fitted"),
        read_type_centroids(folder),
    )
    assert reassigned.where("market_type = fitted").count() >= 0.95 * len(markets)
    assert_same_rows(market_typology(spark, larger_dir), clustered)


def test_imputed_prices_beat_national_median_baseline(spark, sample_dir, folder):
    prices = to_pandas(price_imputation(spark, sample_dir, str(folder)))
    assert (np.isfinite(prices.estimate) & (prices.estimate > 0)).all()
    baseline = prices.groupby(["item", "survey_round"])["observed"].transform("median")
    error, baseline_error = (
        np.log(predictions / prices.observed).abs().mean()
        for predictions in (prices.estimate, baseline)
    )
    assert error < 0.6 * baseline_error
    assert tuple(read_report(folder, "imputation_errors")) == pytest.approx(
        (prices.observed.count(), error, baseline_error)
    )


def test_observed_price_does_not_leak_into_own_estimate(spark):
    def compute_estimates(price: float) -> dict:
        rows = [
            make_interview(0, rice_price_unit_ssp=price, tea_price_unit_ssp=5.0),
            make_interview(1, location=None),
        ]
        rows += [
            make_interview(
                2, survey_round=2, rice_price_unit_ssp=90.0, salt_price_unit_ssp=3.0
            )
        ]
        rows += [
            make_interview(
                2 + n, location="B", survey_round=n, rice_price_unit_ssp=70.0
            )
            for n in (1, 2)
        ]
        return {
            (r.survey_round, r.location, r.item): r.estimate
            for r in impute_prices(survey(spark, rows)).collect()
        }

    before = compute_estimates(100.0)
    after = compute_estimates(7777.0)
    assert before[1, "M", "rice"] == after[1, "M", "rice"]
    assert before[2, "M", "rice"] < after[2, "M", "rice"]
    assert len(before) == 5 * 3 and all(
        0 < estimate < np.inf for estimate in before.values()
    )


@pytest.mark.parametrize(
    "others, median",
    [((100, 200, 400), 200), ((100, 400), 200), ((100, 100, 100, 400), 100)],
)
def test_estimate_is_leave_one_out_median_with_or_without_observed_price(
    spark, others, median
):
    rows = []
    for survey_round, own_price in enumerate([None, 1.0, 100.0, 200.0, 999.0]):
        prices = {
            f"own {survey_round}": own_price,
            **{str(i): price for i, price in enumerate(others)},
        }
        for market, price in prices.items():
            rows.append(
                make_interview(
                    len(rows),
                    survey_round=survey_round,
                    location=market,
                    rice_price_unit_ssp=price,
                )
            )
    estimates = to_pandas(
        impute_prices(survey(spark, rows)).where("location LIKE 'own%'")
    ).estimate
    assert list(set(estimates)) == [pytest.approx(median, rel=1e-5)]


def test_imputation_beats_baseline_with_ten_percent_outliers(spark, larger_dir):
    def inject_outliers(name: str):
        bucket = F.pmod(F.xxhash64("interview_id", F.lit(name)), 20)
        return F.col(name) * F.when(bucket == 0, 10.0).when(bucket == 1, 0.1).otherwise(
            1.0
        )

    noisy_prices = {
        name: inject_outliers(name) for name in QUESTIONNAIRE.prices.values()
    }
    interviews = read_latest_interviews(spark, larger_dir).withColumns(noisy_prices)
    errors = imputation_errors(save_step(impute_prices(interviews))).first()
    assert errors.estimate_error <= 0.7 * errors.guess_error


def test_imputation_is_robust_to_extreme_outlier(spark):
    rows = [
        make_interview(
            10 * market + survey_round,
            location=str(market),
            survey_round=survey_round,
            rice_price_unit_ssp=100.0,
        )
        for market in range(5)
        for survey_round in range(10)
    ]
    rows[0]["rice_price_unit_ssp"] = 1e12
    assert to_pandas(impute_prices(survey(spark, rows))).estimate.between(99, 115).all()


def test_logistic_regression_converges_with_large_sample_weights(spark):
    probabilities = {x / 10: 1 / (1 + np.exp(4 - 0.6 * x)) for x in range(11)}
    rows = [
        (x, label, 1e7 * abs(1 - label - probability))
        for x, probability in probabilities.items()
        for label in (0, 1)
    ]
    model = LinearModel.fit(
        create_small_dataframe(spark, rows, "x double, label int, weight double"),
        ["x"],
        logistic=True,
    )
    assert list(model.coefficients.values()) == pytest.approx([-4, 6], rel=0.01)


def test_shortage_risk_beats_constant_baseline_without_last_round_leakage(
    spark, larger_dir, folder, tmp_path
):
    risks = shortage_risk_model(spark, larger_dir, str(folder))
    holdout = to_pandas(risks).dropna(subset="actual")
    brier_score = ((holdout.risk - holdout.actual) ** 2).mean()
    assert holdout.risk.between(0, 1).all() and brier_score < 0.75 * holdout.actual.var(
        ddof=0
    )
    assert read_report(folder, "shortage_risk_errors").model_error == pytest.approx(
        brier_score
    )

    examples = build_risk_examples(
        build_supply_panel(read_latest_interviews(spark, larger_dir), QUESTIONNAIRE),
        QUESTIONNAIRE,
    ).where("survey_round = 35")
    reloaded_risk = LinearModel.load(folder, "shortage_risk_model").probability()
    assert_same_rows(
        examples.select(*MARKET_KEYS, "item", "actual", reloaded_risk),
        risks,
        tolerance=0,
    )

    stockout_overrides = dict.fromkeys(
        QUESTIONNAIRE.availability.values(), "unavailable"
    ) | dict.fromkeys(QUESTIONNAIRE.prices.values(), 1.0)
    perturbed = override_last_round(
        read_interviews(spark, larger_dir), stockout_overrides
    )
    perturbed.write.parquet(f"{tmp_path}/interviews.parquet")
    assert_same_rows(
        shortage_risk_model(spark, str(tmp_path)).drop("actual"),
        risks.drop("actual"),
        tolerance=0,
    )


def test_forecast_beats_naive_baselines_without_last_round_leakage(
    spark, larger_dir, folder, tmp_path
):
    forecasts = score_forecast(spark, larger_dir, str(folder))
    holdout = to_pandas(forecasts)
    errors = read_report(folder, "forecast_errors")
    assert np.isfinite(holdout.forecast).all()
    assert errors.forecast_error == pytest.approx(
        ((holdout.forecast - holdout.actual) ** 2).mean() ** 0.5
    )
    assert errors.forecast_error < 0.95 * min(
        errors.last_total_error, errors.mean_total_error
    )

    perturbed = override_last_round(
        read_table(spark, larger_dir, "published_scores"), {"total_score": 0.0}
    )
    perturbed.repartition(3).write.parquet(f"{tmp_path}/published_scores.parquet")
    assert_same_rows(
        score_forecast(spark, str(tmp_path)).drop("actual"),
        forecasts.drop("actual"),
        tolerance=0,
    )


def test_injected_fake_interviews_rank_first(spark):
    rng = random.Random(6)

    def make_genuine_interview(interview_id: int) -> dict:
        answers = {
            f"{item}_available": rng.choice(["available"] * 4 + ["limited"])
            for item in ITEMS
        }
        prices = {f"{item}_price_unit_ssp": rng.uniform(90, 110) for item in ITEMS}
        timestamps = {
            "started_at": at(60 * interview_id),
            "ended_at": at(60 * interview_id + rng.uniform(25, 50)),
        }
        return make_interview(
            interview_id,
            enumerator_id=1,
            gps_x=10.0,
            gps_y=10.001,
            **timestamps,
            **answers,
            **prices,
        )

    rows = [make_genuine_interview(interview_id) for interview_id in range(200)]
    suspicious_metadata = {
        "gps_x": 10.5,
        "started_at": at(0),
        "ended_at": at(2),
        "enumerator_id": 2,
    }
    fake_prices = {f"{item}_price_unit_ssp": 500.0 for item in ITEMS}
    rows += [
        {**rows[5], **suspicious_metadata, "interview_id": 200},
        {**make_genuine_interview(201), **suspicious_metadata, **fake_prices},
    ]
    rows += [make_interview(202, location=None)]
    locations = create_small_dataframe(
        spark, [("S", "C", "M", None, 10.0, 10.0)], MARKET_LOCATIONS_SCHEMA
    )

    signals = compute_interview_signals(survey(spark, rows), locations)
    ranking = to_pandas(rank_by_anomaly_score(signals)).sort_values("suspicion_rank")
    assert sorted(ranking.interview_id) == list(range(203))
    assert set(ranking.interview_id[:2]) == {200, 201}
    assert (
        ranking.suspicion_rank == ranking.suspicion.rank(method="min", ascending=False)
    ).all()


def test_verdicts_use_majority_vote_and_exclude_ties(spark):
    callbacks = [
        (1, True),
        (1, True),
        (1, False),
        (2, True),
        (2, False),
        (3, None),
        (4, False),
        (4, None),
    ]
    assert_same_rows(
        get_majority_verdicts(
            create_small_dataframe(
                spark, callbacks, "interview_id long, is_fake boolean"
            )
        ),
        [(1, 1), (4, 0)],
    )


def test_fake_interview_risk_beats_constant_baseline_on_holdout(
    spark, larger_dir, folder
):
    risks = to_pandas(fake_interview_risk(spark, larger_dir, str(folder)))
    holdout = risks[risks.held_out].dropna(subset="verdict")
    brier_score = ((holdout.risk - holdout.verdict) ** 2).mean()
    assert risks.interview_id.is_unique and risks.risk.between(0, 1).all()
    assert read_report(folder, "fake_risk_errors").model_error == pytest.approx(
        brier_score
    )
    # Only ten holdout interviews are labelled fake at this dataset size, and some labels are incorrect.
    assert brier_score < 0.8 * holdout.verdict.var(ddof=0)
