"""Estimate the probability that an interview is fabricated, using supervisor call-backs as labels.

``suspects`` ranks interviews by unsupervised anomaly detection. This module fits a logistic regression to its
signals and the verdicts from vendor call-backs, then predicts a probability for every interview.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import row_count
from marketgauge.functions.columns import alias_columns
from marketgauge.operators.joins import lookup_join
from marketgauge.plans.models.regression import LinearModel
from marketgauge.plans.models.suspects import (
    ID_COLUMNS,
    N_PARTS,
    compute_interview_signals,
)
from marketgauge.plans.panel import read_latest_interviews
from marketgauge.runtime.sizing import sized_for
from marketgauge.runtime.workspace import resolve_output_folder, save_step
from marketgauge.schemas import MARKET_KEYS
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import read_interviews, read_locations, read_table

# Binary risk flags per interview; a condition that evaluates to null counts as false.
RISK_FLAGS = {
    "rushed": "minutes < 10",
    "overlaps": "overlaps_another",
    "elsewhere": "distance_km BETWEEN 2 AND 50",
    "unplaced": "distance_km IS NULL OR distance_km > 50",
    "copied": f"copied_parts * 2 >= {N_PARTS}",
    "odd_prices": "price_deviation > 0.2",
}
# Flag rates per enumerator and per market. If all of a market's interviews are off-site, its listed location is wrong.
GROUP_RATE_FEATURES = {
    ("enumerator_id",): {
        f"often_{flag}": flag for flag in ("rushed", "elsewhere", "copied")
    },
    MARKET_KEYS: {"market_misplaced": "elsewhere"},
}
FEATURES = [
    *RISK_FLAGS,
    *(name for rate_features in GROUP_RATE_FEATURES.values() for name in rate_features),
]
# About one in this many interviews is held out of training for evaluation.
HOLDOUT_MODULUS = 4


def get_majority_verdicts(callbacks: DataFrame) -> DataFrame:
    """Return the majority call-back ``verdict`` per interview (1 for fabricated), dropping ties."""
    fake_rates = callbacks.groupBy("interview_id").agg(
        F.avg(F.col("is_fake").cast("int")).alias("share")
    )
    return fake_rates.filter("share <> 0.5").selectExpr(
        "interview_id", "int(share > 0.5) AS verdict"
    )


def build_risk_examples(signals: DataFrame, callbacks: DataFrame) -> DataFrame:
    """Return each interview with its ``FEATURES``, its ``verdict`` (null if unlabelled) and a ``held_out`` flag."""
    flag_exprs = [
        f"int(({condition}) IS TRUE) AS {name}"
        for name, condition in RISK_FLAGS.items()
    ]
    examples = flags = save_step(signals.selectExpr(*ID_COLUMNS, *flag_exprs))
    for keys, rate_features in GROUP_RATE_FEATURES.items():
        rates = flags.groupBy(*keys).agg(
            *alias_columns(
                {name: F.round(F.avg(flag), 2) for name, flag in rate_features.items()}
            )
        )
        examples = lookup_join(
            examples, save_step(rates), keys, spread_by=["interview_id"]
        )
    held_out = F.pmod(F.xxhash64("interview_id"), HOLDOUT_MODULUS) == 0
    return examples.join(
        get_majority_verdicts(callbacks), "interview_id", "left"
    ).withColumn("held_out", held_out)


def fake_interview_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each interview's probability of being fabricated, using a model trained on call-back verdicts.

    Publishes ``fake_risk_model``, ``fake_risks`` and, for the held-out verdicts, ``fake_risk_errors``.
    """
    with sized_for(read_interviews(spark, data_dir)):
        signals = compute_interview_signals(
            read_latest_interviews(spark, data_dir), read_locations(spark, data_dir)
        )
        examples = save_step(
            build_risk_examples(
                signals, read_table(spark, data_dir, "interview_verdicts")
            )
        )
    training_groups = examples.filter("verdict IS NOT NULL AND NOT held_out").groupBy(
        *FEATURES, F.expr("verdict AS label")
    )
    model = LinearModel.fit(
        training_groups.agg(row_count().alias("weight")), FEATURES, logistic=True
    )

    folder = resolve_output_folder(spark, output)
    model.save(folder, "fake_risk_model")
    risks = examples.select(
        *ID_COLUMNS, "verdict", "held_out", model.probability().alias("risk")
    )
    risks = write_table(risks, folder, "fake_risks")
    errors = risks.filter("held_out").selectExpr(
        "count(verdict) AS n_tested",
        "avg(pow(risk - verdict, 2)) AS model_error",
        "var_pop(verdict) AS constant_error",
    )
    write_table(errors, folder, "fake_risk_errors")
    return risks
