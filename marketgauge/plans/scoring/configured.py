"""Config-driven indicators that field offices define in a rule table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import NullPolicy
from marketgauge.functions.columns import NamePattern
from marketgauge.functions.points import Bands
from marketgauge.method.indicators import VendorFlag, VendorShare
from marketgauge.method.questionnaire import Questionnaire
from marketgauge.operators.summaries import unpivot_arrays
from marketgauge.plans.scoring.scorecard import Scorecard
from marketgauge.runtime.workspace import (
    collect_bounded,
    resolve_output_folder,
    create_small_dataframe,
)
from marketgauge.schemas import MARKET_KEYS
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import read_interviews, read_table


def build_indicator_from_rule(rule: Row, questionnaire: Questionnaire) -> VendorShare:
    """Build an indicator from a rule table row. Raise ``ValueError`` with the reason if the rule is invalid."""
    if rule.null_policy not in list(NullPolicy):
        raise ValueError(f"unknown null policy {rule.null_policy!r}")
    hit_values = None if rule.hit_values is None else _drop_nulls(rule.hit_values)
    flag = VendorFlag(
        NamePattern(rule.name_pattern, exclude=_drop_nulls(rule.excluded or [])),
        hit_values,
    )
    if not flag.column_names(questionnaire):
        raise ValueError(f"the pattern {rule.name_pattern!r} selects no column")
    # The band index counts the thresholds a share crosses, so sorting is safe. Missing thresholds are never crossed.
    thresholds = sorted(
        math.inf if threshold is None or math.isnan(threshold) else threshold
        for threshold in rule.cuts
    )
    bands = Bands(tuple(thresholds), tuple(rule.points), rule.right_closed)
    return VendorShare(rule.rule_name, "pct", flag, bands, NullPolicy(rule.null_policy))


def validate_rules(
    rules: DataFrame, questionnaire: Questionnaire
) -> tuple[list[VendorShare], list[tuple[str, str]]]:
    """Return indicators for the valid rules and a ``(name, reason)`` pair for each rejected rule."""
    indicators, rejected = [], []
    for rule in collect_bounded(rules, "the indicator rules"):
        try:
            indicators.append(build_indicator_from_rule(rule, questionnaire))
        except ValueError as error:
            rejected.append((rule.rule_name, str(error)))
    return indicators, rejected


def score_by_rules(survey: DataFrame, indicators: list[VendorShare]) -> DataFrame:
    """Compute the percentage and score for each rule and market in a single aggregation."""
    scorecard = Scorecard(survey.schema, indicators)
    outputs = [scorecard.outputs(indicator) for indicator in indicators]
    market_arrays = scorecard.measure(survey).select(
        *MARKET_KEYS,
        F.array(*[output["pct"] for output in outputs])
        .cast("array<double>")
        .alias("pct"),
        F.array(*[output["pct_score"] for output in outputs])
        .cast("array<double>")
        .alias("score"),
    )
    rule_names = [indicator.name for indicator in indicators]
    return unpivot_arrays(
        market_arrays, "rule_name", rule_names, "pct", "score"
    ).select("rule_name", *MARKET_KEYS, "pct", "score")


def configured_indicators(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the configured indicators for every market and write invalid rules to ``rejected_rules``."""
    survey = read_interviews(spark, data_dir)
    indicators, rejected = validate_rules(
        read_table(spark, data_dir, "indicator_rules"), Questionnaire(survey.schema)
    )
    rejected_df = create_small_dataframe(
        spark, rejected, "rule_name string, reason string"
    )
    write_table(rejected_df, resolve_output_folder(spark, output), "rejected_rules")
    return score_by_rules(survey, indicators)


def _drop_nulls(values: list[str | None]) -> tuple[str, ...]:
    return tuple(value for value in values if value is not None)
