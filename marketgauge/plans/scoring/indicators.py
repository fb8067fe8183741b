"""Standalone jobs for each indicator and pillar, computed over all raw survey rows.

Questions, bands and points come from ``marketgauge.method.standard`` unless another method is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketgauge.functions.columns import alias_columns
from marketgauge.method.pillars import Method
from marketgauge.method.standard import STANDARD
from marketgauge.plans.scoring.scorecard import (
    Scorecard,
    indicator_scores,
    score_indicator,
)
from marketgauge.schemas import MARKET_KEYS
from marketgauge.sources.tables import read_interviews


def _score_named_indicator(
    survey: DataFrame, indicator_name: str, method: Method
) -> DataFrame:
    return score_indicator(
        survey, method.indicator(indicator_name), naming=method.naming
    )


def access_physical(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Score each market from 0 to 8 by the share of vendors who report physical access barriers."""
    return _score_named_indicator(
        read_interviews(spark, data_dir), "access_physical", method
    )


def access_roads(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Score each market from 0 to 4 by the share of vendors who report hazardous roads."""
    return _score_named_indicator(
        read_interviews(spark, data_dir), "access_roads", method
    )


def access_social(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Assign each market 2 points unless a vendor reports that some groups are excluded."""
    return _score_named_indicator(
        read_interviews(spark, data_dir), "access_social", method
    )


def access_safety(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Score each market from 0 to 3 by the share of vendors who report safety problems."""
    return _score_named_indicator(
        read_interviews(spark, data_dir), "access_safety", method
    )


def availability_points(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Score each market, up to 3 points per item, by each item's most common availability answer."""
    return _score_named_indicator(
        read_interviews(spark, data_dir), "availability_points", method
    )


def afford_price(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Score each market from 0 to 12 by comparing its median prices with the national medians."""
    return _score_named_indicator(
        read_interviews(spark, data_dir), "afford_price", method
    )


def afford_finance(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Score each market from 0 to 9 by the share of vendors whose customers have financial difficulties."""
    return _score_named_indicator(
        read_interviews(spark, data_dir), "afford_finance", method
    )


def afford_price_volatility(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Score each market from 0 to 6 by the share of vendors who report unstable prices."""
    return _score_named_indicator(
        read_interviews(spark, data_dir), "afford_price_volatility", method
    )


def resilience_restock(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Score each market, up to 3 points per stock item, by whether days of stock exceed the restock lead time."""
    return _score_named_indicator(
        read_interviews(spark, data_dir), "resilience_restock", method
    )


def resilience_supplier_diversity(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Score each market from 0 to 9 by how few vendors depend on a single supplier in each item category."""
    return _score_named_indicator(
        read_interviews(spark, data_dir), "resilience_supplier_diversity", method
    )


def resilience_supply_chain(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Score each market from 0 to 12 by the share of vendors who report supply chain difficulties."""
    return _score_named_indicator(
        read_interviews(spark, data_dir), "resilience_supply_chain", method
    )


def infra_facilities(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Score each market from 0 to 4 by the share of vendors who report unsafe buildings."""
    return _score_named_indicator(
        read_interviews(spark, data_dir), "infra_facilities", method
    )


def infra_storage(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Score each market from 0 to 3 by the share of vendors without storage in the marketplace."""
    return _score_named_indicator(
        read_interviews(spark, data_dir), "infra_storage", method
    )


def infra_payment(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Score each market from 0 to 3 by the share of vendors who accept non-cash payments."""
    return _score_named_indicator(
        read_interviews(spark, data_dir), "infra_payment", method
    )


def indicator_table(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Return all fourteen indicator scores for each market in wide format."""
    return indicator_scores(read_interviews(spark, data_dir), method)


def explain_pillar(
    survey: DataFrame, pillar_name: str, method: Method = STANDARD
) -> DataFrame:
    """Return one pillar's score per market, with the row count and the underlying percentages and points."""
    pillar = method.pillar(pillar_name)
    scorecard = Scorecard(survey.schema, pillar.indicators, method.naming)
    indicator_columns = [
        column
        for indicator in pillar.indicators
        for column in alias_columns(scorecard.outputs(indicator))
    ]
    return scorecard.measure(survey).select(
        *MARKET_KEYS,
        "n_rows",
        *indicator_columns,
        *alias_columns(scorecard.pillars([pillar])),
    )


def pillar_accessibility(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Break down each market's accessibility score into physical barriers, roads, social exclusion and safety."""
    return explain_pillar(read_interviews(spark, data_dir), "accessibility", method)


def pillar_availability(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Return each market's availability score with the underlying item points."""
    return explain_pillar(read_interviews(spark, data_dir), "availability", method)


def pillar_affordability(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Break down each market's affordability score into price level, financial difficulties and price volatility."""
    return explain_pillar(read_interviews(spark, data_dir), "affordability", method)


def pillar_resilience(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Break down each market's resilience score into restocking, supplier diversity and supply chain."""
    return explain_pillar(read_interviews(spark, data_dir), "resilience", method)


def pillar_infrastructure(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Break down each market's infrastructure score into facilities, storage and payment methods."""
    return explain_pillar(read_interviews(spark, data_dir), "infrastructure", method)
