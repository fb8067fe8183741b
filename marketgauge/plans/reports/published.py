"""Reports on published scores from earlier survey rounds. Inputs must have NaN already replaced with null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import group_median, row_count
from marketgauge.functions.columns import (
    any_of,
    first_match,
    matching_labels,
    alias_columns,
    row_sum,
)
from marketgauge.method.standard import WEAK_SCORE_THRESHOLD, WEIGHTS
from marketgauge.operators.areas import AREA_KEYS, explode_area_levels
from marketgauge.operators.joins import null_safe_join, salted_join
from marketgauge.operators.running import counts_below
from marketgauge.operators.summaries import Measure, summarise
from marketgauge.schemas import (
    MARKET_KEYS,
    MARKET_ROUND_KEYS,
    ROUND_COLUMN,
    TOTAL_COLUMN,
)
from marketgauge.sources.tables import read_locations, read_published_scores

# Published scores are round-tripped through text, so smaller differences are rounding noise.
SCORE_TOLERANCE = 1e-6
RATIO_TOLERANCE = 1e-9


def audit_scores(
    scores: DataFrame, locations: DataFrame, weights: Mapping[str, float] = WEIGHTS
) -> DataFrame:
    """Validate each score row and return one row per failed check."""
    listing_counts = locations.groupBy(*MARKET_KEYS).agg(
        row_count().alias("n_listings")
    )
    total = F.col(TOTAL_COLUMN)
    pillar_sum = row_sum(weights)
    findings = {
        "missing_pillar": pillar_sum.isNull(),
        "wrong_total": (F.abs(total - pillar_sum) > SCORE_TOLERANCE)
        | (total.isNull() != pillar_sum.isNull()),
        "pillar_out_of_range": any_of(
            ~F.col(pillar).between(-SCORE_TOLERANCE, weight + SCORE_TOLERANCE)
            for pillar, weight in weights.items()
        ),
        "unlisted": F.isnull("n_listings"),
        "listed_twice": F.col("n_listings") > 1,
    }
    joined = null_safe_join(scores, listing_counts, MARKET_KEYS, "left")
    return joined.select(
        *MARKET_ROUND_KEYS,
        F.explode(matching_labels(findings)).alias("finding"),
        TOTAL_COLUMN,
    )


def published_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the totals, pillar ranges and market keys of published scores before they are mapped."""
    return audit_scores(
        read_published_scores(spark, data_dir), read_locations(spark, data_dir)
    )


def roll_up_scores(scores: DataFrame) -> DataFrame:
    """Compute market counts and total score statistics per round at county, state and country level."""
    measures = {
        "n_scored": Measure(F.count, TOTAL_COLUMN),
        "n_weak": Measure(F.count_if, F.col(TOTAL_COLUMN) < WEAK_SCORE_THRESHOLD),
        "mean_total": Measure(F.avg, TOTAL_COLUMN),
        "median_total": Measure(group_median, TOTAL_COLUMN),
        "min_total": Measure(F.min, TOTAL_COLUMN),
        "max_total": Measure(F.max, TOTAL_COLUMN),
    }
    return summarise(
        explode_area_levels(scores), [ROUND_COLUMN, *AREA_KEYS], measures
    ).withColumnRenamed("n_rows", "n_markets")


def admin_score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise market scores by county, state and country for each survey round."""
    return roll_up_scores(read_published_scores(spark, data_dir))


def weakest_pillar(weights: Mapping[str, float] = WEIGHTS) -> Column:
    """Return the name of the pillar with the lowest score-to-weight ratio, breaking ties by pillar order."""
    ratios = {pillar: F.col(pillar) / weight for pillar, weight in weights.items()}
    min_ratio = F.least(*ratios.values())
    return first_match(
        (ratio <= min_ratio + RATIO_TOLERANCE, pillar)
        for pillar, ratio in ratios.items()
    )


def rank_markets(scores: DataFrame) -> DataFrame:
    """Rank markets by ascending total score per round, nationally and within each state. Ties share a rank."""
    scored = scores.filter(F.isnotnull(TOTAL_COLUMN)).select(
        *MARKET_ROUND_KEYS, TOTAL_COLUMN, weakest_pillar().alias("weakest_pillar")
    )
    partition_keys = {
        "national_rank": [ROUND_COLUMN],
        "state_rank": [ROUND_COLUMN, "state"],
    }
    national_counts, state_counts = (
        counts_below(scored, keys, TOTAL_COLUMN, name)
        for name, keys in partition_keys.items()
    )
    ranked = salted_join(
        scored,
        null_safe_join(state_counts, national_counts, [ROUND_COLUMN, TOTAL_COLUMN]),
        [ROUND_COLUMN, "state", TOTAL_COLUMN],
        spread_by=MARKET_KEYS,
    )
    return ranked.select(
        *MARKET_ROUND_KEYS,
        TOTAL_COLUMN,
        *alias_columns({name: F.col(name) + 1 for name in partition_keys}),
        "weakest_pillar",
    )


def market_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank markets from weakest to strongest, nationally and by state, and identify each market's weakest pillar."""
    return rank_markets(read_published_scores(spark, data_dir))


def compute_score_trends(scores: DataFrame) -> DataFrame:
    """Compute each market's change since its last non-null total, three-round rolling mean and decline streak."""
    market_window = Window.partitionBy(*MARKET_KEYS).orderBy(ROUND_COLUMN)
    preceding_window = market_window.rowsBetween(Window.unboundedPreceding, -1)
    current_round = F.col(ROUND_COLUMN)
    total = F.col(TOTAL_COLUMN)
    trend_columns = {
        "previous_round": F.max(F.when(total.isNotNull(), current_round)).over(
            preceding_window
        ),
        "score_change": total - F.last(total, ignorenulls=True).over(preceding_window),
        "mean_3_rounds": F.avg(total).over(market_window.rangeBetween(-2, 0)),
    }
    is_declining = (F.col("previous_round") == current_round - 1) & (
        F.col("score_change") < -SCORE_TOLERANCE
    )
    streak_reset_round = F.max(
        F.when(~is_declining.eqNullSafe(True), current_round)
    ).over(market_window)
    trends = scores.select(
        *MARKET_ROUND_KEYS, TOTAL_COLUMN, *alias_columns(trend_columns)
    )
    return trends.withColumn("falling_streak", current_round - streak_reset_round)


def score_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each market's score across rounds and detect sustained declines."""
    return compute_score_trends(read_published_scores(spark, data_dir))
