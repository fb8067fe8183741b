"""Market score explanations: change attribution between rounds and leave-one-out interview influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.columns import first_match, alias_columns, string_array
from marketgauge.method.indicators import NATIONAL_PRICES, PriceLevel
from marketgauge.method.pillars import Method
from marketgauge.method.standard import STANDARD, WEAK_SCORE_THRESHOLD
from marketgauge.operators.joins import lookup_join
from marketgauge.operators.leave_one_out import leave_one_out_measures
from marketgauge.operators.summaries import measure_by_counting, summarise
from marketgauge.plans.panel import read_latest_interviews
from marketgauge.plans.scoring.scorecard import Scorecard
from marketgauge.runtime.limits import estimate_sort_partitions
from marketgauge.runtime.sizing import sized_for
from marketgauge.runtime.workspace import materialize, save_step
from marketgauge.schemas import (
    MARKET_KEYS,
    MARKET_ROUND_KEYS,
    ROUND_COLUMN,
    TOTAL_COLUMN,
)
from marketgauge.sources.tables import read_interviews

TOTAL_TOLERANCE = 1e-6


def compute_change_drivers(
    interviews: DataFrame, method: Method = STANDARD
) -> DataFrame:
    """Compute each indicator's ``contribution`` to the change in a market's total since its ``previous_round``.

    For the price level indicator, ``benchmark_part`` is the portion attributable to changes in national prices.
    """
    scorecard = Scorecard(interviews.schema, method.indicators, method.naming)
    scorecard, inputs = scorecard.on_stored_inputs(interviews, MARKET_ROUND_KEYS)
    points = F.array(
        *[scorecard.points(indicator).cast("double") for indicator in method.indicators]
    )
    market_window = Window.partitionBy(*MARKET_KEYS).orderBy(ROUND_COLUMN)
    previous_prices = F.lag(NATIONAL_PRICES).over(market_window)
    lag_columns = {
        "previous_round": F.lag(ROUND_COLUMN).over(market_window),
        "points_before": F.lag("points_after").over(market_window),
        NATIONAL_PRICES: F.zip_with(
            previous_prices,
            NATIONAL_PRICES,
            lambda previous, current: F.coalesce(previous, current),
        ),
    }
    non_price_columns = [
        name
        for indicator, name in scorecard.columns.items()
        if not isinstance(indicator, PriceLevel)
    ]
    scored = save_step(
        scorecard.measure(inputs, scope=[ROUND_COLUMN])
        .withColumn("points_after", points)
        .drop(*non_price_columns)
    )
    round_pairs = scored.repartition(
        estimate_sort_partitions(scored), *MARKET_KEYS
    ).withColumns(lag_columns)

    # From here on, the NATIONAL_PRICES column holds the previous round's prices.
    points_at_previous_prices = [
        (
            scorecard.points(indicator)
            if isinstance(indicator, PriceLevel)
            else F.lit(None)
        )
        for indicator in method.indicators
    ]
    indicator_arrays = {
        "indicator": string_array(indicator.name for indicator in method.indicators),
        "worth": F.array(
            *[
                pillar.weight / pillar.divisor()
                for pillar in method.pillars
                for _ in pillar.indicators
            ]
        ),
        "at_old_prices": F.array(*points_at_previous_prices),
    }
    exploded_indicators = F.inline(
        F.arrays_zip(*alias_columns(indicator_arrays), "points_before", "points_after")
    )
    return (
        round_pairs.filter("previous_round IS NOT NULL")
        .select(*MARKET_ROUND_KEYS, "previous_round", exploded_indicators)
        .selectExpr(
            *MARKET_ROUND_KEYS,
            "indicator",
            "previous_round",
            "points_before",
            "points_after",
            "(points_after - points_before) * worth AS contribution",
            "(points_after - at_old_prices) * worth AS benchmark_part",
        )
    )


def score_change_drivers(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Attribute each market's score change since its last surveyed round to individual indicators."""
    with sized_for(read_interviews(spark, data_dir)):
        return compute_change_drivers(read_latest_interviews(spark, data_dir), method)


def compute_interview_influence(
    interviews: DataFrame, method: Method = STANDARD
) -> DataFrame:
    """Return each interview's market total for the round, leave-one-out ``total_without`` and ``effect`` category.

    The round's national prices are held constant.
    """
    scorecard = Scorecard(interviews.schema, method.indicators, method.naming)
    scorecard, inputs = scorecard.on_stored_inputs(
        interviews, ["interview_id", *MARKET_ROUND_KEYS]
    )
    national_prices = materialize(
        measure_by_counting(inputs, [ROUND_COLUMN], NATIONAL_PRICES, scorecard.prices)
    )

    def compute_totals(aggregated: DataFrame, *keep_columns: str) -> DataFrame:
        return scorecard.scores(
            scorecard.with_facts(aggregated, national_prices, [ROUND_COLUMN]),
            method,
            keep_columns,
        ).drop(*method.weights)

    market_totals = materialize(
        compute_totals(
            summarise(inputs, MARKET_ROUND_KEYS, scorecard.measures), *MARKET_ROUND_KEYS
        )
    )
    leave_one_out = leave_one_out_measures(
        inputs, MARKET_ROUND_KEYS, "interview_id", scorecard.measures
    )
    leave_one_out = compute_totals(
        leave_one_out, "interview_id", *MARKET_ROUND_KEYS, "n_rows"
    ).withColumnRenamed(TOTAL_COLUMN, "others_total")

    total = F.col(TOTAL_COLUMN)
    total_without = F.when(F.col("n_rows") > 0, F.col("others_total"))
    weak_threshold = WEAK_SCORE_THRESHOLD - TOTAL_TOLERANCE
    effect_cases = [
        (F.col("n_rows") == 0, "only"),
        (total.isNull() & total_without.isNotNull(), "blocks"),
        (total.isNull(), "unscored"),
        ((total < weak_threshold) != (total_without < weak_threshold), "tips"),
        (F.abs(total - total_without) > TOTAL_TOLERANCE, "moves"),
    ]
    result_columns = {
        "total_without": total_without,
        "effect": first_match(effect_cases).otherwise("none"),
    }
    joined = lookup_join(
        materialize(leave_one_out),
        market_totals,
        MARKET_ROUND_KEYS,
        spread_by=["interview_id"],
    )
    return joined.select(
        "interview_id", *MARKET_ROUND_KEYS, TOTAL_COLUMN, *alias_columns(result_columns)
    )


def interview_influence(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Measure each interview's influence to prioritise those that null a market's score or flip its weak status."""
    return compute_interview_influence(read_latest_interviews(spark, data_dir), method)
