"""Rank interviews by how likely they are to be fabricated.

There are no labels, so the model is unsupervised. Each of six signals is converted to an empirical tail
probability: the share of interviews that are at least as extreme. The anomaly score is the sum of their
negative logarithms (Li et al., 2022: ECOD, outlier detection using empirical cumulative distribution functions).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import deterministic_sum, group_median, group_mode
from marketgauge.functions.columns import array_sum, bind, alias_columns
from marketgauge.functions.times import interview_minutes
from marketgauge.method.questionnaire import Questionnaire
from marketgauge.operators.joins import lookup_join, salted_join
from marketgauge.operators.near_duplicates import count_unshared_hands, with_hands
from marketgauge.operators.peers import with_group_summary
from marketgauge.operators.running import counts_below
from marketgauge.operators.sifting import split_by_bloom_filter
from marketgauge.operators.summaries import Measure
from marketgauge.plans.panel import read_latest_interviews, valid_price_columns
from marketgauge.plans.quality.fieldwork import (
    TIME_SLOT_KEYS,
    check_gps_positions,
    find_overlapping_slots,
)
from marketgauge.runtime.workspace import materialize, save_step
from marketgauge.schemas import MARKET_ROUND_KEYS, ROUND_COLUMN
from marketgauge.sources.tables import read_locations

ID_COLUMNS = ("interview_id", "enumerator_id", *MARKET_ROUND_KEYS)
# Number of parts the answers are split into. A part counts as copied if it also appears in another
# interview from the same market and round.
N_PARTS = 6
# SQL expression that discretises each signal into coarse bins; higher bins are more suspicious.
SIGNAL_STEPS = {
    "minutes": "-floor(ln(minutes) * 10)",
    "overlaps_another": "int(overlaps_another)",
    "distance_km": "floor(ln(1 + distance_km) * 2)",
    "copied_parts": "copied_parts",
    "price_deviation": "floor(price_deviation * 50)",
    "answer_deviation": "floor(answer_deviation * 50)",
}


def compute_interview_signals(interviews: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each interview's duration, overlap flag, market distance, copied parts and deviations from its peers."""
    questionnaire = Questionnaire(interviews.schema)
    price_cols = list(questionnaire.prices.values())
    availability_cols = list(questionnaire.availability.values())
    prepared = with_hands(interviews, MARKET_ROUND_KEYS, questionnaire.answers, N_PARTS)
    prepared = prepared.select(
        *ID_COLUMNS,
        *TIME_SLOT_KEYS[1:],
        "gps_x",
        "gps_y",
        "hands",
        *price_cols,
        *availability_cols,
    )
    prepared = save_step(
        prepared.withColumns(dict(zip(price_cols, valid_price_columns(questionnaire))))
    )

    peer_measures = {
        "usual_prices": Measure(group_median, price_cols),
        "usual_answers": Measure(group_mode, availability_cols),
    }
    signal_cols = {
        "minutes": interview_minutes(),
        "price_deviation": _mean_difference(
            price_cols, "usual_prices", lambda a, b: F.abs(F.log(a / b))
        ),
        "answer_deviation": _mean_difference(
            availability_cols, "usual_answers", lambda a, b: (a != b).cast("int")
        ),
    }
    overlapping_slots = save_step(find_overlapping_slots(prepared))
    candidates, _ = split_by_bloom_filter(
        prepared.select("interview_id", *TIME_SLOT_KEYS),
        overlapping_slots,
        TIME_SLOT_KEYS,
    )
    overlapping_interviews = salted_join(
        candidates,
        overlapping_slots,
        TIME_SLOT_KEYS,
        ["interview_id"],
        "inner",
        merge=True,
    )
    return (
        with_group_summary(
            prepared.drop("gps_x", "gps_y", "hands"),
            MARKET_ROUND_KEYS,
            peer_measures,
            spread_by=["interview_id"],
        )
        .select(*ID_COLUMNS, *alias_columns(signal_cols))
        .join(
            overlapping_interviews.select("interview_id", "n").hint("merge"),
            "interview_id",
            "left",
        )
        .join(check_gps_positions(prepared, locations).hint("merge"), "interview_id")
        .join(
            count_unshared_hands(prepared, "interview_id").hint("merge"),
            "interview_id",
            "left",
        )
        .withColumns(
            {
                "overlaps_another": F.isnotnull("n"),
                "copied_parts": N_PARTS - F.zeroifnull("n_unshared"),
            }
        )
        .select(*ID_COLUMNS, *SIGNAL_STEPS)
    )


def rank_by_anomaly_score(signals: DataFrame) -> DataFrame:
    """Add the anomaly score ``suspicion``, its top contributing signal and its descending rank within the round."""
    signals = materialize(signals)
    binned = signals.selectExpr(
        "interview_id",
        *[f"bigint({bin_expr}) AS {name}" for name, bin_expr in SIGNAL_STEPS.items()],
    )
    binned = binned.unpivot(
        "interview_id", list(SIGNAL_STEPS), "signal", "step"
    ).dropna()

    # Each signal has at most a few hundred bins, regardless of the number of interviews.
    tail_probability = "sum(count) OVER (PARTITION BY signal ORDER BY step DESC) / sum(count) OVER (PARTITION BY signal)"
    bin_scores = (
        binned.groupBy("signal", "step")
        .count()
        .selectExpr("signal", "step", f"-ln({tail_probability}) AS surprise")
    )
    scored = lookup_join(
        binned, materialize(bin_scores), ["signal", "step"], spread_by=["interview_id"]
    )
    scored = scored.groupBy("interview_id").agg(
        deterministic_sum(F.col("surprise")).cast("double").alias("suspicion"),
        F.expr(
            "max(IF(surprise > 0, struct(surprise, signal), NULL)).signal AS main_signal"
        ),
    )
    scored = materialize(
        signals.join(scored, "interview_id").withColumn("negated", -F.col("suspicion"))
    )
    ranked = salted_join(
        scored,
        counts_below(scored, [ROUND_COLUMN], "negated", "n_ahead"),
        [ROUND_COLUMN, "negated"],
        ID_COLUMNS,
    )
    return ranked.withColumn("suspicion_rank", F.col("n_ahead") + 1).drop(
        "negated", "n_ahead"
    )


def suspect_interview_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank interviews by how likely they are to be fabricated, combining answer, timing and GPS signals."""
    return rank_by_anomaly_score(
        compute_interview_signals(
            read_latest_interviews(spark, data_dir), read_locations(spark, data_dir)
        )
    )


def _mean_difference(
    columns: list[str],
    baseline_col: str,
    difference_fn: Callable[[Column, Column], Column],
) -> Column:
    differences = F.array_compact(
        F.zip_with(F.array(*columns), baseline_col, difference_fn)
    )
    return bind(
        differences, lambda values: F.try_divide(array_sum(values), F.size(values))
    )
