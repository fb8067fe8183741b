"""Fieldwork quality checks: enumerator performance, GPS positions and market coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import group_median, row_count
from marketgauge.functions.columns import (
    NamePattern,
    any_of,
    apply_across,
    first_match,
    int_array,
)
from marketgauge.functions.sphere import great_circle_km, is_gps_fix
from marketgauge.functions.times import (
    MICROS_PER_HOUR,
    interview_minutes,
    is_rushed,
    periods_since_epoch,
)
from marketgauge.operators.joins import full_join_all, lookup_join, split_by_group_size
from marketgauge.operators.nearest import nearest_points
from marketgauge.operators.revisions import list_survey_rounds
from marketgauge.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
    with_running_aggregates_in_small_groups,
)
from marketgauge.operators.summaries import Measure, summarise
from marketgauge.plans.panel import read_latest_interviews
from marketgauge.runtime.limits import MAX_GROUP_ROWS, MAX_TILE_ROWS
from marketgauge.runtime.workspace import materialize
from marketgauge.schemas import MARKET_KEYS, MARKET_ROUND_KEYS, ROUND_COLUMN
from marketgauge.sources.tables import read_locations

TIME_SLOT_KEYS = ("enumerator_id", "started_at", "ended_at")


def find_overlapping_slots(interviews: DataFrame) -> DataFrame:
    """Find time slots where an enumerator's interviews overlap, with the interview count ``n`` for each slot.

    Sorted by start time, a slot overlaps another if and only if an earlier slot ends after it starts or
    the next slot starts before it ends.
    """
    timed_interviews = interviews.filter(
        F.isnotnull("enumerator_id") & interview_minutes().isNotNull()
    )
    enumerator_keys = TIME_SLOT_KEYS[:1]
    time_cols = TIME_SLOT_KEYS[1:]
    count_expr = row_count().alias("n")
    running_aggs = {
        "busy_until": max_before("ended_at"),
        "next_start": min_after("started_at"),
    }
    small_groups, large_groups = split_by_group_size(
        timed_interviews.select(*TIME_SLOT_KEYS),
        enumerator_keys,
        MAX_GROUP_ROWS.of(timed_interviews),
        spread_by=time_cols,
    )
    slots = (
        small_groups.repartition(*enumerator_keys)
        .groupBy(*TIME_SLOT_KEYS)
        .agg(count_expr)
    )
    slots = with_running_aggregates_in_small_groups(
        slots, enumerator_keys, time_cols, running_aggs
    )
    if large_groups is not None:
        hour_bucket = periods_since_epoch("started_at", MICROS_PER_HOUR)
        slots = slots.unionByName(
            with_running_aggregates(
                large_groups.groupBy(*TIME_SLOT_KEYS).agg(count_expr),
                enumerator_keys,
                time_cols,
                hour_bucket,
                running_aggs,
            )
        )
    return slots.filter(
        "n > 1 OR busy_until > started_at OR next_start < ended_at"
    ).select(*TIME_SLOT_KEYS, "n")


def compute_enumerator_metrics(interviews: DataFrame) -> DataFrame:
    """Compute each enumerator's workload, pace, overlaps and share of interviews with a don't-know answer."""
    has_dont_know = any_of(
        apply_across(
            interviews,
            NamePattern(ends_with="__dont_know"),
            lambda option: option.eqNullSafe(1),
        )
    )
    assigned = interviews.filter("enumerator_id IS NOT NULL")
    assigned = materialize(
        assigned.select(
            *TIME_SLOT_KEYS, *MARKET_KEYS, has_dont_know.cast("int").alias("unsure")
        )
    )

    measures = {
        "median_minutes": Measure(group_median, interview_minutes()),
        "n_rushed": Measure(F.count_if, is_rushed()),
        "dont_know_share": Measure(F.avg, "unsure"),
    }
    market_counts = (
        assigned.select("enumerator_id", *MARKET_KEYS)
        .distinct()
        .groupBy("enumerator_id")
        .count()
    )
    overlap_counts = (
        find_overlapping_slots(assigned)
        .groupBy("enumerator_id")
        .agg(F.sum("n").alias("n_overlapping"))
    )
    metrics = summarise(assigned, ["enumerator_id"], measures).join(
        market_counts, "enumerator_id"
    )
    return metrics.join(overlap_counts, "enumerator_id", "left").selectExpr(
        "enumerator_id",
        "n_rows AS n_interviews",
        "count AS n_markets",
        "median_minutes",
        "n_rushed",
        "zeroifnull(n_overlapping) AS n_overlapping",
        "dont_know_share",
    )


def enumerator_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which enumerators rush, log overlapping interviews or collect many don't-know answers."""
    return compute_enumerator_metrics(read_latest_interviews(spark, data_dir))


def count_market_vendors(
    survey: DataFrame, keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Count the rows per market as ``n_rows``, including markets with null keys."""
    return survey.groupBy(*keys).agg(row_count().alias("n_rows"))


def compute_survey_coverage(
    interviews: DataFrame, locations: DataFrame, min_interviews: int = 4
) -> DataFrame:
    """Compute coverage status for listed markets in every round, and unlisted markets in rounds with interviews."""
    interview_counts = materialize(count_market_vendors(interviews, MARKET_ROUND_KEYS))
    counts_by_round = F.map_from_entries(
        F.collect_list(F.struct(ROUND_COLUMN, "n_rows"))
    )
    surveyed = interview_counts.groupBy(*MARKET_KEYS).agg(
        counts_by_round.alias("visits")
    )
    listed = locations.select(*MARKET_KEYS).distinct().withColumn("listed", F.lit(True))

    surveyed_rounds = F.map_keys("visits")
    rounds = F.when(
        F.col("listed"), int_array(list_survey_rounds(interview_counts))
    ).otherwise(surveyed_rounds)
    market_rounds = full_join_all([listed, surveyed], MARKET_KEYS).withColumn(
        ROUND_COLUMN, F.explode(rounds)
    )
    count = F.zeroifnull(F.col("visits")[F.col(ROUND_COLUMN)])
    status = first_match(
        [
            (F.isnull("listed"), "unlisted"),
            (count == 0, "missed"),
            (count < min_interviews, "thin"),
        ]
    )
    return market_rounds.select(
        *MARKET_ROUND_KEYS,
        count.alias("n_interviews"),
        status.otherwise("covered").alias("status"),
        F.array_max(
            F.filter(
                surveyed_rounds,
                lambda survey_round: survey_round <= F.col(ROUND_COLUMN),
            )
        ).alias("last_surveyed_round"),
    )


def survey_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed, undersampled and unlisted markets for each survey round."""
    return compute_survey_coverage(
        read_latest_interviews(spark, data_dir), read_locations(spark, data_dir)
    )


def check_gps_positions(
    interviews: DataFrame, locations: DataFrame, max_distance_km: float = 2.0
) -> DataFrame:
    """Compute each interview's distance to the nearest listed point of its market and assign a GPS status.

    Most markets have one or two points, which are joined to the interviews as an array. Markets with very
    many points use a nearest-neighbour search instead.
    """
    points = materialize(
        locations.filter(is_gps_fix()).select(*MARKET_KEYS, "x", "y").distinct()
    )
    small_groups, large_groups = split_by_group_size(
        points, MARKET_KEYS, MAX_TILE_ROWS.of(points), spread_by=["x", "y"]
    )
    gps_fixes = interviews.selectExpr(
        "interview_id", *MARKET_KEYS, "gps_x AS x", "gps_y AS y"
    )

    market_points = small_groups.groupBy(*MARKET_KEYS).agg(
        F.collect_list(F.struct("x", "y")).alias("points")
    )
    joined = lookup_join(
        gps_fixes, market_points, MARKET_KEYS, spread_by=["interview_id"]
    )
    distance = F.array_min(
        F.transform(
            "points", lambda point: great_circle_km("x", "y", point["x"], point["y"])
        )
    )
    if large_groups is not None:
        join_keys = [*MARKET_KEYS, "x", "y"]
        nearest_distances = (
            nearest_points(
                gps_fixes.filter(is_gps_fix()), large_groups, MARKET_KEYS, k=1
            )
            .select(*join_keys, "distance_km")
            .distinct()
        )
        joined = lookup_join(
            joined,
            materialize(nearest_distances),
            join_keys,
            spread_by=["interview_id"],
        )
        distance = F.coalesce(distance, "distance_km")

    joined = joined.withColumn("distance_km", F.when(is_gps_fix(), distance))
    distance_km = F.col("distance_km")
    status = first_match(
        [
            (~is_gps_fix(), "no_gps"),
            (distance_km.isNull(), "no_market_point"),
            (distance_km > max_distance_km, "far"),
        ]
    )
    return joined.select(
        "interview_id", status.otherwise("ok").alias("status"), distance_km
    )


def interview_gps_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each interview took place within 2 km of its reported market."""
    return check_gps_positions(
        read_latest_interviews(spark, data_dir), read_locations(spark, data_dir)
    )


def sample_callbacks(
    interviews: DataFrame, sample_divisor: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a deterministic sample of interviews, stratified by market and round.

    From a stratum of n interviews, select the ``ceil(n / sample_divisor)`` with the lowest ID hashes.
    """
    hashed = interviews.select(
        *MARKET_ROUND_KEYS,
        "interview_id",
        F.xxhash64("interview_id", F.lit(seed)).alias("ticket"),
    )
    small_groups, large_groups = split_by_group_size(
        materialize(hashed),
        MARKET_ROUND_KEYS,
        MAX_GROUP_ROWS.of(hashed),
        ["interview_id"],
    )
    window = Window.partitionBy(*MARKET_ROUND_KEYS)
    order_cols = ["ticket", "interview_id"]
    rank_cols = {
        "ahead": F.row_number().over(window.orderBy(*order_cols)) - 1,
        "n_interviews": row_count().over(window),
    }
    ranked = small_groups.withColumns(rank_cols)
    if large_groups is not None:
        # Use the high bits of the hash to split a large market into evenly sized buckets of about 1,000 rows.
        hash_bucket = F.expr(
            "shiftright(ticket, least(63, 74 - int(log2(group_rows))))"
        )
        large_groups = with_running_aggregates(
            large_groups,
            MARKET_ROUND_KEYS,
            order_cols,
            hash_bucket,
            {"ahead": sum_before(F.lit(1))},
        )
        ranked = ranked.unionByName(
            large_groups.withColumnRenamed("group_rows", "n_interviews")
        )
    sampled = ranked.filter(F.col("ahead") * sample_divisor < F.col("n_interviews"))
    return sampled.selectExpr(
        *MARKET_ROUND_KEYS, "int(ahead + 1) AS draw_no", "n_interviews", "interview_id"
    )


def callback_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 10% random sample of interviews per market and survey round for call-back checks."""
    return sample_callbacks(read_latest_interviews(spark, data_dir))
