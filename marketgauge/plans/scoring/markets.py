"""The main survey scoring job, plus variants for alternative methods, admin areas and rolling windows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.columns import int_array, row_sum
from marketgauge.method.indicators import NATIONAL_PRICES
from marketgauge.method.pillars import Method
from marketgauge.method.standard import ANSWERED_ONLY, DOCUMENTED, STANDARD
from marketgauge.operators.areas import AREA_KEYS, explode_area_levels
from marketgauge.operators.joins import split_by_group_size
from marketgauge.operators.revisions import latest_revisions, list_survey_rounds
from marketgauge.operators.summaries import (
    Measure,
    Pooling,
    measure_by_counting,
    summarise,
    summarise_pooled,
    summarise_small_groups,
)
from marketgauge.plans.scoring.scorecard import Scorecard, score_markets
from marketgauge.runtime.limits import MAX_GROUP_ROWS, estimate_sort_partitions
from marketgauge.runtime.workspace import materialize, resolve_output_folder, save_step
from marketgauge.schemas import (
    COUNTY_KEYS,
    MARKET_KEYS,
    MARKET_ROUND_KEYS,
    ROUND_COLUMN,
    TOTAL_COLUMN,
)
from marketgauge.sources.csv_files import load_survey, rename_admin_keys
from marketgauge.sources.sinks import write_scores_csv
from marketgauge.sources.tables import get_market_keys, read_interviews, get_table_path


def score_survey(
    spark: SparkSession,
    survey_path: str,
    output: str | None = None,
    keys: Sequence[str] = MARKET_KEYS,
    method: Method = STANDARD,
    multi_line: bool = True,
) -> DataFrame:
    """Score a CSV or Parquet survey and write ``market_scores`` as sorted CSV, replacing any existing output.

    ``keys`` are the survey's column names for state, county and location. A missing key or question, or a
    survey without price or stock columns, raises ``SchemaError`` before anything is computed. For ``multi_line``,
    see ``sources.csv_files``.
    """
    survey = rename_admin_keys(
        load_survey(spark, survey_path, method.naming, keys, multi_line), keys
    )
    scores = materialize(score_markets(survey, method).drop("n_rows"))
    write_scores_csv(scores, resolve_output_folder(spark, output), "market_scores")
    return scores


def market_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Compute the five weighted pillar scores and the total for each market, and write the score file."""
    return score_survey(
        spark,
        get_table_path(data_dir, "interviews"),
        output,
        get_market_keys(spark),
        method,
    )


def compare_methods(
    survey: DataFrame, method: Method, baseline: Method = STANDARD
) -> DataFrame:
    """Compute the ``method`` scores and the ``baseline`` total (as ``standard_total``) in a single pass."""
    scorecard = Scorecard(
        survey.schema, method.indicators + baseline.indicators, method.naming
    )
    standard_total = row_sum(scorecard.pillars(baseline.pillars).values()).alias(
        "standard_total"
    )
    scores = scorecard.scores(
        scorecard.measure(survey), method, keep=[*MARKET_KEYS, standard_total]
    )
    return scores.select(*MARKET_KEYS, *method.weights, TOTAL_COLUMN, "standard_total")


def answered_only_market_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score markets on non-null answers only, so that a skipped question does not make the total null.

    ``rescued`` flags markets that have a total under this method but not under the standard one.
    """
    scores = compare_methods(read_interviews(spark, data_dir), ANSWERED_ONLY)
    return scores.withColumn(
        "rescued", F.isnotnull(TOTAL_COLUMN) & F.isnull("standard_total")
    ).drop("standard_total")


def documented_method_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score markets with the documented method, which keeps totals within 100, and include the standard total."""
    return compare_methods(read_interviews(spark, data_dir), DOCUMENTED)


def score_areas(survey: DataFrame, method: Method = ANSWERED_ONLY) -> DataFrame:
    """Score each county, each state and the country, treating all vendors in an area as one market.

    Counties are numerous and mostly small, so pre-aggregating to value counts only pays off for states.
    """
    scorecard = Scorecard(survey.schema, method.indicators, method.naming)

    def explode_to_state_and_country(states: DataFrame) -> DataFrame:
        null_county = F.lit(None).cast(survey.schema["county"].dataType)
        return explode_area_levels(states.withColumn("county", null_county)).filter(
            "area_level <> 'county'"
        )

    county_aggregates = summarise(
        survey,
        COUNTY_KEYS,
        scorecard.measures,
        n_tasks=estimate_sort_partitions(survey),
    )
    rollup_aggregates = summarise_pooled(
        survey,
        AREA_KEYS,
        scorecard.measures,
        Pooling(["state"], explode_to_state_and_country),
    )
    aggregates = county_aggregates.withColumn(
        "area_level", F.lit("county")
    ).unionByName(rollup_aggregates.drop("n_parts"))
    return scorecard.scores(
        scorecard.with_survey_facts(aggregates, survey),
        method,
        keep=[*AREA_KEYS, "n_rows"],
    )


def pooled_area_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score counties, states and the country from their pooled vendors, ignoring null answers."""
    return score_areas(read_interviews(spark, data_dir))


def score_rolling_windows(
    interviews: DataFrame, window_size: int = 3, method: Method = STANDARD
) -> DataFrame:
    """Score the trailing window of ``window_size`` rounds ending at each survey round as a single survey.

    Rows of small markets are shuffled once and only then exploded into windows, within each task. Large markets
    and the national prices are pre-aggregated to value counts per round, which are then summed per window.
    """
    scorecard = Scorecard(interviews.schema, method.indicators, method.naming)
    scorecard, inputs = scorecard.on_stored_inputs(interviews, MARKET_ROUND_KEYS)
    window_end_rounds = F.array_intersect(
        F.sequence(ROUND_COLUMN, F.col(ROUND_COLUMN) + (window_size - 1)),
        int_array(list_survey_rounds(inputs)),
    )

    def explode_windows(df: DataFrame) -> DataFrame:
        return df.withColumn("asked_in", F.col(ROUND_COLUMN)).withColumn(
            ROUND_COLUMN, F.explode(window_end_rounds)
        )

    small_markets, large_markets = split_by_group_size(
        inputs, MARKET_KEYS, MAX_GROUP_ROWS.of(inputs), inputs.columns
    )
    measures = {
        **scorecard.measures,
        "n_parts": Measure(
            lambda source_round: F.size(F.collect_set(source_round)), "asked_in"
        ),
    }
    repartitioned = small_markets.repartition(
        estimate_sort_partitions(inputs, weight=window_size), *MARKET_KEYS
    )
    aggregates = summarise_small_groups(
        explode_windows(repartitioned), MARKET_ROUND_KEYS, measures
    )
    if large_markets is not None:
        large_aggregates = summarise_pooled(
            save_step(large_markets),
            MARKET_ROUND_KEYS,
            scorecard.measures,
            Pooling(MARKET_ROUND_KEYS, explode_windows),
        )
        aggregates = aggregates.unionByName(large_aggregates)
    national_prices = measure_by_counting(
        inputs,
        [ROUND_COLUMN],
        NATIONAL_PRICES,
        scorecard.prices,
        Pooling([ROUND_COLUMN], explode_windows),
    )
    scores = scorecard.scores(
        scorecard.with_facts(aggregates, national_prices, [ROUND_COLUMN]),
        method,
        [*MARKET_ROUND_KEYS, "n_rows", "n_parts"],
    )
    return scores.withColumnsRenamed(
        {ROUND_COLUMN: "end_round", "n_rows": "n_interviews", "n_parts": "n_rounds"}
    )


def rolling_quarter_scores(
    spark: SparkSession, data_dir: str, method: Method = STANDARD
) -> DataFrame:
    """Score markets over a rolling three-round window to smooth the scores of those with small samples."""
    return score_rolling_windows(
        latest_revisions(read_interviews(spark, data_dir)), method=method
    )
