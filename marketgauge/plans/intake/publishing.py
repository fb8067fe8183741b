"""Monthly release pipeline: score delivered interviews and update the history used by maps and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.method.pillars import Method
from marketgauge.method.standard import STANDARD
from marketgauge.operators.joins import lookup_join
from marketgauge.operators.revisions import latest_revisions, list_survey_rounds
from marketgauge.operators.sifting import split_by_bloom_filter
from marketgauge.operators.summaries import Measure
from marketgauge.plans.intake.cleaning import apply_log_entries, classify_log_entries
from marketgauge.plans.quality.names import suggest_markets
from marketgauge.plans.scoring.scorecard import Scorecard
from marketgauge.runtime.sizing import sized_for
from marketgauge.runtime.workspace import materialize, resolve_output_folder, save_step
from marketgauge.schemas import (
    CLEANING_LOG_SCHEMA,
    MARKET_KEYS,
    MARKET_ROUND_KEYS,
    PILLARS,
    ROUND_COLUMN,
    TOTAL_COLUMN,
    require_columns,
)
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import (
    read_interviews,
    read_locations,
    read_published_scores,
    read_table,
)


def with_repaired_names(interviews: DataFrame, repairs: DataFrame) -> DataFrame:
    """Replace each interview's market with its suggested correction, if any, and flag corrected rows as ``moved``.

    A Bloom filter limits the join to candidate interviews. The join runs once, regardless of the size of ``repairs``.
    """
    has_suggestion = F.isnotnull("suggested_location")
    repaired_names = {
        key: F.when(has_suggestion, F.col(f"suggested_{key}")).otherwise(F.col(key))
        for key in ("county", "location")
    }
    candidates, unaffected = split_by_bloom_filter(interviews, repairs, MARKET_KEYS)
    joined = lookup_join(candidates, repairs, MARKET_KEYS, spread_by=["interview_id"])
    joined = save_step(
        joined.withColumns({**repaired_names, "moved": has_suggestion}).select(
            *interviews.columns, "moved"
        )
    )
    return unaffected.withColumn("moved", F.lit(False)).union(joined)


def publish_score_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Clean the interviews, repair mistyped market names, score each round and update the published score history.

    Writes ``repaired_markets`` and ``published_scores.parquet``, which the map jobs can read in place of the input of
    the same name. A scored round overwrites all its published rows. The history is committed atomically by one rename.
    """
    folder = resolve_output_folder(spark, output)
    if str(folder) == data_dir.rstrip("/"):
        raise ValueError(
            "the output folder must not be the data folder, whose history would be replaced"
        )
    deliveries = read_interviews(spark, data_dir)
    log = read_table(spark, data_dir, "cleaning_log")
    locations = read_locations(spark, data_dir)
    published = read_published_scores(spark, data_dir)
    require_columns(
        deliveries, ["interview_id", "revision", *MARKET_ROUND_KEYS], "the survey"
    )
    require_columns(
        log,
        [name for name in CLEANING_LOG_SCHEMA.names if name != "reason"],
        "the cleaning log",
    )
    require_columns(locations, MARKET_KEYS, "the market list")
    require_columns(
        published, [*MARKET_ROUND_KEYS, *PILLARS, TOTAL_COLUMN], "the published scores"
    )
    scorecard = Scorecard(deliveries.schema, method.indicators, method.naming)

    with sized_for(deliveries):
        cleaned = apply_log_entries(
            latest_revisions(deliveries),
            materialize(classify_log_entries(log, deliveries)),
        )
        scorecard, inputs = scorecard.on_stored_inputs(
            cleaned, ["interview_id", *MARKET_ROUND_KEYS]
        )
        repairs = write_table(
            suggest_markets(inputs, locations).dropna(subset="distance"),
            folder,
            "repaired_markets",
        )
        extra_measures = {"n_moved": Measure(F.count_if, "moved")}
        measures = scorecard.measure(
            with_repaired_names(inputs, repairs),
            scope=[ROUND_COLUMN],
            extra=extra_measures,
            benchmark=inputs,
        )

        audit_columns = [
            F.lit("scored").alias("origin"),
            F.col("n_rows").alias("n_interviews"),
            "n_moved",
        ]
        retained_scores = published.filter(
            ~F.col(ROUND_COLUMN).isin(list_survey_rounds(inputs))
        )
        retained_scores = retained_scores.select(
            *MARKET_ROUND_KEYS, F.lit("kept").alias("origin"), *PILLARS, TOTAL_COLUMN
        )
        history = scorecard.scores(
            measures, method, [*MARKET_ROUND_KEYS, *audit_columns]
        ).unionByName(retained_scores, allowMissingColumns=True)
        return write_table(
            history.hint("rebalance", ROUND_COLUMN),
            folder,
            "published_scores.parquet",
            [ROUND_COLUMN],
        )
