"""Apply the cleaning log, in which supervisors request answer corrections and interview removals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.columns import first_match, nan_to_null, quoted, string_array
from marketgauge.functions.text import is_plain_number
from marketgauge.method.questionnaire import Questionnaire
from marketgauge.operators.joins import null_safe_join, lookup_join
from marketgauge.operators.revisions import first_per_key, latest_revisions
from marketgauge.operators.sifting import split_by_bloom_filter
from marketgauge.plans.scoring.scorecard import score_markets_single_pass, score_markets
from marketgauge.runtime.sizing import sized_for
from marketgauge.runtime.workspace import materialize, resolve_output_folder
from marketgauge.schemas import MARKET_KEYS, TOTAL_COLUMN
from marketgauge.sources.sinks import write_scores_csv, write_table
from marketgauge.sources.tables import read_interviews, read_table

EFFECTIVE_OUTCOMES = ("applied", "removed")
QUARANTINED_OUTCOMES = ("no_interview", "bad_question", "bad_value")


def classify_log_entries(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each log entry: ``applied``, ``removed``, or the reason it was skipped.

    If several valid entries target the same answer, the latest is applied and the others are superseded.
    """
    questionnaire = Questionnaire(deliveries.schema)
    edit_kind = F.col("edit_kind")
    new_value = F.col("new_value")
    is_valid_value = (
        F.when(_question_number(questionnaire.flags) > 0, new_value.isin("0", "1"))
        .when(_question_number(questionnaire.numbers) > 0, is_plain_number(new_value))
        .otherwise(new_value.isNotNull())
    )
    exclusion_rules = [
        (F.isnull("removed"), "no_interview"),
        (~edit_kind.isin("change", "blank", "remove").eqNullSafe(True), "ignored"),
        (F.col("removed"), "removed"),
        (_question_number(questionnaire.answers) == 0, "bad_question"),
        ((edit_kind == "change") & ~is_valid_value.eqNullSafe(True), "bad_value"),
    ]

    removal_flags = log.groupBy("interview_id").agg(
        F.bool_or(edit_kind.eqNullSafe("remove")).alias("removed")
    )
    delivered_ids = deliveries.select("interview_id").distinct()
    matched_interviews = materialize(
        removal_flags.join(delivered_ids.hint("merge"), "interview_id")
    )
    entries = lookup_join(
        log, matched_interviews, ["interview_id"], spread_by=["log_id"]
    )
    entries = entries.withColumn("obstacle", first_match(exclusion_rules))

    valid_entries = entries.filter("obstacle IS NULL")
    latest = first_per_key(
        valid_entries,
        ["interview_id", "question"],
        F.desc("logged_at"),
        F.desc("log_id"),
    )
    entries = entries.join(
        latest.selectExpr("log_id", "'applied' AS effect").hint("merge"),
        "log_id",
        "left",
    )
    return entries.select(
        *log.columns,
        F.coalesce("obstacle", "effect", F.lit("superseded")).alias("outcome"),
    )


def apply_log_entries(interviews: DataFrame, classified_log: DataFrame) -> DataFrame:
    """Apply the accepted edits and drop removed interviews, preserving the schema."""
    questionnaire = Questionnaire(interviews.schema)
    positions = {
        name: position for position, name in enumerate(questionnaire.answers, start=1)
    }

    def build_edit_expr(name: str) -> str:
        if name not in positions:
            return quoted(name)
        new_value = f"CAST(edits[{positions[name]}] AS {questionnaire.types[name].simpleString()})"
        return f"IF(array_contains(edited, {positions[name]}), {new_value}, {quoted(name)}) AS {quoted(name)}"

    candidates, unaffected = split_by_bloom_filter(
        interviews,
        classified_log.filter(F.col("outcome").isin(*EFFECTIVE_OUTCOMES)),
        ["interview_id"],
    )
    joined = candidates.join(
        _edits_per_interview(classified_log, questionnaire).hint("merge"),
        "interview_id",
        "left",
    )
    return unaffected.union(
        joined.filter("removed IS NOT TRUE").selectExpr(
            *map(build_edit_expr, interviews.columns)
        )
    )


def build_cleaning_audit(deliveries: DataFrame, classified_log: DataFrame) -> DataFrame:
    """Return each entry's outcome, with the old (latest revision) and new values for applied numeric edits."""
    questionnaire = Questionnaire(deliveries.schema)
    numeric_entries = classified_log.withColumn(
        "slot", _question_number(questionnaire.numbers)
    ).filter("outcome = 'applied' AND slot > 0")
    edits = numeric_entries.select(
        "interview_id",
        "log_id",
        "slot",
        _new_value().cast("double").alias("new_number"),
    )
    # Deduplicate before joining: an interview can have any number of deliveries, but at most one applied entry per answer.
    answers = F.array(*questionnaire.numbers).cast("array<double>").alias("numbers")
    candidates, _ = split_by_bloom_filter(deliveries, edits, ["interview_id"])
    latest = latest_revisions(candidates.select("interview_id", "revision", answers))
    old_number = nan_to_null(F.element_at("numbers", F.col("slot"))).alias("old_number")
    # Force a sort-merge join: Spark estimates an array's size as one element and would otherwise broadcast the answers.
    changes = edits.join(latest.hint("merge"), "interview_id").select(
        "log_id", old_number, "new_number"
    )
    return classified_log.select("log_id", "interview_id", "outcome").join(
        changes.hint("merge"), "log_id", "left"
    )


def cleaning_log_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish ``cleaned_interviews`` and ``quarantined_entries``, and return an audit row for each log entry."""
    deliveries = read_interviews(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    classified_log = materialize(
        classify_log_entries(read_table(spark, data_dir, "cleaning_log"), deliveries)
    )
    write_table(
        apply_log_entries(latest_revisions(deliveries), classified_log),
        folder,
        "cleaned_interviews",
    )
    write_table(
        classified_log.filter(F.col("outcome").isin(*QUARANTINED_OUTCOMES)),
        folder,
        "quarantined_entries",
    )
    return build_cleaning_audit(deliveries, classified_log)


def cleaned_market_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the cleaned survey, add each market's pre-cleaning ``raw_total``, and publish ``cleaned_scores`` as CSV."""
    deliveries = read_interviews(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    with sized_for(deliveries):
        classified_log = materialize(
            classify_log_entries(
                read_table(spark, data_dir, "cleaning_log"), deliveries
            )
        )
        cleaned = apply_log_entries(latest_revisions(deliveries), classified_log)
        raw_totals = score_markets(deliveries).select(
            *MARKET_KEYS, F.col(TOTAL_COLUMN).alias("raw_total")
        )
        scores = materialize(
            null_safe_join(
                score_markets_single_pass(cleaned), raw_totals, MARKET_KEYS, "left"
            )
        )
    write_scores_csv(scores, folder, "cleaned_scores")
    return scores


def _question_number(columns: list[str]) -> Column:
    """Return the 1-based position of an entry's question in ``columns``, or 0 if it is not found."""
    return F.zeroifnull(
        F.array_position(string_array(columns), F.col("question"))
    ).cast("int")


def _new_value() -> Column:
    return F.when(F.col("edit_kind") == "change", F.col("new_value"))


def _edits_per_interview(
    classified_log: DataFrame, questionnaire: Questionnaire
) -> DataFrame:
    """Return each interview's removal flag and a map of question number to new value (at most one per answer)."""
    outcome = F.col("outcome")
    edit = F.when(
        outcome == "applied",
        F.struct(_question_number(questionnaire.answers), _new_value()),
    )
    by_interview = classified_log.filter(outcome.isin(*EFFECTIVE_OUTCOMES)).groupBy(
        "interview_id"
    )
    return by_interview.agg(
        F.bool_or(outcome == "removed").alias("removed"),
        F.map_from_entries(F.collect_list(edit)).alias("edits"),
    ).withColumn("edited", F.map_keys("edits"))
