"""Streaming jobs for fieldwork monitoring: daily intake, shortage alerts and enumerator work sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import row_count
from marketgauge.functions.columns import as_column, alias_columns, string_array
from marketgauge.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    is_rushed,
    micros_between,
    periods_since_epoch,
    utc_date,
)
from marketgauge.operators.summaries import Measure, summarise
from marketgauge.runtime.files import Folder
from marketgauge.runtime.workspace import resolve_output_folder
from marketgauge.schemas import COUNTY_KEYS
from marketgauge.sources.ledger import BatchTable, KeyedTable, ranges_around
from marketgauge.streaming.job import (
    STANDARD_SURVEY,
    AggregationJob,
    StreamSource,
    StreamJob,
    Survey,
)
from marketgauge.streaming.repeats import (
    get_complete_first_revisions,
    deduplicate_deliveries,
)

LATE_DATA_THRESHOLD = 72 * MICROS_PER_HOUR
SESSION_GAP = 90 * MICROS_PER_MINUTE
MIN_ALERT_ANSWERS = 5


class DailyIntake(AggregationJob):
    """Counts each interview revision once, by the date the interview ended. Late data updates past days."""

    keys = ("field_day", "state")
    columns = "field_day date, state string, n_new bigint, n_revised bigint, n_late bigint, last_received_at timestamp"

    @property
    def feeds(self) -> tuple[StreamSource, ...]:
        return (self.survey.feed("received_at", "ended_at", "state"),)

    def transform(self, deliveries: DataFrame) -> DataFrame:
        is_new = F.col("revision") == 1
        aggregations = {
            "n_new": F.count_if(is_new),
            "n_revised": F.count_if(~is_new),
            "n_late": F.count_if(
                is_new
                & (micros_between("ended_at", "received_at") > LATE_DATA_THRESHOLD)
            ),
            "last_received_at": F.max("received_at"),
        }
        return (
            deduplicate_deliveries(deliveries)
            .groupBy(utc_date("ended_at").alias("field_day"), "state")
            .agg(*alias_columns(aggregations))
        )


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count new interviews, revisions and late arrivals per day and state to monitor fieldwork."""
    return DailyIntake(resolve_output_folder(spark, output)).replay(data_dir)


class ShortageAlerts(AggregationJob):
    """Counts availability answers per county in two-week sliding windows that start every Monday.

    All alerts for a window and county are stored in one row, so an upsert removes those that no longer apply.
    """

    keys = ("window_start", *COUNTY_KEYS)
    columns = """window_start timestamp, state string, county string,
        alerts array<struct<item: string, n_answers: bigint, n_unavailable: bigint>>"""

    @property
    def feeds(self) -> tuple[StreamSource, ...]:
        return (
            self.survey.feed(
                "ended_at", *COUNTY_KEYS, *self.survey.form.availability.values()
            ),
        )

    def transform(self, deliveries: DataFrame) -> DataFrame:
        # Windows are aligned to the Unix epoch (a Thursday, UTC), so offset them by four days to start on Monday.
        sliding_window = F.window("ended_at", "14 days", "7 days", startTime="4 days")
        interviews = get_complete_first_revisions(deliveries, "ended_at").withColumn(
            "window_start", sliding_window["start"]
        )
        availability_columns = list(self.survey.form.availability.values())
        counts = {
            "n_answers": Measure(F.count, availability_columns),
            "n_unavailable": Measure(
                lambda answer: F.count_if(as_column(answer) == "unavailable"),
                availability_columns,
            ),
        }
        alerts = F.filter(
            F.arrays_zip(
                string_array(self.survey.form.availability).alias("item"), *counts
            ),
            lambda item: (item["n_answers"] >= MIN_ALERT_ANSWERS)
            & (item["n_unavailable"] * 2 > item["n_answers"]),
        )
        return summarise(interviews, self.keys, counts).select(
            *self.keys, alerts.alias("alerts")
        )

    def result(self) -> DataFrame:
        return self.table.read().select(*self.keys, F.inline("alerts"))


def stream_shortage_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise an alert when most vendors in a county report an item unavailable within a two-week sliding window."""
    return ShortageAlerts(
        resolve_output_folder(spark, output), Survey.stored_in(spark, data_dir)
    ).replay(data_dir)


def aggregate_partial_sessions(interviews: DataFrame) -> DataFrame:
    """Pre-aggregate each enumerator's interviews into ``SESSION_GAP``-wide time buckets, which cannot span sessions.

    The number of partial sessions per enumerator is bounded by the time range, regardless of interview volume.
    """
    aggregations = {
        "first_start": F.min("started_at"),
        "last_start": F.max("started_at"),
        "n_interviews": row_count(),
        "n_rushed": F.count_if(is_rushed()),
    }
    time_bucket = periods_since_epoch("started_at", SESSION_GAP).alias("period")
    return (
        interviews.groupBy("enumerator_id", time_bucket)
        .agg(*alias_columns(aggregations))
        .drop("period")
    )


def assign_session_numbers(partial_sessions: DataFrame) -> DataFrame:
    """Add a ``session`` number that increments when a row starts more than ``SESSION_GAP`` after all preceding rows."""
    window_spec = Window.partitionBy("enumerator_id").orderBy("first_start")
    max_previous_start = F.max("last_start").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_sessions = partial_sessions.withColumn(
        "opens", micros_between(max_previous_start, "first_start") > SESSION_GAP
    )
    return partial_sessions.withColumn("session", F.count_if("opens").over(window_spec))


class FieldworkSessions(StreamJob):
    """Merges new interviews into each enumerator's stored sessions, replacing sessions that are extended or merged.

    Spark's session windows are unsuitable: without a watermark they can only emit all sessions after every batch.
    """

    @property
    def feeds(self) -> tuple[StreamSource, ...]:
        return (self.survey.feed("enumerator_id", "started_at", "ended_at"),)

    def __init__(self, folder: Folder, survey: Survey = STANDARD_SURVEY) -> None:
        super().__init__(folder, survey)
        schema = """enumerator_id bigint, first_start timestamp, last_start timestamp, n_interviews bigint,
            n_rushed bigint"""
        self.pieces = BatchTable(folder / "pieces", schema)
        keys = ["enumerator_id", "first_start"]
        self.sessions = KeyedTable(
            folder / "sessions", schema, keys, sort_by="enumerator_id"
        )

    def transform(self, deliveries: DataFrame) -> DataFrame:
        return get_complete_first_revisions(deliveries, "enumerator_id", "started_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_sessions = self.pieces.append(
            aggregate_partial_sessions(batch_df), batch_id
        )
        existing_sessions = self.sessions.read(
            ranges_around(new_sessions, "enumerator_id")
        )
        existing_sessions = existing_sessions.join(
            new_sessions.select("enumerator_id").distinct(),
            "enumerator_id",
            "left_semi",
        )
        partial_sessions = existing_sessions.withColumn(
            "is_new", F.lit(False)
        ).unionByName(new_sessions.withColumn("is_new", F.lit(True)))
        aggregations = {
            "first_start": F.min("first_start"),
            "last_start": F.max("last_start"),
            "n_interviews": F.sum("n_interviews"),
            "n_rushed": F.sum("n_rushed"),
            "changed": F.bool_or("is_new"),
            "replaced": F.collect_list(
                F.when(~partial_sessions["is_new"], partial_sessions["first_start"])
            ),
        }
        merged = (
            assign_session_numbers(partial_sessions)
            .groupBy("enumerator_id", "session")
            .agg(*alias_columns(aggregations))
            .filter("changed")
        )
        replaced_keys = merged.select(
            "enumerator_id", F.explode("replaced").alias("first_start")
        )
        self.sessions.upsert(merged, batch_id, delete=replaced_keys)

    def result(self) -> DataFrame:
        return self.sessions.read()


def stream_fieldwork_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each enumerator's interviews as they arrive, to support field team supervision."""
    return FieldworkSessions(resolve_output_folder(spark, output)).replay(data_dir)
