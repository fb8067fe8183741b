"""Streaming ingestion of uploaded files, interview revisions and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import group_median, row_count
from marketgauge.functions.columns import alias_columns, string_array
from marketgauge.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
    periods_since_epoch,
)
from marketgauge.operators.joins import lookup_join, salted_join
from marketgauge.operators.revisions import latest_revisions
from marketgauge.operators.running import max_after, max_before, with_running_aggregates
from marketgauge.operators.summaries import Measure, summarise
from marketgauge.runtime.files import Folder
from marketgauge.runtime.workspace import (
    collect_bounded,
    materialize,
    resolve_output_folder,
    get_checkpoint_folder,
)
from marketgauge.schemas import (
    CLEANING_LOG_SCHEMA,
    MARKET_KEYS,
    ROUND_COLUMN,
    UPLOAD_LINES_SCHEMA,
    subschema,
)
from marketgauge.sources.ledger import BatchTable, KeyedTable, ranges_around
from marketgauge.sources.tables import read_table
from marketgauge.sources.uploads import (
    ITEM_MEASURES_SCHEMA,
    MEASURE_TYPES,
    UploadStore,
    classify_lines,
    extract_item_measures,
)
from marketgauge.streaming.job import STANDARD_SURVEY, StreamSource, StreamJob, Survey

UPLOADS_SOURCE = StreamSource(
    "survey_csv_lines", UPLOAD_LINES_SCHEMA, arrives_by=("upload_id",)
)
CLEANING_LOG_SOURCE = StreamSource(
    "cleaning_log",
    subschema(CLEANING_LOG_SCHEMA, ["log_id", "interview_id", "logged_at"]),
    ("log_id",),
)
ANSWER_COUNTS = dict(
    zip(("n_availability", "n_prices", "n_stock", "n_restock"), MEASURE_TYPES)
)


class UploadStream(StreamJob):
    """Ingests survey files as they arrive. The store skips existing uploads, so batch retries are idempotent."""

    feeds = (UPLOADS_SOURCE,)

    def __init__(self, folder: Folder, survey: Survey = STANDARD_SURVEY) -> None:
        super().__init__(folder, survey)
        # Batches are checkpointed, so fail fast if the session has no checkpoint directory.
        get_checkpoint_folder(folder.spark)
        self.uploads = UploadStore(folder / "uploads")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        classified = classify_lines(
            batch_df, self.survey.keys, self.survey.method.naming
        )
        self.uploads.add(materialize(classified.drop("goods", "prices", "asked")))

    def result(self) -> DataFrame:
        return self.uploads.read("tally")


def stream_csv_uploads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest survey files as a stream and return the accepted and rejected record counts per upload."""
    return UploadStream(resolve_output_folder(spark, output)).replay(data_dir)


class ItemRegister(StreamJob):
    """Maintains all item ``measures`` in long format and a ``register`` of the items in each upload's header."""

    feeds = (UPLOADS_SOURCE,)

    def __init__(self, folder: Folder, survey: Survey = STANDARD_SURVEY) -> None:
        super().__init__(folder, survey)
        get_checkpoint_folder(folder.spark)
        count_fields = ", ".join(f"{name} bigint" for name in ANSWER_COUNTS)
        register_schema = f"upload_id bigint, item string, in_catalog boolean, {count_fields}, median_price double"
        self.measures = BatchTable(
            folder / "measures", ITEM_MEASURES_SCHEMA, sort_by="item"
        )
        self.register = BatchTable(
            folder / "register", register_schema, sort_by="upload_id"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        classified = classify_lines(
            batch_df, self.survey.keys, self.survey.method.naming
        )
        measures = self.measures.append(extract_item_measures(classified), batch_id)
        aggregations = {
            name: Measure(F.count, role) for name, role in ANSWER_COUNTS.items()
        }
        aggregations["median_price"] = Measure(group_median, "price")
        item_stats = summarise(measures, ["upload_id", "item"], aggregations)

        header_items = classified.filter("line_no = 0").select(
            "upload_id", F.inline("asked")
        )
        output_columns = {
            name: F.when(F.isnotnull(role), F.zeroifnull(name))
            for name, role in ANSWER_COUNTS.items()
        }
        output_columns["in_catalog"] = F.array_contains(
            string_array(self.survey.catalog), F.col("item")
        )
        items = header_items.join(item_stats, ["upload_id", "item"], "left")
        self.register.append(
            items.select(
                "upload_id", "item", *alias_columns(output_columns), "median_price"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.register.read()


def stream_item_register(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a register of the items in each incoming survey file, including items not in the catalog."""
    catalog = [
        row.item
        for row in collect_bounded(
            read_table(spark, data_dir, "item_catalog"), "the item catalog"
        )
    ]
    return ItemRegister(
        resolve_output_folder(spark, output), Survey(catalog=catalog)
    ).replay(data_dir)


class LatestInterviews(StreamJob):
    """Upserts the full record of each interview's highest revision into ``current`` and logs all arrival metadata."""

    @property
    def feeds(self) -> tuple[StreamSource, ...]:
        return (self.survey.feed(),)

    def __init__(self, folder: Folder, survey: Survey = STANDARD_SURVEY) -> None:
        super().__init__(folder, survey)
        self.current = KeyedTable(
            folder / "interviews", survey.schema, ["interview_id"], version="revision"
        )
        self.arrivals = BatchTable(
            folder / "arrivals", survey.feed("received_at").schema
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.arrivals.append(batch_df, batch_id)
        self.current.upsert(latest_revisions(batch_df), batch_id)

    def result(self) -> DataFrame:
        revision_stats = self.arrivals.read().distinct().groupBy("interview_id")
        revision_stats = revision_stats.agg(
            row_count().cast("int").alias("n_revisions"),
            F.min("received_at").alias("first_received_at"),
        )
        current = self.current.read().select(
            "interview_id", "revision", ROUND_COLUMN, "received_at", *MARKET_KEYS
        )
        return current.join(revision_stats, "interview_id")


def stream_latest_interviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each interview's latest revision, handling duplicate and out-of-order deliveries."""
    return LatestInterviews(
        resolve_output_folder(spark, output), Survey.stored_in(spark, data_dir)
    ).replay(data_dir)


def match_corrections(events: DataFrame) -> DataFrame:
    """Match each log entry to the highest revision received as of its timestamp, and flag whether a higher one exists.

    Each event has an ``interview_id``, a timestamp ``at``, and either a ``revision`` or a ``log_id``. Running
    aggregates over an interview's time-ordered events avoid a many-to-many join of log entries and revisions.
    """
    timeline = events.selectExpr(
        "interview_id", "at", "isnull(revision) AS is_entry", "revision"
    ).distinct()
    revision_struct = F.when(F.isnotnull("revision"), F.struct("revision", "at"))
    aggregations = {
        "seen": max_before(revision_struct),
        "highest_later": max_after("revision"),
    }
    timeline = with_running_aggregates(
        timeline,
        ["interview_id"],
        ["at", "is_entry"],
        periods_since_epoch("at", MICROS_PER_HOUR),
        aggregations,
    )
    as_of_revisions = timeline.filter("is_entry").select(
        "interview_id", "at", *aggregations
    )

    log_entries = events.filter("log_id IS NOT NULL").select(
        "log_id", "interview_id", "at"
    )
    return salted_join(
        log_entries, as_of_revisions, ["interview_id", "at"], spread_by=["log_id"]
    ).select(
        "log_id",
        "interview_id",
        F.col("seen.revision").alias("seen_revision"),
        F.floor(micros_between("seen.at", "at") / MICROS_PER_SECOND).alias(
            "wait_seconds"
        ),
        F.expr("(highest_later > seen.revision) IS TRUE AS overtaken"),
    )


class CorrectionMatches(StreamJob):
    """Stores events from both streams and recomputes an interview's matches whenever either has a new event for it."""

    @property
    def feeds(self) -> tuple[StreamSource, ...]:
        return self.survey.feed("received_at"), CLEANING_LOG_SOURCE

    def __init__(self, folder: Folder, survey: Survey = STANDARD_SURVEY) -> None:
        super().__init__(folder, survey)
        event_schema = "interview_id bigint, at timestamp, revision int, log_id bigint"
        self.events = BatchTable(
            folder / "events",
            event_schema,
            sort_by="interview_id",
            reduce=lambda df: df.distinct(),
        )
        match_schema = "log_id bigint, interview_id bigint, seen_revision int, wait_seconds bigint, overtaken boolean"
        self.matches = KeyedTable(folder / "matches", match_schema, ["log_id"])

    def transform(self, deliveries: DataFrame, cleaning_log: DataFrame) -> DataFrame:
        log_entries = cleaning_log.withColumnRenamed("logged_at", "at")
        return deliveries.withColumnRenamed("received_at", "at").unionByName(
            log_entries, allowMissingColumns=True
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self.events.append(batch_df.distinct(), batch_id)
        events = self.events.read().filter(ranges_around(new_events, "interview_id"))
        logged_ids = (
            events.filter("log_id IS NOT NULL").select("interview_id").distinct()
        )
        affected_ids = materialize(
            logged_ids.join(
                new_events.select("interview_id").distinct(), "interview_id"
            )
        )
        affected_events = lookup_join(
            events,
            affected_ids,
            ["interview_id"],
            spread_by=["log_id", "revision"],
            how="inner",
        )
        self.matches.upsert(
            match_corrections(
                affected_events.unionByName(new_events.filter("interview_id IS NULL"))
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.matches.read()


def stream_correction_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match incoming corrections to the interview revision they were written for, and flag superseded ones."""
    return CorrectionMatches(resolve_output_folder(spark, output)).replay(data_dir)
