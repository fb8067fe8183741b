"""Base classes for streaming jobs: source definitions, checkpointing, on-disk state and table replay."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from marketgauge.method.pillars import Method
from marketgauge.method.questionnaire import Questionnaire
from marketgauge.method.standard import STANDARD
from marketgauge.runtime.files import Folder, make_unique_name
from marketgauge.runtime.limits import SETTING_PREFIX
from marketgauge.runtime.workspace import CONCURRENT_WRITERS_OVERRIDE
from marketgauge.schemas import INTERVIEWS_SCHEMA, ITEMS, MARKET_KEYS, subschema
from marketgauge.sources.ledger import KeyedTable
from marketgauge.sources.tables import read_interviews, read_repartitioned

# Keep state on disk rather than on the JVM heap, and checkpoint only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSource:
    """An input stream's name and read schema. Rows with the same ``arrives_by`` key arrive in the same batch."""

    name: str
    schema: StructType
    arrives_by: tuple[str, ...]


@dataclass(frozen=True)
class Survey:
    """Country-specific configuration for a survey stream.

    ``schema`` is the interview schema with canonical key names; items are inferred from it. ``keys`` are the
    column names that incoming files use for state, county and location. ``catalog`` lists the known items.
    """

    schema: StructType = field(default_factory=lambda: INTERVIEWS_SCHEMA)
    method: Method = STANDARD
    keys: Sequence[str] = MARKET_KEYS
    catalog: Sequence[str] = ITEMS

    @classmethod
    def stored_in(cls, spark: SparkSession, data_dir: str) -> Survey:
        return cls(read_interviews(spark, data_dir).schema)

    @property
    def form(self) -> Questionnaire:
        return Questionnaire(self.schema, self.method.naming)

    def feed(self, *columns: str) -> StreamSource:
        """Return the interview source with the ID, revision and given columns, or all columns if none are given."""
        delivery_keys = ("interview_id", "revision")
        return StreamSource(
            "interviews",
            (
                subschema(self.schema, [*delivery_keys, *columns])
                if columns
                else self.schema
            ),
            delivery_keys,
        )


STANDARD_SURVEY = Survey()


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files from ``<inbox>/<source name>`` and store tables in ``folder``."""

    def __init__(self, folder: Folder, survey: Survey = STANDARD_SURVEY) -> None:
        self.folder = folder
        self.survey = survey

    @property
    @abstractmethod
    def feeds(self) -> tuple[StreamSource, ...]:
        """The streaming sources that the job reads."""

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state Spark manages. Receives one stream per source."""
        return streams[0]

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch of new or changed rows. Must be idempotent, as a batch may be retried after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored result."""

    def start(
        self,
        inbox: Folder,
        state_partitions: int | None = None,
        max_files: int | None = None,
        **trigger: object,
    ) -> StreamingQuery:
        """Start or resume the query with at most ``max_files`` per batch. ``trigger`` is passed through to Spark.

        The number of state partitions defaults to one per core and is fixed on the first run.
        """
        session = _create_stream_session(self.folder.spark, state_partitions)
        options = {
            "recursiveFileLookup": True,
            **({"maxFilesPerTrigger": max_files} if max_files else {}),
        }
        source_key_names = dict(zip(MARKET_KEYS, self.survey.keys))

        def read_stream(source: StreamSource) -> DataFrame:
            fields = [
                StructField(
                    source_key_names.get(column.name, column.name), column.dataType
                )
                for column in source.schema
            ]
            stream_df = (
                session.readStream.schema(StructType(fields))
                .options(**options)
                .parquet(str(inbox / source.name))
            )
            return stream_df.toDF(*source.schema.names)

        writer = (
            self.transform(*map(read_stream, self.feeds))
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        writer = writer.option("checkpointLocation", str(self.folder / "checkpoint"))
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, inbox: Folder) -> None:
        """Process all available data, then stop."""
        self.start(inbox, availableNow=True).awaitTermination()

    def replay(self, data_dir: str, n_batches: int = 3) -> DataFrame:
        """Replay stored tables through the job in several out-of-order batches and return its result.

        Use this to backfill a new job. The query stops after each batch, and an interrupted replay resumes
        where it left off.
        """
        inbox = self.folder / "inbox"
        for _ in self._deliver(data_dir, inbox, n_batches):
            self.catch_up(inbox)
        return self.result()

    def _deliver(self, data_dir: str, inbox: Folder, n_batches: int) -> Iterator[None]:
        staging_dir = self.folder / "waiting"
        for source in self.feeds:
            (inbox / source.name).create()
            if not (staging_dir / source.name).exists():
                df = read_repartitioned(
                    self.folder.spark, data_dir, source.name
                ).select(*source.schema.names)
                temp_dir = staging_dir / make_unique_name("_draft")
                batch_expr = F.pmod(F.xxhash64(*source.arrives_by), n_batches)
                with CONCURRENT_WRITERS_OVERRIDE.during_write(df.sparkSession):
                    df.withColumn("batch", batch_expr).write.partitionBy(
                        "batch"
                    ).parquet(str(temp_dir))
                temp_dir.move_to(staging_dir / source.name)
        for batch_index in range(n_batches):
            for source in self.feeds:
                partition_path = f"{source.name}/batch={batch_index}"
                if (staging_dir / partition_path).exists():
                    (staging_dir / partition_path).move_to(inbox / partition_path)
            yield


class AggregationJob(StreamJob):
    """Base class for jobs with a single streaming aggregation. Each batch upserts the groups it changed."""

    keys: tuple[str, ...]
    columns: str

    def __init__(self, folder: Folder, survey: Survey = STANDARD_SURVEY) -> None:
        super().__init__(folder, survey)
        self.table = KeyedTable(folder / "table", self.columns, self.keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def _create_stream_session(
    spark: SparkSession, state_partitions: int | None
) -> SparkSession:
    """Create an isolated session with the caller's config, so that streaming settings do not affect other jobs."""
    session = spark.newSession()
    caller_overrides = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for name, value in (STATE_STORE_CONFIG | caller_overrides).items():
        if session.conf.isModifiable(name) or name.startswith(SETTING_PREFIX):
            session.conf.set(name, value)
    session.conf.set(
        "spark.sql.shuffle.partitions",
        state_partitions or spark.sparkContext.defaultParallelism,
    )
    return session
