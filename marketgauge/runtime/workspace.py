"""Store intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from threading import Lock
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketgauge.runtime.files import Folder, make_unique_name
from marketgauge.schemas import as_schema

MAX_COLLECTED_ROWS = 100_000
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class TableWriter(Protocol):
    """Writes a DataFrame as an optionally partitioned table and returns a DataFrame that reads it back."""

    def __call__(
        self, frame: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame: ...


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="marketgauge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def resolve_output_folder(spark: SparkSession, output_path: str | None) -> Folder:
    """Return the folder at ``output_path`` if given, otherwise a new one under the checkpoint folder."""
    return (
        Folder(spark, output_path)
        if output_path
        else get_checkpoint_folder(spark) / make_unique_name("output")
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def save_step(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame by writing it to Parquet and reading it back.

    A checkpoint, as used by ``materialize``, retains Spark's size estimate, which repeated joins grow exponentially
    until planning stalls. A Parquet table reports its actual size.
    """
    return _save_table(get_checkpoint_folder(frame.sparkSession), frame, partition_by)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[TableWriter]:
    """Yield a writer like ``save_step`` whose tables are deleted when the block exits."""
    with get_checkpoint_folder(spark).scratch() as folder:
        yield partial(_save_table, folder)


@contextmanager
def loop_tables(spark: SparkSession) -> Iterator[TableWriter]:
    """Like ``scratch_tables``, but for iterative steps: each table is deleted once the next one is written."""
    with ExitStack() as cleanup_stack:

        def save(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
            with cleanup_stack.pop_all():
                return cleanup_stack.enter_context(scratch_tables(spark))(
                    frame, partition_by
                )

        yield save


class _WriteConfigOverride:
    """Overrides a session config value for as long as any thread is writing a table that needs it."""

    def __init__(self, name: str, value: str) -> None:
        self._name, self._value = name, value
        self._lock = Lock()
        self._writers = Counter()
        self._before = {}

    @contextmanager
    def during_write(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            self._before.setdefault(spark, spark.conf.get(self._name))
            spark.conf.set(self._name, self._value)
            self._writers[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._writers -= Counter([spark])
                if spark not in self._writers:
                    spark.conf.set(self._name, self._before.pop(spark))


class _ShuffleCleanupOverride(_WriteConfigOverride):
    def __init__(self) -> None:
        super().__init__(SHUFFLE_CLEANUP_KEY, "true")


_SHUFFLE_CLEANUP = _ShuffleCleanupOverride()
# For tables with few partitions: each task keeps one file open per partition instead of sorting its rows by partition.
CONCURRENT_WRITERS_OVERRIDE = _WriteConfigOverride(
    "spark.sql.maxConcurrentOutputFileWriters", "16"
)


def _save_table(
    folder: Folder, frame: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back. Upstream shuffle files are no longer needed, so they are freed eagerly."""
    spark = frame.sparkSession
    path = str(folder / make_unique_name("step"))
    with _SHUFFLE_CLEANUP.during_write(spark):
        frame.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


def collect_bounded(frame: DataFrame, description: str) -> list[Row]:
    """Collect a table that does not grow with the data, such as settings. Raise if it exceeds ``MAX_COLLECTED_ROWS``."""
    rows = frame.take(MAX_COLLECTED_ROWS + 1)
    if len(rows) > MAX_COLLECTED_ROWS:
        raise ValueError(
            f"{description} should be a small table, but has over {MAX_COLLECTED_ROWS} rows"
        )
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few rows. Using Arrow gives Spark size statistics and avoids Python workers."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
