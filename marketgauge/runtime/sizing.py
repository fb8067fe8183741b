"""Scale partition counts with survey size to bound the data per task and avoid spills.

Spark sizes tasks by compressed bytes, and survey answers compress very well. Adaptive execution coalesces the
session's shuffle partitions but never adds any.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from marketgauge.runtime.limits import estimate_partitions_for_rows

SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
SHUFFLE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


class _PartitionRequests:
    """Tracks the partition counts requested by a session's running jobs, along with its original config."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.counts = spark, []
        self._own = {
            key: spark.conf.get(key, None)
            for key in (SCAN_PARTITIONS_KEY, SHUFFLE_PARTITIONS_KEY)
        }

    def apply(self) -> None:
        conf = self.spark.conf
        cores = self.spark.sparkContext.defaultParallelism
        max_requested = max(self.counts, default=0)
        defaults = {
            SCAN_PARTITIONS_KEY: cores,
            SHUFFLE_PARTITIONS_KEY: conf.get("spark.sql.shuffle.partitions"),
        }
        for key, original in self._own.items():
            value = (
                max_requested
                if max_requested > int(original or defaults[key])
                else original
            )
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


_LOCK = Lock()
_PARTITION_REQUESTS: dict[SparkSession, _PartitionRequests] = {}


@contextmanager
def sized_for(frame: DataFrame, n_rows: float | None = None) -> Iterator[None]:
    """Raise scan and shuffle partition counts within this block to fit ``n_rows`` (default: the DataFrame's count).

    Session config values are never lowered, and are restored when the last active block across all threads exits.
    """
    spark = frame.sparkSession
    n_partitions = estimate_partitions_for_rows(
        frame, frame.count() if n_rows is None else n_rows
    )
    with _LOCK:
        requests = _PARTITION_REQUESTS.setdefault(spark, _PartitionRequests(spark))
        requests.counts.append(n_partitions)
        requests.apply()
    try:
        yield
    finally:
        with _LOCK:
            requests.counts.remove(n_partitions)
            if not requests.counts:
                del _PARTITION_REQUESTS[spark]
            requests.apply()
