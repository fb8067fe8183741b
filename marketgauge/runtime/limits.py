"""Size thresholds at which operators switch strategy. They affect how a result is computed, never the result itself.

Each can be overridden in the session config, for example with ``spark.marketgauge.maxGroupRows``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame

SETTING_PREFIX = "spark.marketgauge."


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the DataFrame's session, or the default."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum rows of a single group per task; larger groups are split.
MAX_GROUP_ROWS = Limit(SETTING_PREFIX + "maxGroupRows", 20_000)
# Maximum interview-sized rows that one task sorts; larger inputs get more tasks.
MAX_TASK_ROWS = Limit(SETTING_PREFIX + "maxTaskRows", 200_000)
# Maximum size of a broadcast table, measured as text.
MAX_BROADCAST_BYTES = Limit(SETTING_PREFIX + "maxBroadcastBytes", 32 * 1024 * 1024)
# Maximum rows on each side of a pairwise comparison tile.
MAX_TILE_ROWS = Limit(SETTING_PREFIX + "maxTileRows", 64)


def get_compute_partition_count(df: DataFrame) -> int:
    """Return the partition count for a compute-heavy step, which adaptive execution would coalesce too far."""
    spark = df.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def estimate_sort_partitions(df: DataFrame, weight: float = 1) -> int:
    """Estimate the partitions needed to sort in memory if each row grows to the size of ``weight`` interviews.

    Triggers a count of the DataFrame.
    """
    return max(
        get_compute_partition_count(df),
        math.ceil(df.count() * weight / MAX_TASK_ROWS.of(df)),
    )


def estimate_partitions_for_rows(df: DataFrame, n_rows: float) -> int:
    """Estimate the partitions needed to fit ``n_rows`` interview-sized rows in memory, as a multiple of the core count."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(n_rows / MAX_TASK_ROWS.of(df) / cores))
