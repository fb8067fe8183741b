"""Read text files with line numbers, so that order-dependent processing can still run in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import row_count
from marketgauge.operators.joins import lookup_join
from marketgauge.runtime.workspace import materialize, save_step


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under a path as rows of ``file``, zero-based ``line_no`` and ``raw_line``.

    Large files are read in splits. Lines are numbered within each split, then offset by the line count of earlier splits.
    """
    split_keys = ["file", "piece"]
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS piece",
        "value AS raw_line",
    )
    lines = save_step(lines.withColumn("serial", F.monotonically_increasing_id()))
    split_stats = lines.groupBy(*split_keys).agg(
        F.min("serial").alias("first"), row_count().alias("n")
    )
    lines_before = F.sum("n").over(Window.partitionBy("file").orderBy("piece")) - F.col(
        "n"
    )
    offsets = materialize(
        split_stats.select(*split_keys, (lines_before - F.col("first")).alias("shift"))
    )
    return lookup_join(lines, offsets, split_keys, ["serial"]).selectExpr(
        "file", "serial + shift AS line_no", "raw_line"
    )
