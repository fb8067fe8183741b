"""Write many SVG files from one DataFrame of elements, without ever holding a whole drawing in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.functions import svg
from marketgauge.operators.joins import lookup_join
from marketgauge.runtime.files import Folder
from marketgauge.runtime.limits import MAX_GROUP_ROWS, get_compute_partition_count
from marketgauge.runtime.workspace import scratch_tables
from marketgauge.sources.mounted_files import write_mounted_files

# Only Spark's CSV writer supports a custom file extension. With these options, it writes lines verbatim.
SVG_WRITE_OPTIONS = {"extension": "svg", "sep": "\t", "quote": "", "escape": ""}


def write_drawings(
    elements: DataFrame, keys: Sequence[str], folder: Folder, n_tasks: int | None = None
) -> None:
    """Write one SVG file per value of ``keys`` to ``key=value`` partition folders, with ``markup`` sorted by ``depth``."""
    elements = elements.repartition(
        n_tasks or get_compute_partition_count(elements), *keys
    )
    lines = elements.sortWithinPartitions(*keys, "depth", "markup").select(
        *keys, "markup"
    )
    if folder.mounted_path():
        write_mounted_files(lines, folder, "drawing.svg")
    else:
        lines.write.partitionBy(*keys).options(
            **SVG_WRITE_OPTIONS, maxRecordsPerFile=0, compression="none"
        ).csv(str(folder))


def write_overlays(
    elements: DataFrame, keys: Sequence[str], folder: Folder, start_tag: str
) -> DataFrame:
    """Like ``write_drawings``, but for drawings of any size: each depth is hash-partitioned into transparent overlays.

    Elements are deduplicated, and no file holds many more than ``MAX_GROUP_ROWS`` of them. Returns each ``file`` path
    relative to the folder, with its ``keys`` as strings and its ``depth``. Stack the files by depth to get the drawing.
    """
    layer_keys = [*keys, "layer"]
    overlay_keys = [*keys, "layer", "part"]
    with scratch_tables(elements.sparkSession) as save:
        elements = save(
            elements.select(*keys, F.col("depth").alias("layer"), "markup").distinct()
        )
        part_counts = save(
            elements.groupBy(*layer_keys).agg(
                F.ceil(F.count("*") / MAX_GROUP_ROWS.of(elements)).alias("n_parts")
            )
        )
        bucketed = lookup_join(
            elements, part_counts, layer_keys, ["markup"]
        ).withColumn("part", F.pmod(F.xxhash64("markup"), "n_parts"))
        files = part_counts.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
        )
        tags = files.select(
            *overlay_keys,
            F.stack(*map(F.lit, (2, -1, start_tag, 1, svg.END))).alias(
                "depth", "markup"
            ),
        )
        write_drawings(
            tags.union(bucketed.select(*overlay_keys, F.lit(0), "markup")),
            overlay_keys,
            folder,
        )

    pattern = "(" + "".join(f"{key}=([^/]+)/" for key in overlay_keys) + "[^/]+)$"
    path_columns = [
        F.regexp_extract("path", pattern, i).alias(name)
        for i, name in enumerate(["file", *keys, "depth"], 1)
    ]
    return (
        _list_files(folder)
        .select(path_columns)
        .withColumn("depth", F.col("depth").cast("int"))
    )


def list_drawing_files(folder: Folder, key: str) -> DataFrame:
    """List the integer ``key`` and relative ``file`` path of each drawing in a folder, without opening any files."""
    pattern = f"({key}=(-?[0-9]+)/[^/]+)$"
    return _list_files(folder).select(
        F.regexp_extract("path", pattern, 2).cast("long").alias(key),
        F.regexp_extract("path", pattern, 1).alias("file"),
    )


def _list_files(folder: Folder) -> DataFrame:
    return (
        folder.spark.read.format("binaryFile")
        .options(recursiveFileLookup=True)
        .load(str(folder))
    )
