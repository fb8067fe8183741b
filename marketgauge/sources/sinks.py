"""Publish results under fixed names in an output folder.

Each result is written to a staging path and renamed into place, so published output is complete and a failed
run leaves the previous result readable. The replaced result is backed up under ``_replaced``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from marketgauge.runtime.files import Folder, make_unique_name
from marketgauge.runtime.limits import get_compute_partition_count
from marketgauge.schemas import MARKET_KEYS

SCORE_CSV_OPTIONS = {
    "header": True,
    "nullValue": "NA",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def order_by_market(scores: DataFrame, keys: Sequence[str] = MARKET_KEYS) -> DataFrame:
    """Sort by ``keys`` in code-point order, nulls last."""
    return scores.orderBy(*[F.asc_nulls_last(key) for key in keys])


def write_table(
    df: DataFrame,
    folder: Folder,
    name: str,
    partition_by: Sequence[str] = (),
    merge: bool = False,
) -> DataFrame:
    """Publish a Parquet table and read it back, so that downstream steps do not recompute it.

    With ``merge``, only partitions present in ``df`` are overwritten. Each partition is then renamed
    individually, which suits low-cardinality partition columns such as survey round or map layer.
    """
    publish(
        df.write.format("parquet").partitionBy(*partition_by),
        folder,
        name,
        by_partition=merge,
    )
    return (
        folder.spark.read.schema(df.schema)
        .parquet(str(folder / name))
        .select(*df.columns)
    )


def write_scores_csv(
    scores: DataFrame,
    folder: Folder,
    name: str,
    keys: Sequence[str] = MARKET_KEYS,
    split_by: str | None = None,
) -> None:
    """Publish scores as CSV with a header and ``NA`` for null, sorted by market across the part files.

    With ``split_by``, the output is partitioned by that column. Either way, a single rename replaces the whole output.
    """
    if split_by:
        # Writing many small files costs more than their size suggests, so set the partition count explicitly.
        sort_order = [F.asc_nulls_last(key) for key in (split_by, *keys)]
        writer = (
            scores.repartitionByRange(get_compute_partition_count(scores), *sort_order)
            .sortWithinPartitions(split_by, *sort_order[1:])
            .write
        )
        writer = writer.partitionBy(split_by)
    else:
        writer = order_by_market(scores, keys).write
    publish(writer.format("csv").options(**SCORE_CSV_OPTIONS), folder, name)


def publish(
    writer: DataFrameWriter, folder: Folder, name: str, by_partition: bool = False
) -> None:
    """Write to a staging path and publish the output as ``name``, either whole or partition by partition."""
    with publishing(folder, name, by_partition) as staged:
        writer.save(str(staged))


@contextmanager
def publishing(
    folder: Folder, name: str, by_partition: bool = False
) -> Iterator[Folder]:
    """Yield a staging folder and publish its contents as ``name`` if the block exits without an error."""
    attempt_id = make_unique_name(name)
    staged = folder / "_staged" / attempt_id
    target = folder / name
    backup = folder / "_replaced" / attempt_id
    yield staged
    if by_partition and target.exists():
        for partition in staged.names():
            _replace_with_staged(
                staged / partition, target / partition, backup / partition
            )
    else:
        _replace_with_staged(staged, target, backup)


def _replace_with_staged(staged: Folder, target: Folder, backup: Folder) -> None:
    if target.exists():
        target.move_to(backup)
    staged.move_to(target)
