"""Pairwise comparison of hash bucket members within tasks, for buckets of any size.

Each bucket is split into blocks, and a *tile* pairs a block with itself or another block. Tiles are distributed across
the cluster and compared as matrices, so candidate pairs are never materialised as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.llm.arrays import (
    balanced_ranges,
    lengths_to_offsets,
    segment_positions,
)
from marketgauge.operators.joins import lookup_join, salted_join
from marketgauge.runtime.batches import (
    Batches,
    find_group_offsets,
    align_batches_to_groups,
)
from marketgauge.runtime.limits import get_compute_partition_count
from marketgauge.runtime.workspace import TableWriter

# Number of pairs filtered at a time, sized to fit in the CPU cache.
CACHED_PAIRS = 1 << 15

Tile = tuple[slice, slice]
# Takes a batch and row pairs as two index arrays, and returns the pairs that may match.
PairFilter = Callable[
    [pa.RecordBatch, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def assign_tiles(
    members: DataFrame,
    bucket_cols: Sequence[str],
    id_col: str,
    block_rows: int,
    save: TableWriter,
    group: str | None = None,
) -> DataFrame:
    """Replicate each row of ``members`` once per tile it belongs to, adding ``tile`` and ``side`` columns.

    Members of the same ``group`` need not be compared. A bucket with a single group produces no rows, and the blocks
    of a bucket's largest group are paired only with the other blocks, so a very large known group has linear cost.
    If a ``weight`` column is present, each member counts as that many rows, which keeps blocks of large members small.
    """
    n_rows = F.sum("weight") if "weight" in members.columns else F.count("*")
    if group:
        group_sizes = members.groupBy(*bucket_cols, group).agg(n_rows.alias("count"))
        largest_group_aggs = [
            F.max("count").alias("n_main"),
            F.max_by(group, "count").alias("main"),
        ]
        bucket_sizes = group_sizes.groupBy(*bucket_cols).agg(
            F.sum("count").alias("n"), *largest_group_aggs
        )
    else:
        bucket_sizes = members.groupBy(*bucket_cols).agg(
            n_rows.alias("n"), F.lit(1).alias("n_main")
        )
    with_sizes = salted_join(
        members, save(bucket_sizes.filter("n > n_main")), bucket_cols, [id_col], "inner"
    )

    n_isolated = F.when(F.col("n_main") > block_rows, F.col("n_main")).otherwise(0)
    is_isolated = (
        (n_isolated > 0) & (F.col(group) == F.col("main")) if group else F.lit(False)
    )
    n_mixed_blocks = F.ceil((F.col("n") - n_isolated) / block_rows)
    n_main_blocks = F.ceil(n_isolated / block_rows)
    id_hash = F.xxhash64(id_col)
    block = F.when(
        is_isolated, n_mixed_blocks + F.pmod(id_hash, n_main_blocks)
    ).otherwise(F.pmod(id_hash, n_mixed_blocks))
    return _explode_to_tiles(
        with_sizes,
        members.columns,
        block,
        n_mixed_blocks + F.when(is_isolated, 0).otherwise(n_main_blocks),
    )


def assign_tiles_keep_singletons(
    members: DataFrame,
    bucket_cols: Sequence[str],
    id_col: str,
    block_rows: int,
    save: TableWriter,
) -> DataFrame:
    """Like ``assign_tiles``, but keep every bucket and look up only oversized ones. Use when singletons are rare."""
    oversized_buckets = save(
        members.groupBy(*bucket_cols)
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") > block_rows)
    )
    n_blocks = F.ceil(F.coalesce("n", F.lit(1)) / block_rows)
    with_sizes = lookup_join(members, oversized_buckets, bucket_cols, [id_col])
    return _explode_to_tiles(
        with_sizes, members.columns, F.pmod(F.xxhash64(id_col), n_blocks), n_blocks
    )


def _explode_to_tiles(
    df: DataFrame, columns: Sequence[str], block: Column, n_partners: Column
) -> DataFrame:
    partner = F.explode(F.sequence(F.lit(0), n_partners - 1))
    return df.select(
        *columns, block.alias("block"), partner.alias("partner")
    ).selectExpr(
        *columns,
        "shiftleft(least(block, partner), 32) + greatest(block, partner) AS tile",
        "int(block > partner) AS side",
    )


def filter_tiles(
    tiled_df: DataFrame, bucket_cols: Sequence[str], pair_filter: PairFilter
) -> DataFrame:
    """Keep rows that pass ``pair_filter`` with any partner in their tile. Small tiles are filtered in bulk."""
    keys = [*bucket_cols, "tile"]

    def filter_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, keys):
            has_partner = np.zeros(len(batch), bool)
            for pairs in _iter_row_pairs(batch, keys):
                has_partner[np.concatenate(pair_filter(batch, *pairs))] = True
            yield batch.filter(has_partner)

    return _repartition_by_tile(tiled_df, keys).mapInArrow(
        filter_batches, tiled_df.schema
    )


def compare_tiles(
    tiled_df: DataFrame,
    bucket_cols: Sequence[str],
    compare: Callable[
        [pa.RecordBatch, Iterator[Tile]], Iterator[dict[str, np.ndarray]]
    ],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles and return the columns it yields as a DataFrame.

    Each tile is passed as two row slices of the batch, which are equal when a block is paired with itself.
    """
    keys = [*bucket_cols, "tile"]

    def compare_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, keys):
            if results := list(compare(batch, _iter_tiles(batch, keys))):
                yield pa.record_batch(
                    {
                        name: np.concatenate([result[name] for result in results])
                        for name in results[0]
                    }
                )

    return _repartition_by_tile(tiled_df, keys).mapInArrow(compare_batches, schema)


def _repartition_by_tile(tiled_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return tiled_df.repartition(
        get_compute_partition_count(tiled_df), *keys
    ).sortWithinPartitions(*keys, "side")


def _iter_row_pairs(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row with the later rows of a diagonal tile, or with the second side of an off-diagonal tile."""
    group_offsets = (
        find_group_offsets(batch, columns) for columns in (keys, [*keys, "side"])
    )
    tile_ends, side_ends = (
        np.repeat(offsets[1:], np.diff(offsets)) for offsets in group_offsets
    )
    rows = np.arange(len(batch))
    is_diagonal = np.equal(*np.divmod(batch["tile"].to_numpy(), 1 << 32))
    first_partners = np.where(is_diagonal, rows + 1, side_ends)
    n_partners = tile_ends - first_partners
    for start, stop in balanced_ranges(lengths_to_offsets(n_partners), CACHED_PAIRS):
        left = np.repeat(rows[start:stop], n_partners[start:stop])
        yield left, first_partners[left] + segment_positions(n_partners[start:stop])


def _iter_tiles(batch: pa.RecordBatch, keys: Sequence[str]) -> Iterator[Tile]:
    tiles = batch["tile"].to_numpy()
    sides = batch["side"].to_numpy()
    for start, stop in pairwise(find_group_offsets(batch, keys).tolist()):
        first_block, second_block = divmod(int(tiles[start]), 1 << 32)
        if first_block == second_block:
            yield slice(start, stop), slice(start, stop)
        elif start < (middle := stop - int(sides[start:stop].sum())) < stop:
            yield slice(start, middle), slice(middle, stop)
