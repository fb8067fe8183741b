"""Attach group-level aggregates to each row, shuffling the wide rows only once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.columns import quoted
from marketgauge.operators.joins import lookup_join, split_by_group_size
from marketgauge.operators.summaries import (
    Measure,
    repartition_by_keys,
    summarise,
    summarise_small_groups,
)
from marketgauge.runtime.limits import MAX_GROUP_ROWS, estimate_sort_partitions
from marketgauge.runtime.workspace import save_step

# A task holds several copies of each row: in its input, in the group's collected rows, and in the aggregates.
MEMBER_WEIGHT = 4


def with_group_summary(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add ``n_rows`` and the ``summarise`` measures for each row's group. ``df`` is read several times.

    Rows of small groups are collected during aggregation and then exploded. Large groups use a lookup join instead.
    """
    small_df, large_df = split_by_group_size(df, keys, MAX_GROUP_ROWS.of(df), spread_by)
    members = Measure(
        F.collect_list,
        F.struct(*[quoted(name) for name in df.columns if name not in keys]),
    )
    small_df = repartition_by_keys(
        small_df, keys, estimate_sort_partitions(df, MEMBER_WEIGHT)
    )
    summary_df = summarise_small_groups(
        small_df, keys, {**measures, "_members": members}
    )
    enriched_df = summary_df.select(*keys, "n_rows", *measures, F.inline("_members"))
    if large_df is None:
        return enriched_df
    large_df = large_df.drop("group_rows")
    return enriched_df.unionByName(
        lookup_join(
            large_df, save_step(summarise(large_df, keys, measures)), keys, spread_by
        )
    )
