"""Deduplicate delivered interviews, which may arrive more than once or again with a higher revision."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgauge.operators.sifting import split_by_bloom_filter
from marketgauge.runtime.workspace import collect_bounded
from marketgauge.schemas import ROUND_COLUMN

# Rows with up to this many columns are cheaper to shuffle than to read twice.
MAX_NARROW_COLUMNS = 12


def first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str, n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark also applies the limit before the shuffle, so hot keys are cheap."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def deduplicate_wide_rows(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Like ``first_per_key``, but most wide rows whose first key column is unique skip the sort and shuffle."""
    if len(df.columns) <= MAX_NARROW_COLUMNS:
        return first_per_key(df, keys, *order_by)
    possible_duplicates_df, unique_df = split_by_bloom_filter(
        df, _duplicate_keys(df, keys[0]), keys[:1]
    )
    return unique_df.union(first_per_key(possible_duplicates_df, keys, *order_by))


def latest_revisions(deliveries: DataFrame) -> DataFrame:
    """Return the latest revision of each interview."""
    return deduplicate_wide_rows(deliveries, ["interview_id"], F.desc("revision"))


def latest_revisions_in_rounds(
    deliveries: DataFrame, rounds: Collection[int]
) -> DataFrame:
    """Return the interviews whose latest revision belongs to one of the given survey rounds.

    Answer columns are read for these rounds only. For other rounds, the ids and revisions of the few revised
    interviews are enough to detect those that moved to a different round.
    """
    in_rounds = F.col(ROUND_COLUMN).isin(list(rounds))
    other_revisions = deliveries.filter(~in_rounds & (F.col("revision") > 1)).groupBy(
        F.col("interview_id").alias("_id")
    )
    other_revisions = other_revisions.agg(F.max("revision").alias("_revision"))
    is_superseded = F.expr("interview_id = _id AND revision < _revision")
    possible_duplicates_df, unique_df = split_by_bloom_filter(
        deliveries.filter(in_rounds),
        _duplicate_keys(deliveries, "interview_id"),
        ["interview_id"],
    )
    latest_df = first_per_key(
        possible_duplicates_df, ["interview_id"], F.desc("revision")
    )
    return unique_df.union(
        latest_df.join(other_revisions.hint("merge"), is_superseded, "left_anti")
    )


def list_survey_rounds(df: DataFrame) -> list[int]:
    """Return the distinct survey rounds in ascending order."""
    return sorted(
        row[ROUND_COLUMN]
        for row in collect_bounded(
            df.select(ROUND_COLUMN).distinct(), "the list of survey rounds"
        )
    )


def _duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().filter("count > 1")
