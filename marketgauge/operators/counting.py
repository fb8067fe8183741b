"""Exact quantiles and modes for groups of any size.

Values are pre-aggregated into counts before the shuffle. For any group, a task only processes the per-band
totals or the distinct values in a few narrow bands.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import row_count
from marketgauge.functions.columns import (
    ColumnOrName,
    any_of,
    as_column,
    alias_columns,
    record,
)
from marketgauge.operators.joins import null_safe_join
from marketgauge.operators.revisions import first_per_key

BANDS_PER_DOUBLING = 4096
# Finite non-zero doubles have magnitudes between 2 ** -1074 and 2 ** 1024.
EXPONENT_LIMIT = 1100


def value_band(value: ColumnOrName) -> Column:
    """Bucket any double into a log-scale band 0.017% wide. The band index is non-decreasing in the value."""
    exponent = F.least(
        F.coalesce(F.log2(F.abs(value)), F.lit(0)), F.lit(EXPONENT_LIMIT)
    )
    return F.signum(value).cast("int") * F.floor(
        (exponent + EXPONENT_LIMIT) * BANDS_PER_DOUBLING
    )


def count_values(df: DataFrame, keys: Sequence[str], value: ColumnOrName) -> DataFrame:
    """Count the occurrences (``n``) of each non-null ``value`` per group."""
    values = df.select(*keys, as_column(value).alias("value")).filter(
        "value IS NOT NULL"
    )
    return values.groupBy(*keys, "value").agg(row_count().alias("n"))


def quantiles_from_counts(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float | Column]
) -> DataFrame:
    """Compute ``n_values`` and the named quantiles per group from ``value`` and ``n`` counts.

    Quantile q is linearly interpolated at position q * (n_values - 1) of the sorted values, and q may itself depend
    on ``n_values``. Band totals identify the bands containing those positions, so only those bands are sorted.
    """
    positions = {
        name: (F.col("n_values") - 1) * F.lit(q).cast("double")
        for name, q in quantiles.items()
    }
    return _interpolate_at_positions(counts, keys, positions)


def middles_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``middle`` struct from value counts, matching the output of ``group_middle``."""
    positions = {
        f"_around_{i}": F.floor(F.col("n_values") / 2) + (i - 1.0) for i in range(3)
    }
    middle = record(n=F.col("n_values"), around=F.array(*positions))
    return _interpolate_at_positions(counts, keys, positions).select(
        *keys, middle.alias("middle")
    )


def _interpolate_at_positions(
    counts: DataFrame, keys: Sequence[str], positions: Mapping[str, Column]
) -> DataFrame:
    counts = counts.withColumn("_band", value_band("value"))
    window = Window.partitionBy(*keys)
    bands = counts.groupBy(*keys, "_band").agg(F.sum("n").alias("n"))
    bands = bands.withColumns(
        {
            "n_values": F.sum("n").over(window),
            "_end": F.sum("n").over(window.orderBy("_band")),
        }
    )

    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_bands = bands.filter(any_of(map(_contains_rank, ranks))).select(
        *keys, "_band", "n_values", F.expr("_end - n AS _offset")
    )

    band_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = null_safe_join(counts, target_bands, [*keys, "_band"]).repartition(
        *keys
    )
    candidates = candidates.withColumn(
        "_end", F.col("_offset") + F.sum("n").over(band_window)
    )
    return candidates.groupBy(*keys).agg(
        F.max("n_values").alias("n_values"),
        *alias_columns(
            {name: _interpolate(position) for name, position in positions.items()}
        ),
    )


def modes_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``mode`` and ``mode_count``, breaking ties by the lowest value."""
    return counts.groupBy(*keys).agg(
        F.expr("min(struct(-n, value)).value AS mode"), F.max("n").alias("mode_count")
    )


def leaders_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's two most frequent values (``leaders``), matching the output of ``group_leaders``."""
    leaders = F.expr(
        "sort_array(collect_list(struct(-n AS negated, value))) AS leaders"
    )
    return (
        first_per_key(counts, keys, F.desc("n"), "value", n=2)
        .groupBy(*keys)
        .agg(leaders)
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute ``n_values`` and the named quantiles for each group with at least one non-null value."""
    return quantiles_from_counts(count_values(df, keys, value), keys, quantiles)


def _contains_rank(rank: Column) -> Column:
    return rank.between(F.expr("_end - n"), F.expr("_end - 1"))


def _interpolate(position: Column) -> Column:
    lower, upper = (
        F.max(F.when(_contains_rank(round_fn(position)), F.col("value")))
        for round_fn in (F.floor, F.ceil)
    )
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )
