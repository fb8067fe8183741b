"""Running aggregates and ranks within groups of any size.

A window function processes a whole group in one task. Here each group is split into ordered ranges, or *bands*.
Each band is accumulated independently and then combined with the total of the preceding bands, which needs
only one row per band.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketgauge.functions.columns import ColumnOrName, alias_columns, row_sum
from marketgauge.operators.counting import count_values, value_band
from marketgauge.operators.joins import null_safe_join


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate over the rows strictly before, or after, the current row."""

    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    value: ColumnOrName
    after: bool = False

    def over(
        self, value: ColumnOrName, asc_window: WindowSpec, desc_window: WindowSpec
    ) -> Column:
        # Aggregate following rows by reversing the sort order, because Spark recomputes a shrinking frame per row.
        window = desc_window if self.after else asc_window
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(
        F.sum, lambda *partial_sums: row_sum(partial_sums, skip_nulls=True), value
    )


def max_before(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(F.max, F.greatest, value)


def max_after(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(F.max, F.greatest, value, after=True)


def min_after(value: ColumnOrName) -> RunningAggregate:
    return RunningAggregate(F.min, F.least, value, after=True)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    band: Column,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add running aggregates per group, sorted ascending by ``order_by``. ``band`` must be non-decreasing in that order."""
    df = df.withColumn("_band", band)
    across_bands = _windows(keys, ["_band"])
    within_band = _windows([*keys, "_band"], order_by)
    carry_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}

    bands_df = df.groupBy(*keys, "_band").agg(
        *alias_columns(
            {name: agg.aggregate(agg.value) for name, agg in carry_aggs.items()}
        )
    )
    bands_df = bands_df.select(
        *keys,
        "_band",
        *alias_columns(
            {name: agg.over(name, *across_bands) for name, agg in carry_aggs.items()}
        ),
    )

    results = {
        name: agg.combine(F.col(f"_carried_{name}"), agg.over(agg.value, *within_band))
        for name, agg in aggregates.items()
    }
    return (
        null_safe_join(df, bands_df, [*keys, "_band"])
        .withColumns(results)
        .drop("_band", *carry_aggs)
    )


def with_running_aggregates_in_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Like ``with_running_aggregates``, for groups that each fit in one task. Needs no bands and at most one shuffle."""
    windows = _windows(keys, order_by)
    return df.withColumns(
        {
            name: agg.combine(F.lit(None), agg.over(agg.value, *windows))
            for name, agg in aggregates.items()
        }
    )


def counts_below(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    margin: float = 0.0,
) -> DataFrame:
    """For each distinct ``value_col`` value in a group, count the rows that are lower by more than ``margin``.

    Ties are pre-aggregated before the shuffle. With a margin, each value emits a zero-count marker row at
    ``value - margin``, which sorts ahead of equal values so that its running sum is the required count.
    """
    counts_df = count_values(df, keys, value_col)
    positions_df = counts_df.withColumn("_at", F.col("value"))
    if margin:
        value_and_marker_sql = f"inline(array(struct(value AS _at, n), struct(value - {margin!r}D AS _at, 0L AS n)))"
        positions_df = counts_df.select(*keys, "value", F.expr(value_and_marker_sql))
    positions_df = with_running_aggregates(
        positions_df,
        keys,
        ["_at", "n"],
        value_band("_at"),
        {output_col: sum_before("n")},
    )
    result_df = positions_df.filter("n = 0") if margin else positions_df
    return result_df.select(*keys, F.col("value").alias(value_col), output_col)


def _windows(
    keys: Sequence[str], order_by: Sequence[str]
) -> tuple[WindowSpec, WindowSpec]:
    window = Window.partitionBy(*keys)
    return window.orderBy(*order_by), window.orderBy(*map(F.desc, order_by))
