"""Aggregate functions over groups of vendors, with explicit null handling for missing answers."""

from __future__ import annotations

from collections.abc import Callable
from enum import StrEnum
from functools import update_wrapper

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgauge.functions.columns import ColumnOrName, bind, record


class NullPolicy(StrEnum):
    """How null (unanswered) values are handled when aggregating a flag."""

    STRICT = "strict"
    ANSWERED = "answered"
    AS_NO = "as_no"


def round_half_even(value: ColumnOrName, digits: int = 1) -> Column:
    """Round half to even, based on the shortest decimal representation: 6.25 becomes 6.2."""
    return F.bround(value, digits)


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage rounded to one decimal, or null for a zero denominator. Bands use the rounded value."""
    return round_half_even(F.try_divide(numerator, denominator) * 100)


def row_count() -> Column:
    return F.count(F.lit(1))


class FlagAggregator:
    """An aggregate over a 0/1 flag, defined by three counts: flagged rows, non-null rows and total rows.

    Call it on the flag column inside ``agg``, or use ``from_counts`` with precomputed counts.
    """

    def __init__(self, from_counts: Callable[[Column, Column, Column], Column]) -> None:
        self.from_counts = from_counts
        update_wrapper(self, from_counts)

    def __call__(self, flag: ColumnOrName) -> Column:
        return self.from_counts(F.zeroifnull(F.sum(flag)), F.count(flag), row_count())


@FlagAggregator
def pct_strict(flagged: Column, known: Column, rows: Column) -> Column:
    """Return the percentage of all rows that are flagged, or null if any flag is null."""
    return F.when(known == rows, percentage(flagged, rows))


@FlagAggregator
def pct_of_answered(flagged: Column, known: Column, rows: Column) -> Column:
    """Return the percentage of non-null rows that are flagged, or null if all flags are null."""
    return percentage(flagged, known)


@FlagAggregator
def pct_null_as_zero(flagged: Column, known: Column, rows: Column) -> Column:
    """Return the percentage of all rows that are flagged, treating null flags as 0."""
    return percentage(flagged, rows)


@FlagAggregator
def any_strict(flagged: Column, known: Column, rows: Column) -> Column:
    """Return whether any row is flagged. The result is null if any flag is null, even if another row is flagged."""
    return F.when(known == rows, flagged > 0)


@FlagAggregator
def any_of_answered(flagged: Column, known: Column, rows: Column) -> Column:
    """Return whether any non-null row is flagged, or null if all flags are null."""
    return F.when(known > 0, flagged > 0)


@FlagAggregator
def any_null_as_zero(flagged: Column, known: Column, rows: Column) -> Column:
    """Return whether any row is flagged, treating null flags as 0."""
    return flagged > 0


SHARE_BY_POLICY = {
    NullPolicy.STRICT: pct_strict,
    NullPolicy.ANSWERED: pct_of_answered,
    NullPolicy.AS_NO: pct_null_as_zero,
}
ANY_BY_POLICY = {
    NullPolicy.STRICT: any_strict,
    NullPolicy.ANSWERED: any_of_answered,
    NullPolicy.AS_NO: any_null_as_zero,
}


def group_median(value: ColumnOrName) -> Column:
    """Return the exact median of the non-null values. Buffers the group in memory, so use it via ``summarise``."""
    return F.median(value)


def group_mode(value: ColumnOrName) -> Column:
    """Return the most frequent non-null value, the lowest on ties. Like ``group_median``, use it via ``summarise``."""
    return F.mode(value, deterministic=True)


def median_of_list(values: Column) -> Column:
    """Return the median of an array, with the same semantics as ``group_median``."""

    def median_of_sorted(sorted_values: Column) -> Column:
        lower, upper = (
            F.get(sorted_values, F.shiftright(F.size(sorted_values) - offset, 1)).cast(
                "double"
            )
            for offset in (1, 0)
        )
        return F.when(lower == upper, lower).otherwise(lower * 0.5 + upper * 0.5)

    return bind(F.sort_array(F.array_compact(values)), median_of_sorted)


def mode_of_list(values: Column) -> Column:
    """Return the mode of an array, like ``group_mode``. Skips the sort if the first value has a majority."""

    def mode_of_sorted(sorted_values: Column) -> Column:
        def update_longest_run(acc: Column, i: Column) -> Column:
            """``acc`` holds the length and end index of the earliest longest run so far."""
            return F.when(
                F.get(sorted_values, i) == F.get(sorted_values, i - acc[0]),
                F.array(acc[0] + 1, i),
            ).otherwise(acc)

        indices = F.sequence(F.lit(0), F.size(sorted_values))
        return F.get(
            sorted_values,
            F.aggregate(indices, F.array(F.lit(0), F.lit(None)), update_longest_run)[1],
        )

    first = F.get(values, 0)
    has_majority = F.array_size(F.array_remove(values, first)) * 2 < F.size(values)
    return F.when(has_majority, first).otherwise(
        bind(F.sort_array(F.array_compact(values)), mode_of_sorted)
    )


def group_mode_count(value: ColumnOrName) -> Column:
    """Return the frequency of the mode, or null if there are no values. Use it via ``summarise``."""
    return F.count(value) - F.array_size(
        F.array_remove(F.collect_list(value), group_mode(value))
    )


def group_middle(value: ColumnOrName) -> Column:
    """Return the count ``n`` and the values ``around`` the median, for ``median_without``. Use it via ``summarise``."""

    def build_median_stats(values: Column) -> Column:
        middle_values = [
            F.get(values, F.shiftright(F.size(values), 1) + offset)
            for offset in (-1, 0, 1)
        ]
        return record(n=F.size(values).cast("bigint"), around=F.array(*middle_values))

    return bind(
        F.sort_array(F.collect_list(value).cast("array<double>")), build_median_stats
    )


def median_without(own: Column, middle: Column) -> Column:
    """Return the leave-one-out median from a ``group_middle`` result, excluding ``own`` unless it is null."""
    n_remaining = middle["n"] - own.isNotNull().cast("int")

    def remaining_value_at(rank: Column) -> Column:
        index = (rank - F.floor(middle["n"] / 2) + 1).cast("int")
        current_value = F.get(middle["around"], index)
        next_value = F.get(middle["around"], index + 1)
        return F.when(own <= current_value, next_value).otherwise(current_value)

    return (
        remaining_value_at(F.floor((n_remaining - 1) / 2))
        + remaining_value_at(F.floor(n_remaining / 2))
    ) / 2


def group_leaders(value: ColumnOrName) -> Column:
    """Return the two most frequent values with negated counts, for ``mode_without``. Use it via ``summarise``."""

    def get_top_two(values: Column) -> Column:
        def with_negated_count(x: Column) -> Column:
            return record(
                negated=(F.size(F.array_remove(values, x)) - F.size(values)).cast(
                    "bigint"
                ),
                value=x,
            )

        return F.slice(
            F.sort_array(F.transform(F.array_distinct(values), with_negated_count)),
            1,
            2,
        )

    return bind(F.collect_list(value), get_top_two)


def mode_without(own: Column, leaders: Column) -> Column:
    """Return the leave-one-out mode from a ``group_leaders`` result, excluding ``own`` unless it is null."""

    def exclude_own(entry: Column) -> Column:
        return record(
            negated=entry["negated"] + entry["value"].eqNullSafe(own).cast("int"),
            value=entry["value"],
        )

    return F.array_min(
        F.filter(F.transform(leaders, exclude_own), lambda entry: entry["negated"] < 0)
    )["value"]


def pearson_corr(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Pearson correlation of two non-null columns.

    If either column is constant, the result is null rather than an error or floating-point noise.
    """
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    )


def deterministic_sum(value: Column) -> Column:
    """Sum the finite values to twelve decimal places, so the result is independent of task completion order."""
    return F.zeroifnull(F.sum(value.try_cast("decimal(28, 12)")))
