"""Convert survey answers to flags and numeric values to scores. Null inputs always return null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgauge.functions.columns import (
    ColumnOrName,
    as_column,
    first_match,
    row_sum,
    string_array,
)


@dataclass(frozen=True)
class Bands:
    """Scoring bands defined by ascending thresholds (``cuts``), with ``points`` ordered from lowest band to highest.

    A value equal to a threshold falls in the upper band, or in the lower band if ``right_closed`` is set.
    """

    cuts: tuple[float, ...]
    points: tuple[float, ...]
    right_closed: bool = False

    def __post_init__(self) -> None:
        if len(self.points) != len(self.cuts) + 1:
            raise ValueError(
                f"{len(self.cuts)} cuts need {len(self.cuts) + 1} points, not {len(self.points)}"
            )
        if list(self.cuts) != sorted(self.cuts):
            raise ValueError(f"cuts must ascend: {self.cuts}")


def multiselect_any_flag(options: Sequence[ColumnOrName]) -> Column:
    """Return 1 if any of the 0/1 options is selected, else 0. Null if any option is null, even if another is 1."""
    return (row_sum(options) > 0).cast("int")


def value_in_set_flag(answer: ColumnOrName, values: Sequence[str]) -> Column:
    """Return 1 if the answer exactly matches one of the values, else 0."""
    return F.array_contains(string_array(values), as_column(answer)).cast("int")


def yes_flag(answer: ColumnOrName) -> Column:
    """Return 1 if the answer is exactly ``yes``, and 0 for any other string."""
    return value_in_set_flag(answer, ["yes"])


def band_score(value: ColumnOrName, bands: Bands) -> Column:
    """Return the points for the band that contains the value."""
    value = as_column(value)
    conditions = [
        value <= cut if bands.right_closed else value < cut for cut in bands.cuts
    ]
    return first_match(zip([*conditions, value.isNotNull()], bands.points))


def category_score(answer: ColumnOrName, points: Mapping[str, float]) -> Column:
    """Look up the points for a categorical answer. Unmapped answers return null."""
    answer = as_column(answer)
    return first_match(
        (answer == category, score) for category, score in points.items()
    )


def stock_gap_score(gap: ColumnOrName, buffer_days: float = 3) -> Column:
    """Score days of stock minus days to restock: 3 if above ``buffer_days``, 2 if positive, 1 if 0, 0 if negative."""
    gap = as_column(gap)
    return first_match(
        [(gap > buffer_days, 3), (gap > 0, 2), (gap == 0, 1), (gap < 0, 0)]
    )


def relative_price_score(price: Column, benchmark: Column, bands: Bands) -> Column:
    """Score a price using bands whose thresholds are multiples of a benchmark.

    The highest band is checked first and no division is used, so a zero or negative benchmark also works.
    """
    thresholds = [benchmark * cut for cut in reversed(bands.cuts)]
    conditions = [
        price > threshold if bands.right_closed else price >= threshold
        for threshold in thresholds
    ]
    return first_match(
        zip(
            [*conditions, price.isNotNull() & benchmark.isNotNull()],
            reversed(bands.points),
        )
    )


def minmax_rescale(
    value: Column,
    min_value: Column | float,
    max_value: Column | float,
    max_score: float,
) -> Column:
    """Linearly rescale a value from its possible range, [``min_value``, ``max_value``], to [0, ``max_score``]."""
    return (value - min_value) * max_score / (max_value - min_value)
