"""Scoring pillars and the method that combines them into a total score."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgauge.functions.columns import row_sum
from marketgauge.method.indicators import N_PRICED, N_STOCKED, Indicator
from marketgauge.method.questionnaire import STANDARD_NAMING, ColumnNaming


@dataclass(frozen=True)
class Pillar:
    """A group of indicators, scored as ``sum(points) / divisor * weight`` without rounding or capping.

    The divisor is ``fixed_points`` plus the per-item points for each price and stock column in the survey.
    """

    name: str
    weight: float
    indicators: tuple[Indicator, ...]
    fixed_points: float = 0
    points_per_priced_item: float = 0
    points_per_stock_item: float = 0

    def divisor(self) -> Column:
        per_item = {
            N_PRICED: self.points_per_priced_item,
            N_STOCKED: self.points_per_stock_item,
        }
        return (
            row_sum(
                F.col(column) * points for column, points in per_item.items() if points
            )
            + self.fixed_points
        )

    def score(self, points: Mapping[Indicator, Column]) -> Column:
        """Return the weighted pillar score, which is null if any indicator score is null."""
        return (
            row_sum(points[indicator] for indicator in self.indicators)
            / self.divisor()
            * self.weight
        )


@dataclass(frozen=True)
class Method:
    """The complete scoring configuration. The total score is the sum of the pillar scores."""

    pillars: tuple[Pillar, ...]
    naming: ColumnNaming = STANDARD_NAMING

    @property
    def indicators(self) -> tuple[Indicator, ...]:
        return tuple(
            indicator for pillar in self.pillars for indicator in pillar.indicators
        )

    @property
    def weights(self) -> dict[str, float]:
        return {pillar.name: pillar.weight for pillar in self.pillars}

    def map_indicators(self, func: Callable[[Indicator], Indicator]) -> Method:
        """Return a copy with ``func`` applied to every indicator."""
        pillars = (
            replace(pillar, indicators=tuple(map(func, pillar.indicators)))
            for pillar in self.pillars
        )
        return replace(self, pillars=tuple(pillars))

    def pillar(self, name: str) -> Pillar:
        return {pillar.name: pillar for pillar in self.pillars}[name]

    def indicator(self, name: str) -> Indicator:
        return {indicator.name: indicator for indicator in self.indicators}[name]

    def with_indicator(self, name: str, **changes: object) -> Method:
        """Return a copy with the given fields of the named indicator replaced."""
        updated = replace(self.indicator(name), **changes)
        return self.map_indicators(
            lambda indicator: updated if indicator.name == name else indicator
        )

    def with_pillar(self, name: str, **changes: object) -> Method:
        """Return a copy with the given fields of the named pillar replaced."""
        pillars = {pillar.name: pillar for pillar in self.pillars}
        pillars[name] = replace(pillars[name], **changes)
        return replace(self, pillars=tuple(pillars.values()))
