"""Indicator types.

An indicator defines an aggregation over a market's vendors (its *measure*) and a mapping from the aggregated
value to points. Separating the two lets any set of indicators be computed in one pass over the interviews.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from marketgauge.functions.aggregates import (
    ANY_BY_POLICY,
    SHARE_BY_POLICY,
    NullPolicy,
    group_median,
    group_mode,
    pct_of_answered,
)
from marketgauge.functions.columns import NamePattern, array_sum, row_sum
from marketgauge.functions.points import (
    Bands,
    band_score,
    category_score,
    minmax_rescale,
    multiselect_any_flag,
    relative_price_score,
    stock_gap_score,
    value_in_set_flag,
    yes_flag,
)
from marketgauge.method.questionnaire import Questionnaire
from marketgauge.operators.summaries import Measure
from marketgauge.schemas import SchemaError

# Survey-level columns, available alongside each market's aggregates.
NATIONAL_PRICES = "national_prices"
N_PRICED = "n_priced_items"
N_STOCKED = "n_stock_items"


@dataclass(frozen=True)
class VendorFlag:
    """Flags vendors who selected any matching option or, if ``hits`` is set, gave one of those answers.

    ``negate`` inverts the flag.
    """

    columns: NamePattern
    hits: tuple[str, ...] | None = None
    negate: bool = False

    def column_names(self, questionnaire: Questionnaire) -> list[str]:
        return self.columns.select(
            questionnaire.flags if self.hits is None else questionnaire.texts
        )

    def expression(self, questionnaire: Questionnaire) -> Column:
        """Build the 0/1 flag column, which is null if any input column is null."""
        names = self.column_names(questionnaire)
        if not names:
            raise SchemaError(
                f"the survey has no usable column for the question {self.columns.contains}"
            )
        if self.hits is None:
            flags = [
                (
                    F.col(name).cast("int")
                    if questionnaire.types[name] == BooleanType()
                    else name
                )
                for name in names
            ]
        else:
            flags = [value_in_set_flag(name, self.hits) for name in names]
        any_flag = multiselect_any_flag(flags)
        return 1 - any_flag if self.negate else any_flag


@dataclass(frozen=True)
class Indicator(ABC):
    """Base class for indicators. ``name`` is the identifier and ``stem`` is the output column prefix."""

    name: str
    stem: str

    @property
    def score_column(self) -> str:
        return f"{self.stem}_score"

    @abstractmethod
    def measure(self, questionnaire: Questionnaire) -> Measure:
        """Return the aggregation to run over a market's vendors. Raises if the question is missing."""

    @abstractmethod
    def outputs(self, aggregated: Column) -> dict[str, Column]:
        """Return the output columns by name, with the score column last."""


@dataclass(frozen=True)
class VendorShare(Indicator):
    """Scores the percentage of flagged vendors."""

    flag: VendorFlag
    bands: Bands
    null_policy: NullPolicy = NullPolicy.STRICT

    def measure(self, questionnaire: Questionnaire) -> Measure:
        return Measure(
            SHARE_BY_POLICY[self.null_policy], self.flag.expression(questionnaire)
        )

    def outputs(self, aggregated: Column) -> dict[str, Column]:
        return {
            self.stem: aggregated,
            self.score_column: band_score(aggregated, self.bands),
        }


@dataclass(frozen=True)
class NoVendorFlagged(Indicator):
    """Awards full points if no vendor is flagged, and zero if any is."""

    flag: VendorFlag
    points: int
    null_policy: NullPolicy = NullPolicy.STRICT

    def measure(self, questionnaire: Questionnaire) -> Measure:
        return Measure(
            ANY_BY_POLICY[self.null_policy], self.flag.expression(questionnaire)
        )

    def outputs(self, aggregated: Column) -> dict[str, Column]:
        return {self.score_column: F.when(aggregated, 0).when(~aggregated, self.points)}


@dataclass(frozen=True)
class CategoryShares(Indicator):
    """Scores each yes/no question by the share of "yes" among the vendors who answered it, and sums the points."""

    questions: tuple[str, ...]
    bands: Bands

    def measure(self, questionnaire: Questionnaire) -> Measure:
        missing = [
            question
            for question in self.questions
            if question not in questionnaire.types
        ]
        if missing:
            raise SchemaError(
                f"the survey has no usable column for the question {', '.join(missing)}"
            )
        return Measure(
            pct_of_answered, [yes_flag(question) for question in self.questions]
        )

    def outputs(self, aggregated: Column) -> dict[str, Column]:
        points = {
            question: band_score(aggregated[i], self.bands)
            for i, question in enumerate(self.questions)
        }
        return {**points, self.score_column: row_sum(points.values(), skip_nulls=True)}


@dataclass(frozen=True)
class ItemAvailability(Indicator):
    """Scores each item's most frequent availability answer and sums the points."""

    answer_points: tuple[tuple[str, int], ...]

    def measure(self, questionnaire: Questionnaire) -> Measure:
        questionnaire.require(availability=questionnaire.availability)
        return Measure(group_mode, list(questionnaire.availability.values()))

    def item_points(self, answer: Column) -> Column:
        return category_score(answer, dict(self.answer_points))

    def outputs(self, aggregated: Column) -> dict[str, Column]:
        return {
            self.score_column: array_sum(
                F.transform(aggregated, self.item_points)
            ).cast("int")
        }


@dataclass(frozen=True)
class PriceLevel(Indicator):
    """Scores each item's median price relative to the national price, then rescales the sum to [0, ``top``].

    Items with no price are neutral, so a market with no prices scores half of ``top``.
    """

    bands: Bands
    top: float

    def measure(self, questionnaire: Questionnaire) -> Measure:
        questionnaire.require(price=questionnaire.prices)
        return Measure(group_median, questionnaire.known_prices())

    def item_points(self, price: Column, national_price: Column) -> Column:
        return relative_price_score(price, national_price, self.bands)

    def outputs(self, aggregated: Column) -> dict[str, Column]:
        total = array_sum(F.zip_with(aggregated, NATIONAL_PRICES, self.item_points))
        min_total, max_total = (
            F.col(N_PRICED) * bound_fn(self.bands.points) for bound_fn in (min, max)
        )
        return {
            f"{self.stem}_sum": total,
            self.score_column: minmax_rescale(total, min_total, max_total, self.top),
        }


@dataclass(frozen=True)
class StockCover(Indicator):
    """Scores the gap between days of stock and restock lead time, summed over items.

    By default, each vendor's gap is scored and the median score is used. With ``score_median_gap``, the
    median gap in days is scored instead.
    """

    comfortable_days: float
    score_median_gap: bool = False

    def gap_points(self, gap: Column) -> Column:
        return stock_gap_score(gap, self.comfortable_days)

    def measure(self, questionnaire: Questionnaire) -> Measure:
        questionnaire.require(stock=questionnaire.stocks)
        gaps = questionnaire.stock_gaps()
        return Measure(
            group_median,
            gaps if self.score_median_gap else [self.gap_points(gap) for gap in gaps],
        )

    def outputs(self, aggregated: Column) -> dict[str, Column]:
        points = (
            F.transform(aggregated, self.gap_points)
            if self.score_median_gap
            else aggregated
        )
        return {self.score_column: array_sum(points)}
