"""The scoring plan shared by all scoring jobs.

The indicators of all requested methods are computed in a single aggregation. National median prices are
computed from value counts in a second pass over the price columns and attached to each market as one array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketgauge.functions.columns import alias_columns, row_sum
from marketgauge.method.indicators import (
    NATIONAL_PRICES,
    N_PRICED,
    N_STOCKED,
    Indicator,
    PriceLevel,
)
from marketgauge.method.pillars import Method, Pillar
from marketgauge.method.questionnaire import (
    STANDARD_NAMING,
    ColumnNaming,
    Questionnaire,
)
from marketgauge.method.standard import STANDARD
from marketgauge.operators.joins import null_safe_join, lookup_join
from marketgauge.operators.summaries import (
    Measure,
    measure_by_counting,
    project_inputs,
    summarise,
)
from marketgauge.runtime.workspace import materialize, save_step
from marketgauge.schemas import MARKET_KEYS, ROUND_COLUMN, TOTAL_COLUMN, require_columns


class Scorecard:
    """A set of indicators resolved against a survey schema. The schema is validated on construction."""

    def __init__(
        self,
        schema: StructType,
        indicators: Iterable[Indicator],
        naming: ColumnNaming = STANDARD_NAMING,
    ) -> None:
        self.form = Questionnaire(schema, naming)
        self.columns = {
            indicator: f"_measure_{index}"
            for index, indicator in enumerate(dict.fromkeys(indicators))
        }
        self.measures = {
            column: indicator.measure(self.form)
            for indicator, column in self.columns.items()
        }
        self.price_column = next(
            (
                name
                for indicator, name in self.columns.items()
                if isinstance(indicator, PriceLevel)
            ),
            None,
        )

    @property
    def prices(self) -> Measure | None:
        """The median price measure, or None if no indicator compares market prices with national prices."""
        return self.measures.get(self.price_column)

    def on_stored_inputs(
        self,
        survey: DataFrame,
        keep: Sequence[str],
        save: Callable[[DataFrame], DataFrame] = save_step,
    ) -> tuple[Scorecard, DataFrame]:
        """Materialize the measure inputs and ``keep`` columns, and return a scorecard for that table plus the table.

        This avoids recomputing an expensive survey for the group sizes, the measures and the national prices.
        """
        scorecard = copy(self)
        inputs, scorecard.measures = project_inputs(survey, keep, self.measures)
        return scorecard, save(inputs)

    def measure(
        self,
        survey: DataFrame,
        keys: Sequence[str] = MARKET_KEYS,
        scope: Sequence[str] = (),
        extra: Mapping[str, Measure] | None = None,
        benchmark: DataFrame | None = None,
    ) -> DataFrame:
        """Aggregate to one row per scope and key, from which ``outputs`` and ``pillars`` can be selected.

        Each value of the ``scope`` columns is treated as a separate survey with its own national prices. These
        are computed from ``benchmark`` if given, otherwise from ``survey``.
        """
        require_columns(survey, [*scope, *keys], "the survey")
        aggregates = summarise(
            survey, [*scope, *keys], {**self.measures, **(extra or {})}
        )
        return self.with_survey_facts(
            aggregates, survey if benchmark is None else benchmark, scope
        )

    def with_survey_facts(
        self, aggregates: DataFrame, survey: DataFrame, scope: Sequence[str] = ()
    ) -> DataFrame:
        """Call ``with_facts`` with national prices computed from ``survey``."""
        national_prices = (
            measure_by_counting(survey, scope, NATIONAL_PRICES, self.prices)
            if self.prices
            else None
        )
        return self.with_facts(aggregates, national_prices, scope)

    def with_facts(
        self,
        aggregates: DataFrame,
        national_prices: DataFrame | None,
        scope: Sequence[str] = (),
    ) -> DataFrame:
        """Add each scope's national prices, and the questionnaire's item counts if those columns are missing."""
        item_counts = {
            N_PRICED: len(self.form.prices),
            N_STOCKED: len(self.form.stocks),
        }
        aggregates = aggregates.withColumns(
            {
                name: F.lit(n)
                for name, n in item_counts.items()
                if name not in aggregates.columns
            }
        )
        if national_prices is None:
            return aggregates
        if not scope:
            return aggregates.withColumn(NATIONAL_PRICES, national_prices.scalar())
        if list(scope) == [ROUND_COLUMN]:
            # Safe to broadcast: one small row per month, regardless of survey size.
            aggregates = null_safe_join(
                aggregates, F.broadcast(national_prices), scope, "left"
            )
        else:
            aggregates = lookup_join(
                aggregates, materialize(national_prices), scope, spread_by=MARKET_KEYS
            )
        return aggregates.withColumn(
            NATIONAL_PRICES, F.coalesce(NATIONAL_PRICES, F.array())
        )

    def outputs(self, indicator: Indicator) -> dict[str, Column]:
        return indicator.outputs(F.col(self.columns[indicator]))

    def points(self, indicator: Indicator) -> Column:
        return self.outputs(indicator)[indicator.score_column]

    def pillars(self, pillars: Iterable[Pillar]) -> dict[str, Column]:
        return {
            pillar.name: pillar.score(
                {indicator: self.points(indicator) for indicator in pillar.indicators}
            )
            for pillar in pillars
        }

    def scores(
        self, aggregates: DataFrame, method: Method, keep: Sequence[Column | str]
    ) -> DataFrame:
        """Select the ``keep`` columns, the method's pillar scores and their total from ``aggregates``."""
        pillars = self.pillars(method.pillars)
        return aggregates.select(*keep, *alias_columns(pillars)).withColumn(
            TOTAL_COLUMN, row_sum(pillars)
        )


def score_indicator(
    survey: DataFrame,
    indicator: Indicator,
    keys: Sequence[str] = MARKET_KEYS,
    naming: ColumnNaming = STANDARD_NAMING,
) -> DataFrame:
    """Compute one indicator's outputs for each market, reading only the columns it needs."""
    scorecard = Scorecard(survey.schema, [indicator], naming)
    return scorecard.measure(survey, keys).select(
        *keys, *alias_columns(scorecard.outputs(indicator))
    )


def indicator_scores(
    survey: DataFrame, method: Method = STANDARD, keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Return ``n_rows`` and every indicator's points for each market."""
    scorecard = Scorecard(survey.schema, method.indicators, method.naming)
    points = {
        indicator.score_column: scorecard.points(indicator)
        for indicator in method.indicators
    }
    return scorecard.measure(survey, keys).select(
        *keys, "n_rows", *alias_columns(points)
    )


def score_markets(
    survey: DataFrame,
    method: Method = STANDARD,
    keys: Sequence[str] = MARKET_KEYS,
    scope: Sequence[str] = (),
    extra: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Return the scope and keys, ``n_rows``, any ``extra`` measures, the pillar scores and the total per market.

    No rows are filtered or deduplicated. A null indicator makes its pillar and the total null.
    """
    scorecard = Scorecard(survey.schema, method.indicators, method.naming)
    aggregates = scorecard.measure(survey, keys, scope, extra)
    return scorecard.scores(
        aggregates, method, keep=[*scope, *keys, "n_rows", *(extra or {})]
    )


def score_markets_single_pass(
    survey: DataFrame, method: Method = STANDARD, scope: Sequence[str] = ()
) -> DataFrame:
    """Like ``score_markets``, but evaluate ``survey`` once. For inputs that need a shuffle, e.g. latest revisions."""
    keys = [*scope, *MARKET_KEYS]
    scorecard, inputs = Scorecard(
        survey.schema, method.indicators, method.naming
    ).on_stored_inputs(survey, keys)
    return scorecard.scores(
        scorecard.measure(inputs, scope=scope),
        method,
        keep=[*keys, F.col("n_rows").alias("n_interviews")],
    )
