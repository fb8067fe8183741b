"""The market panel: vendor responses aggregated by market, survey round and item.

The panel has one row per market and round, with one array element per item. Comparisons across rounds
shuffle this small set of wide rows before unpivoting to one row per item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import group_median, group_mode
from marketgauge.functions.columns import positive_or_null
from marketgauge.method.questionnaire import Questionnaire
from marketgauge.operators.revisions import latest_revisions
from marketgauge.operators.summaries import Measure, summarise
from marketgauge.schemas import MARKET_KEYS, MARKET_ROUND_KEYS, ROUND_COLUMN
from marketgauge.sources.tables import read_interviews


def read_latest_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the interviews in ``data_dir``, deduplicated to the latest revision of each."""
    return latest_revisions(read_interviews(spark, data_dir))


def valid_price_columns(questionnaire: Questionnaire) -> list[Column]:
    """Return each item's price column, null unless finite and positive, to exclude sentinels such as 0 and -99."""
    return [positive_or_null(name) for name in questionnaire.prices.values()]


def build_price_panel(interviews: DataFrame, questionnaire: Questionnaire) -> DataFrame:
    """Build median ``price`` and ``n_prices`` arrays per market and round, in ``questionnaire.prices`` order."""
    price_cols = valid_price_columns(questionnaire)
    measures = {
        "price": Measure(group_median, price_cols),
        "n_prices": Measure(F.count, price_cols),
    }
    return summarise(interviews, MARKET_ROUND_KEYS, measures, costly=True).drop(
        "n_rows"
    )


def build_status_panel(
    interviews: DataFrame, questionnaire: Questionnaire
) -> DataFrame:
    """Build a ``status`` array of modal availability per market and round, in ``questionnaire.availability`` order."""
    status = Measure(group_mode, list(questionnaire.availability.values()))
    return summarise(
        interviews, MARKET_ROUND_KEYS, {"status": status}, costly=True
    ).drop("n_rows")


def array_at_round_offset(array_col: str, offset: int) -> Column:
    """Return the market's array at the current round number plus ``offset``; empty if not surveyed in that round."""
    offset_window = (
        Window.partitionBy(*MARKET_KEYS)
        .orderBy(ROUND_COLUMN)
        .rangeBetween(offset, offset)
    )
    return F.coalesce(F.first(array_col).over(offset_window), F.array())
