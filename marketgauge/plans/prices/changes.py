"""Price changes between survey rounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import pearson_corr, row_count
from marketgauge.method.questionnaire import Questionnaire
from marketgauge.operators.joins import salted_join
from marketgauge.operators.pairs import pair_up
from marketgauge.operators.summaries import unpivot_arrays
from marketgauge.plans.panel import (
    read_latest_interviews,
    array_at_round_offset,
    build_price_panel,
)
from marketgauge.runtime.workspace import materialize
from marketgauge.schemas import COUNTY_KEYS, MARKET_KEYS, ROUND_COLUMN


def compute_chained_price_index(interviews: DataFrame) -> DataFrame:
    """Compute a chained price index per state and item, starting at 100.

    Each link is the geometric mean of the price ratios for markets with a price in both rounds.
    """
    questionnaire = Questionnaire(interviews.schema)
    panel = _with_log_changes(build_price_panel(interviews, questionnaire)).select(
        "state", ROUND_COLUMN, "price", "move"
    )
    item_prices = unpivot_arrays(
        panel, "item", questionnaire.prices, "price", "move"
    ).filter("price IS NOT NULL")
    links = item_prices.groupBy("state", "item", ROUND_COLUMN).agg(
        F.count("move").alias("n_matched"), F.avg("move").alias("move")
    )
    cumulative_log_change = F.zeroifnull(
        F.sum("move").over(Window.partitionBy("state", "item").orderBy(ROUND_COLUMN))
    )
    return links.withColumns(
        {"link": F.exp("move"), "price_index": F.exp(cumulative_log_change) * 100}
    ).drop("move")


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track item prices per state over time, controlling for markets entering and leaving the sample."""
    return compute_chained_price_index(read_latest_interviews(spark, data_dir))


def find_price_spikes(interviews: DataFrame, factor: float = 1.5) -> DataFrame:
    """Find market prices above ``factor`` times their median over the previous three rounds.

    At least two of those rounds must have a price.
    """
    questionnaire = Questionnaire(interviews.schema)
    lag_cols = {
        f"back_{lag}": array_at_round_offset("price", -lag) for lag in (1, 2, 3)
    }
    panel = build_price_panel(interviews, questionnaire).withColumns(lag_cols)
    item_prices = unpivot_arrays(
        panel, "item", questionnaire.prices, "price", "n_prices", *lag_cols
    )
    item_prices = item_prices.withColumn(
        "baseline", _median_of_two_or_three(*lag_cols)
    ).drop(*lag_cols)
    spikes = materialize(
        item_prices.filter(F.col("price") > F.col("baseline") * factor)
    )

    join_keys = [ROUND_COLUMN, *COUNTY_KEYS, "item"]
    return salted_join(
        spikes,
        spikes.groupBy(*join_keys).agg(row_count().alias("n_county_alerts")),
        join_keys,
        MARKET_KEYS,
    )


def price_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag items priced more than 50% above their recent median in the same market."""
    return find_price_spikes(read_latest_interviews(spark, data_dir))


def correlate_neighbouring_markets(
    interviews: DataFrame, min_changes: int = 20
) -> DataFrame:
    """Correlate log price changes for each market pair in a county with at least ``min_changes`` paired changes.

    The output is inherently pairwise. Each market's history is collected into one row first, so each pair
    is generated once rather than once per price. Counties with many markets are self-joined in tiles.
    """
    panel = build_price_panel(
        interviews.dropna(subset=list(MARKET_KEYS)), Questionnaire(interviews.schema)
    )
    markets = _with_log_changes(panel).groupBy(*MARKET_KEYS)
    markets = markets.agg(
        F.map_from_entries(F.collect_list(F.struct(ROUND_COLUMN, "move"))).alias(
            "history"
        ),
        F.sum(F.size(F.array_compact("move"))).alias("n_moves"),
    )
    markets = materialize(
        markets.filter(F.col("n_moves") >= min_changes).drop("n_moves")
    )

    zipped_histories = F.map_zip_with(
        "a.history", "b.history", lambda _, a, b: F.arrays_zip(a, b)
    )
    paired_changes = pair_up(markets, COUNTY_KEYS, "location").select(
        *COUNTY_KEYS,
        F.col("a.location").alias("location_a"),
        F.col("b.location").alias("location_b"),
        F.inline(F.flatten(F.array_compact(F.map_values(zipped_histories)))).alias(
            "move_a", "move_b"
        ),
    )
    pairs = paired_changes.dropna(subset=["move_a", "move_b"]).groupBy(
        *COUNTY_KEYS, "location_a", "location_b"
    )
    pairs = pairs.agg(
        row_count().alias("n_moves"),
        pearson_corr("move_a", "move_b").alias("correlation"),
    )
    return pairs.filter(F.col("n_moves") >= min_changes)


def price_integration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure price co-movement between markets in the same county, an indicator of market integration."""
    return correlate_neighbouring_markets(read_latest_interviews(spark, data_dir))


def _with_log_changes(panel: DataFrame) -> DataFrame:
    """Add the ``move`` array: the log ratio of each price to its value in the previous round."""
    log_changes = F.zip_with(
        "price", "previous", lambda current, previous: F.log(current / previous)
    )
    return panel.withColumn("previous", array_at_round_offset("price", -1)).withColumn(
        "move", log_changes
    )


def _median_of_two_or_three(*columns: str) -> Column:
    # Nulls sort first, so the middle value is null unless at least two values are non-null.
    low, middle, high = (F.sort_array(F.array(*columns))[index] for index in range(3))
    return F.when(low.isNull(), (middle + high) / 2).otherwise(middle)
