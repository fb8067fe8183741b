"""Estimate every price, whether or not a vendor reported it.

A log price is modelled as the item's national median for the round, plus a market effect, plus a market-item
effect. Each term is a leave-one-out median, so it is robust to data entry errors and excludes the cell being
estimated. An estimate is thus the same whether or not its cell has a price, and the error on the observed cells is
a true held-out error, without fitting the model once per fold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import median_without, row_count
from marketgauge.functions.columns import alias_columns, record
from marketgauge.method.questionnaire import Questionnaire
from marketgauge.operators.counting import (
    count_values,
    exact_quantiles,
    middles_from_counts,
)
from marketgauge.operators.joins import lookup_join
from marketgauge.operators.summaries import unpivot_arrays
from marketgauge.plans.panel import read_latest_interviews, build_price_panel
from marketgauge.runtime.limits import estimate_sort_partitions
from marketgauge.runtime.workspace import materialize, resolve_output_folder
from marketgauge.schemas import MARKET_KEYS, MARKET_ROUND_KEYS, ROUND_COLUMN
from marketgauge.sources.sinks import write_table

# Log prices are stored as fixed-point integers, so sums and leave-one-out subtraction are exact.
FIXED_POINT_SCALE = 1_000_000
# Pseudo-count for shrinking each effect towards the effect of the broader group.
PRIOR_CELL_COUNT = 0.5
# Clip price deviations at a factor of three to limit the impact of data entry errors.
MAX_PREMIUM = round(math.log(3) * FIXED_POINT_SCALE)
ITEM_ROUND_KEYS = ["item", ROUND_COLUMN]
# Each cell is sorted twice, which takes about half the memory of an interview row.
CELL_SIZE_FACTOR = 0.5


def impute_prices(interviews: DataFrame) -> DataFrame:
    """Return the ``observed`` median and an ``estimate`` for each surveyed market, round and item with any price."""
    questionnaire = Questionnaire(interviews.schema)
    panel = materialize(
        build_price_panel(interviews, questionnaire).selectExpr(
            *MARKET_ROUND_KEYS, "price AS observed"
        )
    )

    def unpivot_prices(df: DataFrame) -> DataFrame:
        return unpivot_arrays(df, "item", questionnaire.prices, "observed").withColumn(
            "log", F.floor(F.log("observed") * FIXED_POINT_SCALE)
        )

    by_market = unpivot_prices(
        panel.repartition(
            estimate_sort_partitions(
                panel, CELL_SIZE_FACTOR * len(questionnaire.prices)
            ),
            *MARKET_KEYS,
        )
    )
    prices = lookup_join(
        by_market,
        _compute_national_levels(unpivot_prices(panel)),
        ITEM_ROUND_KEYS,
        spread_by=MARKET_KEYS,
        how="inner",
    )

    log_price = F.col("log")
    round_median = median_without(log_price, F.col("middle"))
    fallback_mean = F.try_divide(
        F.col("item_sum") - F.zeroifnull(log_price),
        F.col("item_n") - log_price.isNotNull().cast("int"),
    )
    premium = log_price - round_median
    clipped_premium = (
        F.when(premium > MAX_PREMIUM, MAX_PREMIUM)
        .when(premium < -MAX_PREMIUM, -MAX_PREMIUM)
        .otherwise(premium)
    )
    national_level = F.coalesce(round_median, fallback_mean, F.lit(0))
    components = {
        "national": national_level,
        "premium": clipped_premium,
        "effect": F.lit(0),
    }
    prices = prices.select(
        *MARKET_ROUND_KEYS, "item", "observed", *alias_columns(components)
    )
    prices = _add_scope_effect(
        _add_scope_effect(prices, MARKET_KEYS), [*MARKET_KEYS, "item"]
    )
    return prices.selectExpr(
        *MARKET_ROUND_KEYS,
        "item",
        "observed",
        f"exp((national + effect) / {FIXED_POINT_SCALE}) AS estimate",
    )


def imputation_errors(prices: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the estimates and of a baseline, the median per item and round."""
    observed = prices.filter("observed IS NOT NULL")
    baselines = materialize(
        exact_quantiles(observed, ITEM_ROUND_KEYS, "observed", {"guess": 0.5})
    )
    errors = {
        f"{name}_error": F.expr(f"avg(abs(ln({name} / observed)))")
        for name in ("estimate", "guess")
    }
    return lookup_join(observed, baselines, ITEM_ROUND_KEYS, spread_by=MARKET_KEYS).agg(
        row_count().alias("n_observed"), *alias_columns(errors)
    )


def price_imputation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate every item's price in every surveyed market and round; publish them and the held-out error."""
    folder = resolve_output_folder(spark, output)
    prices = write_table(
        impute_prices(read_latest_interviews(spark, data_dir)), folder, "imputed_prices"
    )
    write_table(imputation_errors(prices), folder, "imputation_errors")
    return prices


def _compute_national_levels(prices: DataFrame) -> DataFrame:
    """Return the middle log prices per item and round, with the item's log price sum and count across all rounds."""
    middle_values = middles_from_counts(
        count_values(prices, ITEM_ROUND_KEYS, "log"), ITEM_ROUND_KEYS
    )
    round_totals = prices.groupBy(*ITEM_ROUND_KEYS).agg(
        F.sum("log").alias("round_sum"), F.count("log").alias("round_n")
    )
    item_totals = {
        f"item_{stat}": F.sum(f"round_{stat}").over(Window.partitionBy("item"))
        for stat in ("sum", "n")
    }
    return materialize(
        round_totals.withColumns(item_totals)
        .filter("item_n > 0")
        .join(middle_values, ITEM_ROUND_KEYS, "left")
    )


def _add_scope_effect(prices: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Update ``effect`` to the partition's leave-one-out median premium, shrunk towards the previous effect.

    Each window partition holds at most one row per item and round.
    """
    ordered_window = Window.partitionBy(*partition_keys).orderBy(
        F.asc_nulls_last("premium")
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prices = prices.withColumns(
        {
            "n": F.count("premium").over(full_window),
            "rank": F.row_number().over(ordered_window) - 1,
        }
    )
    middle_values = [
        F.max(F.expr(f"IF(rank = n DIV 2 + {offset}, premium, NULL)")).over(full_window)
        for offset in (-1, 0, 1)
    ]
    prices = prices.withColumn(
        "middle", record(n=F.col("n"), around=F.array(*middle_values))
    )
    n_others = F.col("n") - F.isnotnull("premium").cast("int")
    weighted_premium = (
        F.zeroifnull(median_without(F.col("premium"), F.col("middle"))) * n_others
    )
    return prices.withColumn(
        "effect",
        (weighted_premium + F.col("effect") * PRIOR_CELL_COUNT)
        / (n_others + PRIOR_CELL_COUNT),
    )
