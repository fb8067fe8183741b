"""Price outliers, household basket cost, retail margins and overall price levels."""

from __future__ import annotations

import operator
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import group_median
from marketgauge.functions.columns import (
    constant_array,
    int_array,
    label_at,
    alias_columns,
    positive_or_null,
    record,
)
from marketgauge.method.questionnaire import Questionnaire
from marketgauge.operators.counting import exact_quantiles
from marketgauge.operators.fixed_effects import fit_unit_effects
from marketgauge.operators.joins import null_safe_join, lookup_join
from marketgauge.operators.revisions import list_survey_rounds
from marketgauge.operators.summaries import (
    Measure,
    measure_by_counting,
    summarise,
    unpivot_arrays,
)
from marketgauge.plans.panel import (
    read_latest_interviews,
    valid_price_columns,
    build_price_panel,
)
from marketgauge.runtime.workspace import collect_bounded, materialize
from marketgauge.schemas import (
    COUNTY_KEYS,
    MARKET_KEYS,
    MARKET_ROUND_KEYS,
    ROUND_COLUMN,
)
from marketgauge.sources.tables import read_table

USD_RATE_COLUMN = "usd_price_ind"


def find_price_outliers(interviews: DataFrame, min_prices: int = 8) -> DataFrame:
    """Find prices more than two interquartile ranges outside their group's quartiles on a log scale.

    Prices are grouped by item, state and round. Groups with fewer than ``min_prices`` prices are skipped.
    """
    questionnaire = Questionnaire(interviews.schema)
    id_cols = ["interview_id", ROUND_COLUMN, "state"]
    group_keys = [ROUND_COLUMN, "state", "position"]
    price_arrays = materialize(
        interviews.select(
            *id_cols, F.array(*valid_price_columns(questionnaire)).alias("prices")
        )
    )
    prices = price_arrays.selectExpr(
        *id_cols, "posexplode(prices) AS (position, price)"
    ).filter("price IS NOT NULL")
    quartiles = exact_quantiles(
        prices, group_keys, "price", {"q1": 0.25, "q3": 0.75}
    ).filter(F.col("n_values") >= min_prices)

    joined = lookup_join(
        prices,
        materialize(quartiles),
        group_keys,
        spread_by=["interview_id"],
        how="inner",
    )
    too_high = F.expr("price * q1 * q1 > q3 * q3 * q3")
    too_low = F.expr("price * q3 * q3 < q1 * q1 * q1")
    item = label_at("position", questionnaire.prices)
    side = F.when(too_high, "high").otherwise("low")
    return joined.filter(too_high | too_low).select(
        "interview_id", item.alias("item"), "price", "q1", "q3", side.alias("side")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag price outliers within each item, state and round, such as those caused by misplaced decimal points."""
    return find_price_outliers(read_latest_interviews(spark, data_dir))


def read_basket(catalog: DataFrame) -> dict[str, float]:
    """Return the monthly quantity of each item in the household basket."""
    basket_items = catalog.filter("basket_qty > 0 AND NOT isnan(basket_qty)").select(
        "item", "basket_qty"
    )
    return dict(sorted(collect_bounded(basket_items, "the item catalog")))


def compute_basket_cost(
    interviews: DataFrame, basket: Mapping[str, float]
) -> DataFrame:
    """Compute the cost of the basket's retail items per market and round, in local currency and USD.

    Missing market prices are imputed with the county median, falling back to the state and then the country.
    """
    questionnaire = Questionnaire(interviews.schema)
    items = [item for item in basket if item in questionnaire.prices]
    columns = [*(questionnaire.prices[item] for item in items), USD_RATE_COLUMN]
    valid_prices = materialize(
        interviews.select(
            *MARKET_ROUND_KEYS,
            *[positive_or_null(name).alias(name) for name in columns],
        )
    )
    medians = Measure(group_median, columns)

    market_prices = summarise(
        valid_prices, MARKET_ROUND_KEYS, {"in_market": medians}
    ).drop("n_rows")
    for name, area_keys in {
        "in_county": [ROUND_COLUMN, *COUNTY_KEYS],
        "in_state": [ROUND_COLUMN, "state"],
    }.items():
        market_prices = null_safe_join(
            market_prices,
            summarise(valid_prices, area_keys, {name: medians}).drop("n_rows"),
            area_keys,
            "left",
        )
    market_prices = null_safe_join(
        market_prices,
        measure_by_counting(valid_prices, [ROUND_COLUMN], "in_country", medians),
        [ROUND_COLUMN],
        "left",
    )

    observed_prices = F.slice("in_market", 1, len(items))
    fallback_cols = ("in_county", "in_state", "in_country")
    imputed_prices = F.transform(
        observed_prices,
        lambda price, index: F.coalesce(
            price, *[F.get(column, index) for column in fallback_cols]
        ),
    )
    item_costs = F.zip_with(
        constant_array((basket[item] for item in items), "double"),
        "prices",
        operator.mul,
    )
    cost = F.aggregate(item_costs, F.lit(0.0), operator.add)
    n_observed = F.size(F.array_compact(observed_prices))
    metrics = {
        "cost": cost,
        "cost_usd": cost / F.get("in_country", columns.index(USD_RATE_COLUMN)),
        "n_own": n_observed,
        "n_filled": F.size(F.array_compact("prices")) - n_observed,
    }
    return market_prices.withColumn("prices", imputed_prices).select(
        *MARKET_ROUND_KEYS, *alias_columns(metrics)
    )


def basket_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly household basket cost per market and round, imputing missing prices from wider areas."""
    return compute_basket_cost(
        read_latest_interviews(spark, data_dir),
        read_basket(read_table(spark, data_dir, "item_catalog")),
    )


def compute_retail_margins(interviews: DataFrame) -> DataFrame:
    """Compute vendors' median retail-to-wholesale price ratio and the number selling at a loss."""
    questionnaire = Questionnaire(interviews.schema)
    retail = [
        positive_or_null(questionnaire.prices[item])
        for item in questionnaire.wholesale_prices
    ]
    wholesale = [
        positive_or_null(name) for name in questionnaire.wholesale_prices.values()
    ]
    ratios = list(map(operator.truediv, retail, wholesale))
    measures = {
        "n_pairs": Measure(F.count, ratios),
        "median_ratio": Measure(group_median, ratios),
        "n_at_loss": Measure(F.count_if, list(map(operator.lt, retail, wholesale))),
    }
    state_margins = summarise(
        interviews, [ROUND_COLUMN, "state"], measures, costly=True
    ).drop("n_rows")
    return unpivot_arrays(
        state_margins, "item", questionnaire.wholesale_prices, *measures
    ).filter("n_pairs > 0")


def wholesale_retail_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track vendor markups on wholesale prices by state, round and item."""
    return compute_retail_margins(read_latest_interviews(spark, data_dir))


def estimate_price_levels(interviews: DataFrame) -> DataFrame:
    """Estimate each market's overall price level (1 is average) with a two-way fixed effects model.

    The model, log price = market + item-round, controls for markets reporting different items in different rounds.
    """
    questionnaire = Questionnaire(interviews.schema)
    rounds = list_survey_rounds(interviews)
    n_items = len(questionnaire.prices)
    round_start_index = (
        F.array_position(int_array(rounds), F.col(ROUND_COLUMN)).cast("int") - 1
    ) * n_items
    observations = F.transform(
        "price",
        lambda price, index: record(
            occasion=round_start_index + index, value=F.log(price)
        ),
    )
    market_observations = F.sort_array(
        F.flatten(
            F.collect_list(F.filter(observations, lambda obs: obs["value"].isNotNull()))
        )
    )

    markets = (
        build_price_panel(interviews, questionnaire)
        .groupBy(F.struct(*MARKET_KEYS).alias("unit"))
        .agg(market_observations.alias("cells"))
    )
    units = markets.filter("size(cells) > 0").selectExpr(
        "unit", "cells.occasion AS occasions", "cells.value AS values"
    )
    effects = fit_unit_effects(materialize(units), len(rounds) * n_items)
    return effects.selectExpr("unit.*", "n_cells", "exp(effect) AS price_level")


def market_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare overall price levels between markets that report different items in different rounds."""
    return estimate_price_levels(read_latest_interviews(spark, data_dir))
