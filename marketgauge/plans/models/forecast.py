"""Forecast each market's next total score from its last one, adjusted for mean reversion and seasonality."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.columns import alias_columns
from marketgauge.operators.joins import null_safe_join
from marketgauge.plans.models.regression import LinearModel
from marketgauge.runtime.workspace import materialize, resolve_output_folder
from marketgauge.schemas import (
    MARKET_KEYS,
    MARKET_ROUND_KEYS,
    ROUND_COLUMN,
    TOTAL_COLUMN,
)
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import read_published_scores

FEATURES = (
    "to_mean",
    "to_recent_mean",
    "season_sin",
    "season_cos",
    "last_season_sin",
    "last_season_cos",
)
ROUNDS_PER_YEAR = 12


def build_forecast_examples(history: DataFrame, target_round: int) -> DataFrame:
    """Build features for each historical total, with the change to the market's next total as the ``label``.

    Each market's last row holds the features for predicting ``target_round`` and has a null label.
    """
    market_window = Window.partitionBy(*MARKET_KEYS).orderBy(ROUND_COLUMN)
    total = F.col(TOTAL_COLUMN)
    running_mean = F.avg(TOTAL_COLUMN).over(market_window)
    features = {
        "to_mean": running_mean - total,
        "to_recent_mean": F.avg(total).over(market_window.rowsBetween(-2, 0)) - total,
    }
    for name, round_number in {
        "season": F.lead(ROUND_COLUMN, 1, target_round).over(market_window),
        "last_season": F.col(ROUND_COLUMN),
    }.items():
        angle = round_number * (2 * math.pi / ROUNDS_PER_YEAR)
        features |= {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}
    base_columns = {
        "last_total": total,
        "mean_total": running_mean,
        "label": F.lead(total).over(market_window) - total,
        "weight": F.lit(1),
    }
    return history.filter(total.isNotNull()).select(
        *MARKET_ROUND_KEYS, *alias_columns(base_columns), *alias_columns(features)
    )


def score_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast each market's total for the latest round from the rounds before it.

    Publishes ``forecast_model`` and ``forecast_errors``, which compares its RMSE with last-value and mean baselines.
    """
    scores = read_published_scores(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    latest_round = scores.agg(F.max(ROUND_COLUMN)).first()[0] or 0
    examples = materialize(
        build_forecast_examples(
            scores.filter(F.col(ROUND_COLUMN) < latest_round), latest_round
        )
    )
    model = LinearModel.fit(examples.filter("label IS NOT NULL"), FEATURES)
    model.save(folder, "forecast_model")

    actual = scores.filter(F.col(ROUND_COLUMN) == latest_round).select(
        *MARKET_KEYS, F.col(TOTAL_COLUMN).alias("actual")
    )
    forecasts = examples.filter("label IS NULL").withColumn(
        "forecast", F.col("last_total") + model.value()
    )
    forecasts = null_safe_join(forecasts, actual, MARKET_KEYS, "left")
    prediction_columns = ("forecast", "last_total", "mean_total")
    rmse_exprs = [
        f"sqrt(avg(pow({column} - actual, 2))) AS {column}_error"
        for column in prediction_columns
    ]
    write_table(
        forecasts.selectExpr("count(actual) AS n_tested", *rmse_exprs),
        folder,
        "forecast_errors",
    )
    return forecasts.select(*MARKET_KEYS, "last_total", "actual", "forecast")
