"""Model the probability that an item is unavailable in a market in the next survey round."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import group_mode, row_count
from marketgauge.functions.columns import int_array, alias_columns, quoted
from marketgauge.method.questionnaire import Questionnaire
from marketgauge.operators.summaries import Measure, summarise, unpivot_arrays
from marketgauge.plans.models.regression import LinearModel
from marketgauge.plans.panel import (
    read_latest_interviews,
    array_at_round_offset,
    valid_price_columns,
)
from marketgauge.runtime.limits import estimate_sort_partitions
from marketgauge.runtime.sizing import sized_for
from marketgauge.runtime.workspace import resolve_output_folder, save_step
from marketgauge.schemas import MARKET_KEYS, MARKET_ROUND_KEYS, ROUND_COLUMN
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import read_interviews

FEATURES = (
    "unavailable",
    "limited",
    "unavailable_so_far",
    "market_shortages",
    "running_out",
    "price_rise",
)
# Features are rounded to tenths, so training reads one weighted row per distinct feature vector and label
# instead of one per example.
STEPS = 10
# Size of one (market, round, item) row relative to an interview row.
CELL_SIZE_FACTOR = 0.25


def build_supply_panel(
    interviews: DataFrame, questionnaire: Questionnaire
) -> DataFrame:
    """Build per-item arrays of status, unavailable share, stock gap and minimum price for each market and round."""
    availability_cols = list(questionnaire.availability.values())
    measures = {
        "status": Measure(group_mode, availability_cols),
        "unavailable": Measure(
            lambda name: F.expr(f"avg(int({quoted(name)} = 'unavailable'))"),
            availability_cols,
        ),
        "gap": Measure(F.avg, questionnaire.stock_gaps()),
        "price": Measure(F.min, valid_price_columns(questionnaire)),
    }

    def align_to_item_order(array_col: str, items: list[str]) -> Column:
        positions = int_array(
            items.index(item) if item in items else -1
            for item in questionnaire.availability
        )
        return F.transform(positions, lambda position: F.get(array_col, position))

    aligned_cols = {
        "gap": align_to_item_order("gap", list(questionnaire.stocks)),
        "price": align_to_item_order("price", list(questionnaire.prices)),
    }
    return (
        summarise(interviews, MARKET_ROUND_KEYS, measures, costly=True)
        .drop("n_rows")
        .withColumns(aligned_cols)
    )


def build_risk_examples(panel: DataFrame, questionnaire: Questionnaire) -> DataFrame:
    """Compute ``FEATURES`` for each market, item and round with a status, using only that round and earlier ones.

    The label ``actual`` indicates whether the item was unavailable in the next round. The panel is counted
    first to size the partitions, because its rows are shuffled in array form but sorted after expanding to
    one row per item.
    """
    panel = panel.repartition(
        estimate_sort_partitions(
            panel, CELL_SIZE_FACTOR * len(questionnaire.availability)
        ),
        *MARKET_KEYS,
    )
    n_shortages = F.size(F.filter("status", lambda status: status == "unavailable"))
    panel = panel.withColumns(
        {
            "next_status": array_at_round_offset("status", 1),
            "last_price": array_at_round_offset("price", -1),
            "market_shortages": F.try_divide(
                n_shortages, F.size(F.array_compact("status"))
            ),
        }
    )
    array_cols = ("status", "unavailable", "gap", "price", "next_status", "last_price")
    item_rows = unpivot_arrays(
        panel, "item", questionnaire.availability, *array_cols
    ).filter("status IS NOT NULL")
    derived_cols = {
        "unavailable_so_far": F.avg("unavailable").over(
            Window.partitionBy(*MARKET_KEYS, "item").orderBy(ROUND_COLUMN)
        ),
        "limited": F.expr("int(status = 'limited')"),
        "running_out": F.expr("int(gap < 0)"),
        "price_rise": F.tanh(F.log(F.col("price") / F.col("last_price"))),
    }
    features = {name: F.rint(F.zeroifnull(name) * STEPS) / STEPS for name in FEATURES}
    label = F.expr("int(next_status = 'unavailable') AS actual")
    return item_rows.withColumns(derived_cols).select(
        *MARKET_ROUND_KEYS, "item", label, *alias_columns(features)
    )


def fit_risk_model(examples: DataFrame) -> LinearModel:
    """Fit a logistic regression for ``actual`` on the labelled examples."""
    grouped_examples = examples.filter("actual IS NOT NULL").groupBy(
        *FEATURES, F.col("actual").alias("label")
    )
    return LinearModel.fit(
        grouped_examples.agg(row_count().alias("weight")), FEATURES, logistic=True
    )


def shortage_risk_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict item shortages per market in the latest round from earlier availability, stock and prices.

    The latest round is held out and used only for evaluation. Writes the ``shortage_risk_model``,
    ``shortage_risks`` and ``shortage_risk_errors`` outputs.
    """
    interviews = read_latest_interviews(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    questionnaire = Questionnaire(interviews.schema)
    with sized_for(read_interviews(spark, data_dir)):
        panel = save_step(build_supply_panel(interviews, questionnaire))
    base_round = (panel.agg(F.max(ROUND_COLUMN)).first()[0] or 0) - 1
    examples = build_risk_examples(panel, questionnaire)

    model = fit_risk_model(examples.filter(F.col(ROUND_COLUMN) < base_round))
    model.save(folder, "shortage_risk_model")
    predictions = examples.filter(F.col(ROUND_COLUMN) == base_round).withColumn(
        "risk", model.probability()
    )
    predictions = write_table(
        predictions.select(*MARKET_KEYS, "item", "actual", "risk"),
        folder,
        "shortage_risks",
    )
    error_metrics = predictions.selectExpr(
        "count(actual) AS n_tested",
        "avg(pow(risk - actual, 2)) AS model_error",
        "var_pop(actual) AS constant_error",
    )
    write_table(error_metrics, folder, "shortage_risk_errors")
    return predictions
