"""Approximate quantiles and distinct counts using sketches that can be merged across states and rounds."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import row_count
from marketgauge.functions.columns import alias_columns, string_array
from marketgauge.method.questionnaire import Questionnaire
from marketgauge.operators.summaries import Measure, summarise, unpivot_arrays
from marketgauge.runtime.workspace import resolve_output_folder
from marketgauge.schemas import ROUND_COLUMN
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import read_interviews

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# A KLL sketch of this size has a normalised rank error of at most about 0.35%.
QUANTILE_SKETCH_SIZE = 800
# The theta sketch is exact up to 2 ** 14 distinct vendors, with a standard error of 0.8% above that.
VENDOR_SKETCH_BITS = 14


def build_price_sketches(survey: DataFrame) -> DataFrame:
    """Build a quantile ``sketch`` and an exact ``n_prices`` count for each item, state and survey round."""
    questionnaire = Questionnaire(survey.schema)
    prices = questionnaire.known_prices()
    measures = {
        "n_prices": Measure(F.count, prices),
        "sketch": Measure(
            lambda price: F.kll_sketch_agg_double(price, QUANTILE_SKETCH_SIZE), prices
        ),
    }
    state_sketches = summarise(survey, [ROUND_COLUMN, "state"], measures).drop("n_rows")
    return unpivot_arrays(
        state_sketches, "item", questionnaire.prices, *measures
    ).filter("n_prices > 0")


def estimate_price_quantiles(sketches: DataFrame) -> DataFrame:
    """Merge price sketches across rounds and estimate ``QUANTILES`` at state and country level."""
    merge_exprs = alias_columns(
        {
            "n_prices": F.sum("n_prices"),
            "sketch": F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE),
        }
    )
    state_sketches = sketches.groupBy("item", "state").agg(*merge_exprs)
    area_sketches = state_sketches.withColumn(
        "area_level", F.explode(string_array(["state", "country"]))
    )
    area_sketches = area_sketches.groupBy(
        "item", "area_level", F.expr("IF(area_level = 'state', state, NULL) AS state")
    ).agg(*merge_exprs)
    estimates = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
        for name, rank in QUANTILES.items()
    }
    return area_sketches.withColumns(estimates).drop("sketch")


def approx_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rounds: Collection[int] | None = None,
) -> DataFrame:
    """Estimate each item's price quantiles by state and nationally from the stored ``price_sketches``.

    If ``rounds`` is given, only those rounds are read and recomputed; stored sketches are reused for the rest.
    """
    survey = read_interviews(spark, data_dir)
    sketches = build_price_sketches(
        survey
        if rounds is None
        else survey.filter(F.col(ROUND_COLUMN).isin(list(rounds)))
    )
    output_folder = resolve_output_folder(spark, output)
    return estimate_price_quantiles(
        write_table(
            sketches.hint("rebalance", ROUND_COLUMN),
            output_folder,
            "price_sketches",
            [ROUND_COLUMN],
            merge=True,
        )
    )


def estimate_distinct_vendors(survey: DataFrame) -> DataFrame:
    """Count rows and estimate distinct vendors per state and round, per state, per round, and overall.

    The sketch retains the smallest ID hashes, so duplicates and row order do not affect the estimate.
    """
    sketch_bits = F.lit(VENDOR_SKETCH_BITS)
    group_level = F.col("group_level")
    vendor_sketch = F.theta_sketch_agg("vendor_id", sketch_bits)
    state_round_sketches = survey.groupBy("state", ROUND_COLUMN).agg(
        row_count().alias("n"), vendor_sketch.alias("seen")
    )
    grouped = state_round_sketches.withColumn(
        "group_level", F.explode(string_array(["state_round", "state", "round", "all"]))
    ).groupBy(
        group_level,
        F.when(group_level.contains("state"), F.col("state")).alias("state"),
        F.when(group_level.contains("round"), F.col(ROUND_COLUMN)).alias(ROUND_COLUMN),
    )
    n_vendors = F.theta_sketch_estimate(F.theta_union_agg("seen", sketch_bits))
    return grouped.agg(F.sum("n").alias("n_rows"), n_vendors.alias("n_vendors"))


def approx_vendor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct vendors surveyed, by state, by round and overall."""
    return estimate_distinct_vendors(read_interviews(spark, data_dir))
