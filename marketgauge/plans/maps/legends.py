"""Build the colour scales and legends of the six score maps from pillar weights."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.columns import nan_to_null, record
from marketgauge.functions.labels import FILL_STOPS, legend_title
from marketgauge.runtime.files import Folder
from marketgauge.runtime.workspace import resolve_output_folder, create_small_dataframe
from marketgauge.schemas import PILLARS, TOTAL_COLUMN, require_columns
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import read_table

WEIGHT_COLUMNS = {pillar: f"w_{pillar}" for pillar in PILLARS}


def scales_from_weights[Top: (float, Column)](
    weights: Mapping[str, Top],
) -> dict[str, Top]:
    """Return each map's colour scale maximum: the weight for a pillar, or the sum of weights for the total."""
    return {TOTAL_COLUMN: sum(weights.values()), **weights}


def scheme_weights() -> dict[str, Column]:
    """Return each pillar's weight column in a weight schemes table, converting NaN to null."""
    return {
        pillar: nan_to_null(column_name)
        for pillar, column_name in WEIGHT_COLUMNS.items()
    }


def single_scheme_table(
    spark: SparkSession, weights: Mapping[str, float], scheme_name: str = "own"
) -> DataFrame:
    """Create a single-row weight schemes DataFrame from the given pillar weights."""
    schema = ", ".join(
        [
            "scheme string",
            *(f"{column_name} double" for column_name in WEIGHT_COLUMNS.values()),
        ]
    )
    return create_small_dataframe(
        spark, [(scheme_name, *(float(weights[pillar]) for pillar in PILLARS))], schema
    )


def legend_table(schemes_df: DataFrame) -> DataFrame:
    """Build the legend table, with one row per ``scheme``, ``metric`` and colour ``stop``."""
    require_columns(
        schemes_df, ["scheme", *WEIGHT_COLUMNS.values()], "the weight schemes"
    )
    scales = [
        record(metric=F.lit(metric), max_score=max_score)
        for metric, max_score in scales_from_weights(scheme_weights()).items()
    ]
    stop_values = F.lit(0.0), F.col("max_score") / 2, F.col("max_score")
    stops = [
        record(stop=F.lit(stop), stop_value=value, colour=F.lit(colour))
        for (stop, colour), value in zip(FILL_STOPS.items(), stop_values)
    ]
    return schemes_df.select("scheme", F.inline(F.array(*scales))).select(
        "scheme",
        "metric",
        F.inline(F.array(*stops)),
        "max_score",
        legend_title("metric").alias("legend_title"),
    )


def publish_legends(schemes_df: DataFrame, output_folder: Folder) -> DataFrame:
    """Write the ``legends`` table, which joins to map points on ``scheme`` and ``metric``."""
    return write_table(legend_table(schemes_df), output_folder, "legends")


def map_legends(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the legend title, range and colour stops of all six score maps for each weight scheme."""
    return publish_legends(
        read_table(spark, data_dir, "weight_schemes"),
        resolve_output_folder(spark, output),
    )
