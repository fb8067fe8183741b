"""Market label placement for the overall score maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.columns import record
from marketgauge.functions.geometry import bbox_polygon
from marketgauge.functions.labels import clean_market_label, score_label
from marketgauge.operators.joins import null_safe_join
from marketgauge.operators.placement import HIDDEN, label_box, place_labels
from marketgauge.plans.maps.points import market_positions
from marketgauge.plans.maps.style import DEFAULT_STYLE, MapStyle, read_style
from marketgauge.runtime.workspace import materialize, resolve_output_folder
from marketgauge.schemas import (
    MARKET_KEYS,
    MARKET_ROUND_KEYS,
    ROUND_COLUMN,
    TOTAL_COLUMN,
)
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import read_locations, read_published_scores

# Label dimensions on the map, in degrees.
LABEL_HEIGHT, CHARACTER_WIDTH = 0.04, 0.01


def lay_out_labels(
    scores: DataFrame, locations: DataFrame, style: MapStyle = DEFAULT_STYLE
) -> DataFrame:
    """Compute ``map_label``, ``width`` and ``placement`` per round for each scored market that has coordinates."""
    positions = market_positions(locations).filter("x IS NOT NULL")
    text = score_label(
        clean_market_label("location", style.market_replacements), TOTAL_COLUMN
    )
    labels = null_safe_join(scores, positions, MARKET_KEYS).select(
        *MARKET_ROUND_KEYS, "x", "y", text.alias("map_label")
    )
    width = (
        F.array_max(
            F.transform(F.split("map_label", "\n"), lambda line: F.length(line))
        )
        * CHARACTER_WIDTH
    )
    return place_labels(
        materialize(labels.withColumn("width", width)),
        [ROUND_COLUMN],
        MARKET_KEYS,
        LABEL_HEIGHT,
    )


def map_label_placement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Place labels on each round's overall map without overlapping other labels or markets; publish ``label_boxes``."""
    scores = read_published_scores(spark, data_dir)
    locations = read_locations(spark, data_dir)
    labels = lay_out_labels(scores, locations, read_style(spark, data_dir))
    label_polygon = bbox_polygon(record(**label_box(LABEL_HEIGHT)))
    visible_labels = (
        labels.filter(F.col("placement") != HIDDEN)
        .withColumn("geom", label_polygon)
        .drop("width")
    )
    write_table(
        visible_labels.hint("rebalance", ROUND_COLUMN),
        resolve_output_folder(spark, output),
        "label_boxes",
        [ROUND_COLUMN],
    )
    return labels.drop("width")
