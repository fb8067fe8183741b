"""Resumable pipeline that builds the data for all six maps from the raw survey."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.geometry import boxes_intersect, point_box
from marketgauge.functions.sphere import points_from_xy
from marketgauge.method.pillars import Method
from marketgauge.method.standard import STANDARD
from marketgauge.plans.maps.base import BaseMap
from marketgauge.plans.maps.legends import (
    publish_legends,
    scales_from_weights,
    single_scheme_table,
)
from marketgauge.plans.maps.points import market_map_table
from marketgauge.plans.maps.style import DEFAULT_STYLE, MapStyle, read_style
from marketgauge.plans.scoring.scorecard import Scorecard
from marketgauge.runtime.workspace import resolve_output_folder
from marketgauge.schemas import MARKET_KEYS, require_columns
from marketgauge.sources.ledger import Ledger
from marketgauge.sources.sinks import write_scores_csv, write_table
from marketgauge.sources.tables import read_interviews, read_locations, read_table

# A newly computed score can exceed its scale's maximum because of floating-point rounding.
SCALE_TOLERANCE = 1e-9
POINT_SCHEMA = """state string, county string, location string, metric string, name string, x double, y double,
    score double, fill_pos double, outline string, on_map boolean"""


def run_stages(ledger: Ledger, stages: Mapping[str, Callable[[], None]]) -> None:
    """Run the stages in order, checkpointing progress. An interrupted run resumes; a completed run starts over."""
    finished = ledger.state().get("finished", [])
    if finished == list(stages):
        finished = []
    for name, stage in stages.items():
        if name not in finished:
            stage()
            finished.append(name)
            ledger.record({"finished": finished})


def survey_to_map_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    method: Method = STANDARD,
    style: MapStyle = DEFAULT_STYLE,
) -> DataFrame:
    """Build the data for all six maps from the raw survey: scores, base map and market points.

    All inputs are validated before the first write. Publishes ``scores`` (and ``market_scores`` as CSV), the
    base map with its labels, ``metric_points`` partitioned by metric, and ``legends``.
    """
    survey = read_interviews(spark, data_dir)
    locations = read_locations(spark, data_dir)
    require_columns(survey, MARKET_KEYS, "the survey")
    require_columns(locations, [*MARKET_KEYS, "x", "y"], "the market list")
    scorecard = Scorecard(survey.schema, method.indicators, method.naming)
    style = read_style(spark, data_dir, style)
    base_map = BaseMap(read_table(spark, data_dir, "boundaries"), style)
    folder = resolve_output_folder(spark, output)

    def save_scores() -> None:
        scores = write_table(
            scorecard.scores(scorecard.measure(survey), method, keep=MARKET_KEYS),
            folder,
            "scores",
        )
        write_scores_csv(scores, folder, "market_scores")

    def save_base_map() -> None:
        base_map.publish_layers(folder)
        base_map.publish_labels(folder)

    def save_points() -> None:
        scores = spark.read.parquet(str(folder / "scores"))
        points = market_map_table(
            scores,
            locations,
            scales_from_weights(method.weights),
            style,
            SCALE_TOLERANCE,
        )
        on_map = boxes_intersect(
            point_box(F.col("x"), F.col("y")), base_map.box
        ).eqNullSafe(True)
        write_table(
            points_from_xy(points.withColumn("on_map", on_map)),
            folder,
            "metric_points",
            ["metric"],
        )
        publish_legends(single_scheme_table(spark, method.weights), folder)

    run_stages(
        Ledger(folder / "_progress"),
        {"scores": save_scores, "base map": save_base_map, "points": save_points},
    )
    points = spark.read.schema(POINT_SCHEMA).parquet(str(folder / "metric_points"))
    return points.select(
        *MARKET_KEYS,
        "metric",
        "name",
        "x",
        "y",
        "score",
        "fill_pos",
        "outline",
        "on_map",
    )
