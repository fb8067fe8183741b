"""Maps for country offices with custom key names, goods and pillar weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.columns import constant_array, row_sum
from marketgauge.method.standard import STANDARD, WEIGHTS
from marketgauge.plans.intake.uploads import score_each_upload
from marketgauge.plans.maps.atlas import SCALE_TOLERANCE
from marketgauge.plans.maps.legends import (
    WEIGHT_COLUMNS,
    publish_legends,
    scales_from_weights,
    scheme_weights,
)
from marketgauge.plans.maps.points import market_map_table, market_positions
from marketgauge.plans.maps.style import DEFAULT_STYLE, MapStyle, read_style
from marketgauge.runtime.files import Folder
from marketgauge.runtime.workspace import (
    collect_bounded,
    materialize,
    resolve_output_folder,
)
from marketgauge.schemas import MARKET_KEYS, PILLARS, TOTAL_COLUMN, require_columns
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import read_locations, read_repartitioned, read_table


def reweight_by_scheme(scores: DataFrame, schemes: DataFrame) -> DataFrame:
    """Reweight standard scores, returning one row per input row and scheme with the scheme's name and weights."""
    schemes = schemes.select("scheme", *WEIGHT_COLUMNS.values())
    scheme_rows = [
        row.asDict() for row in collect_bounded(schemes, "the weight schemes")
    ]
    scores_by_scheme = scores.select(
        "*", F.inline(constant_array(scheme_rows, schemes.schema.simpleString()))
    )
    reweighted = {
        pillar: F.col(pillar) / WEIGHTS[pillar] * weight
        for pillar, weight in scheme_weights().items()
    }
    return scores_by_scheme.withColumns(reweighted).withColumn(
        TOTAL_COLUMN, row_sum(PILLARS)
    )


def publish_upload_maps(
    lines: DataFrame,
    schemes: DataFrame,
    locations: DataFrame,
    folder: Folder,
    keys: Sequence[str] = MARKET_KEYS,
    style: MapStyle = DEFAULT_STYLE,
) -> DataFrame:
    """Score each uploaded file under each weight scheme, and publish the data for its six maps.

    Writes the rejected files and records, ``scores`` with their weights, ``metric_points`` partitioned by metric,
    and ``legends``. The colour scales for the points are derived from the saved weights.
    """
    require_columns(schemes, ["scheme", *WEIGHT_COLUMNS.values()], "the weight schemes")
    require_columns(locations, [*MARKET_KEYS, "x", "y"], "the market list")
    scores = reweight_by_scheme(
        score_each_upload(lines, folder, STANDARD, keys), schemes
    )
    saved_scores = write_table(scores, folder, "scores")
    positions = materialize(market_positions(locations))
    points = market_map_table(
        saved_scores,
        positions,
        scales_from_weights(scheme_weights()),
        style,
        SCALE_TOLERANCE,
    )
    publish_legends(schemes, folder)
    return write_table(
        points.drop(*WEIGHT_COLUMNS.values()), folder, "metric_points", ["metric"]
    )


def adapted_country_maps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the data for all six maps from each country office's survey file, using its own goods and weights."""
    lines = read_repartitioned(spark, data_dir, "survey_csv_lines")
    schemes = read_table(spark, data_dir, "weight_schemes")
    folder = resolve_output_folder(spark, output)
    style = read_style(spark, data_dir)
    return publish_upload_maps(
        lines, schemes, read_locations(spark, data_dir), folder, style=style
    ).select(
        "upload_id",
        "scheme",
        *MARKET_KEYS,
        "metric",
        "name",
        "x",
        "y",
        "score",
        "max_score",
        "fill_pos",
        "legend_title",
    )
