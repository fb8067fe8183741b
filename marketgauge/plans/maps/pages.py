"""Render saved scores as a printable map page for every state, survey round and metric.

All pages of a sheet share one base map drawing. See ``paper`` for the page elements.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions import svg
from marketgauge.functions.antimeridian import unwrap_longitude
from marketgauge.method.pillars import Method
from marketgauge.method.standard import STANDARD, WEIGHTS
from marketgauge.operators.arcs import central_meridian, centre_on_meridian
from marketgauge.operators.revisions import list_survey_rounds
from marketgauge.plans.maps import paper
from marketgauge.plans.maps.base import sheet_windows
from marketgauge.plans.maps.legends import scales_from_weights
from marketgauge.plans.maps.page_labels import render_placed_labels, with_placement
from marketgauge.plans.maps.paper import (
    PAGE,
    PAGE_TAGS,
    Depth,
    build_svg_elements,
    expand_to_pages,
)
from marketgauge.plans.maps.points import market_positions
from marketgauge.plans.maps.scale_bars import bar_marks
from marketgauge.plans.maps.style import DEFAULT_STYLE, MapStyle, read_style
from marketgauge.runtime.files import Folder
from marketgauge.runtime.limits import estimate_partitions_for_rows
from marketgauge.runtime.sizing import sized_for
from marketgauge.runtime.workspace import resolve_output_folder, scratch_tables
from marketgauge.schemas import BOUNDARY_COLUMNS, MARKET_ROUND_KEYS, ROUND_COLUMN
from marketgauge.sources.drawings import list_drawing_files, write_drawings
from marketgauge.sources.sinks import publishing
from marketgauge.sources.tables import (
    read_locations,
    read_published_scores,
    read_table,
    select_layers,
)

# Size of one marker's symbol and label relative to an interview row.
MARKER_WEIGHT = 0.5


def publish_atlas(
    scores: DataFrame,
    locations: DataFrame,
    boundaries: DataFrame,
    folder: Folder,
    style: MapStyle = DEFAULT_STYLE,
    weights: Mapping[str, float] = WEIGHTS,
    on_globe: bool = False,
    tidy_labels: bool = False,
) -> DataFrame:
    """Validate the inputs, publish the ``atlas`` folder with a single rename, and return its ``markers`` table.

    The folder contains the ``pages``, the ``bases`` they link to, the ``markers`` on each page, and the ``off_page``
    table of unplaced scored markets with the reason. A market appears on every sheet whose window contains it.
    With ``on_globe``, edges follow the shorter way around the globe, and sheets may cross the antimeridian.
    Labels default to the right of their marker; with ``tidy_labels``, each is placed at a free corner or hidden.
    """
    spark = scores.sparkSession
    scales = scales_from_weights(weights)
    paper.validate_inputs(scores, locations, boundaries, scales)
    scores = scores.select(*MARKET_ROUND_KEYS, *scales)
    boundaries = boundaries.select(*BOUNDARY_COLUMNS)

    with scratch_tables(spark) as save, publishing(folder, "atlas") as staging:
        meridian = (
            central_meridian(select_layers(boundaries, "states")) if on_globe else 0.0
        )
        boundaries = (
            save(centre_on_meridian(boundaries, meridian)) if on_globe else boundaries
        )
        sheets = save(sheet_windows(boundaries, style))
        positions = save(market_positions(locations))
        unwrapped_positions = positions.withColumn(
            "x", unwrap_longitude(F.col("x"), meridian)
        )
        page_positions = save(
            paper.project_markets_to_sheets(unwrapped_positions, sheets, style)
        )
        paper.find_unplaced_markets(scores, positions, page_positions).write.parquet(
            str(staging / "off_page")
        )
        markers = paper.page_markers(scores, page_positions, scales)
        markers = (
            with_placement(markers, ["sheet_id", ROUND_COLUMN], save)
            if tidy_labels
            else markers
        )
        with sized_for(scores):
            markers.write.parquet(str(staging / "markers"))

        ticks = save(bar_marks(select_layers(boundaries, "states"), style))
        base_maps = paper.base_elements(boundaries, sheets, ticks, style, save)
        write_drawings(
            base_maps.union(build_svg_elements(sheets, ["sheet_id"], PAGE_TAGS)),
            ["sheet_id"],
            staging / "bases",
        )
        templates = _page_elements(
            list_drawing_files(staging / "bases", "sheet_id"),
            list_survey_rounds(scores),
            scales,
        )
        markers = spark.read.parquet(str(staging / "markers"))
        symbols = build_svg_elements(
            markers, PAGE, {Depth.MARKERS: paper.marker_symbol()}
        )
        labels = (
            render_placed_labels(markers, PAGE)
            if tidy_labels
            else _render_right_side_labels(markers)
        )
        weighted_rows = markers.count() * MARKER_WEIGHT
        with sized_for(markers, weighted_rows):
            write_drawings(
                templates.union(symbols).union(labels),
                PAGE,
                staging / "pages",
                estimate_partitions_for_rows(markers, weighted_rows),
            )
    return spark.read.parquet(str(folder / "atlas" / "markers"))


def state_score_atlas(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Render the overall map and five pillar maps for every state and survey round as printable SVG pages."""
    tables = read_published_scores(spark, data_dir), read_locations(spark, data_dir)
    boundaries = read_table(spark, data_dir, "boundaries")
    style = read_style(spark, data_dir)
    return publish_atlas(
        *tables, boundaries, resolve_output_folder(spark, output), style, method.weights
    )


def _page_elements(
    base_files: DataFrame, rounds: Sequence[int], scales: Mapping[str, float]
) -> DataFrame:
    """Build the elements every page has, even without markets: the link to its sheet's base map, and the legend."""
    base_href = F.concat(F.lit("../" * (len(PAGE) + 1) + "bases/"), "file")
    markup = {
        **PAGE_TAGS,
        Depth.BASE: svg.overlay(base_href),
        Depth.LEGEND: paper.render_legend(base_files.sparkSession),
    }
    return build_svg_elements(expand_to_pages(base_files, rounds, scales), PAGE, markup)


def _render_right_side_labels(markers: DataFrame) -> DataFrame:
    x = svg.points(F.col("page_x")) + paper.MARKER_RADIUS + 2
    y = svg.points(F.col("page_y")) - 1
    labels = markers.withColumn("label_x", x.cast("string"))
    return build_svg_elements(
        labels,
        PAGE,
        {Depth.LABELS: paper.marker_label(F.col("map_label"), F.col("label_x"), y)},
    )
