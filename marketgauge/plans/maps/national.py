"""Render the national overall map and five pillar maps as printable pages for every survey round.

A national page shows every county and market, which is too much data for a single task to write. The base map and
markers are therefore written as transparent overlays of bounded size. A page contains only the overlay links, the
legend and the placed labels, whose number is bounded by the page area.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions import svg
from marketgauge.functions.antimeridian import unwrap_longitude
from marketgauge.method.pillars import Method
from marketgauge.method.standard import STANDARD, WEIGHTS
from marketgauge.operators.arcs import central_meridian, centre_on_meridian
from marketgauge.operators.revisions import list_survey_rounds
from marketgauge.operators.spatial import layer_bbox
from marketgauge.plans.maps import paper
from marketgauge.plans.maps.legends import scales_from_weights
from marketgauge.plans.maps.page_labels import render_placed_labels, with_placement
from marketgauge.plans.maps.paper import (
    PAGE_TAGS,
    Depth,
    build_svg_elements,
    expand_to_pages,
)
from marketgauge.plans.maps.points import market_positions
from marketgauge.plans.maps.scale_bars import bar_marks
from marketgauge.plans.maps.style import DEFAULT_STYLE, MapStyle, read_style
from marketgauge.runtime.files import Folder
from marketgauge.runtime.workspace import (
    resolve_output_folder,
    scratch_tables,
    create_small_dataframe,
)
from marketgauge.schemas import BOUNDARY_COLUMNS, MARKET_ROUND_KEYS, ROUND_COLUMN
from marketgauge.sources.drawings import write_drawings, write_overlays
from marketgauge.sources.sinks import publishing
from marketgauge.sources.tables import (
    read_locations,
    read_published_scores,
    read_table,
    select_layers,
)

PAGE = (ROUND_COLUMN, "metric")
# The country is rendered like a state sheet, using this sheet ID.
SHEET_ID = 0


def publish_national_maps(
    scores: DataFrame,
    locations: DataFrame,
    boundaries: DataFrame,
    folder: Folder,
    style: MapStyle = DEFAULT_STYLE,
    weights: Mapping[str, float] = WEIGHTS,
    on_globe: bool = False,
) -> DataFrame:
    """Validate the inputs, publish the ``national_maps`` folder with a single rename, and return its ``markers``.

    The folder contains the ``pages``, the ``base`` and ``symbols`` overlays they link to, the ``markers`` table with
    each label's ``placement``, and the ``off_page`` table of unplaced scored markets. Pages cover all states plus a
    margin; no pages are written if there are no states. With ``on_globe``, the country may cross the antimeridian.
    """
    spark = scores.sparkSession
    scales = scales_from_weights(weights)
    start_tag = PAGE_TAGS[Depth.START]
    paper.validate_inputs(scores, locations, boundaries, scales)
    scores = scores.select(*MARKET_ROUND_KEYS, *scales)
    boundaries = boundaries.select(*BOUNDARY_COLUMNS)

    with scratch_tables(spark) as save, publishing(folder, "national_maps") as staging:
        meridian = (
            central_meridian(select_layers(boundaries, "states")) if on_globe else 0.0
        )
        boundaries = (
            save(centre_on_meridian(boundaries, meridian)) if on_globe else boundaries
        )
        sheet = country_sheet(boundaries, style)
        positions = save(market_positions(locations))
        unwrapped_positions = positions.withColumn(
            "x", unwrap_longitude(F.col("x"), meridian)
        )
        page_positions = save(
            paper.project_markets_to_sheets(unwrapped_positions, sheet, style)
        )
        paper.find_unplaced_markets(scores, positions, page_positions).write.parquet(
            str(staging / "off_page")
        )

        markers = paper.page_markers(scores, page_positions, scales).drop("sheet_id")
        with_placement(markers, [ROUND_COLUMN], save).write.parquet(
            str(staging / "markers")
        )
        markers, rounds = spark.read.parquet(
            str(staging / "markers")
        ), list_survey_rounds(scores)

        ticks = save(
            bar_marks(boundaries, style)
            .filter("sheet_id IS NULL")
            .fillna({"sheet_id": SHEET_ID})
        )
        base = write_overlays(
            paper.base_elements(boundaries, sheet, ticks, style, save),
            [],
            staging / "base",
            start_tag,
        )
        symbols = build_svg_elements(
            markers, PAGE, {Depth.MARKERS: paper.marker_symbol()}
        )
        page_elements = [
            build_svg_elements(
                expand_to_pages(sheet, rounds, scales),
                PAGE,
                {**PAGE_TAGS, Depth.LEGEND: paper.render_legend(spark)},
            ),
            _overlay_links(expand_to_pages(base, rounds, scales), "base"),
            _overlay_links(
                write_overlays(symbols, PAGE, staging / "symbols", start_tag), "symbols"
            ),
            render_placed_labels(markers, PAGE),
        ]
        write_drawings(
            reduce(DataFrame.unionByName, page_elements), PAGE, staging / "pages"
        )
    return spark.read.parquet(str(folder / "national_maps" / "markers"))


def national_score_maps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    method: Method = STANDARD,
) -> DataFrame:
    """Render the six national maps for every survey round, with non-overlapping labels."""
    tables = read_published_scores(spark, data_dir), read_locations(spark, data_dir)
    boundaries = read_table(spark, data_dir, "boundaries")
    style = read_style(spark, data_dir)
    return publish_national_maps(
        *tables, boundaries, resolve_output_folder(spark, output), style, method.weights
    )


def country_sheet(boundaries: DataFrame, style: MapStyle = DEFAULT_STYLE) -> DataFrame:
    """Return a single sheet whose ``window`` covers all states, or no rows if the states have no vertices."""
    sheet = create_small_dataframe(
        boundaries.sparkSession, [(SHEET_ID,)], "sheet_id bigint"
    )
    sheet = sheet.withColumn(
        "window", layer_bbox(select_layers(boundaries, "states"), style.margin)
    )
    return sheet.filter("window.xmin IS NOT NULL")


def _overlay_links(overlays: DataFrame, subfolder: str) -> DataFrame:
    href = F.concat(F.lit("../" * (len(PAGE) + 1) + f"{subfolder}/"), "file")
    return overlays.select(
        F.col(ROUND_COLUMN).cast("int"),
        "metric",
        "depth",
        svg.overlay(href).alias("markup"),
    )
