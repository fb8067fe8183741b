"""SVG components of a printed map: the page, base map, market symbols and legend.

Each page element is a row with its SVG ``markup`` and its ``depth`` (z-order). Clipping, projection and colouring
are therefore ordinary Spark transformations, and a page is only assembled in the file writer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from enum import IntEnum
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions import svg
from marketgauge.functions.columns import int_array, alias_columns, record
from marketgauge.functions.geometry import (
    bbox_polygon,
    boxes_intersect,
    clip_shape,
    point_box,
)
from marketgauge.functions.labels import (
    clean_market_label,
    format_score,
    legend_title,
    missing_score_outline,
    score_label,
)
from marketgauge.functions.wrapping import balanced_wrap
from marketgauge.operators.joins import null_safe_join
from marketgauge.operators.spatial import crop_to_parts, overlap_join, split_polygons
from marketgauge.plans.maps.base import filter_disputed, filter_neighbours
from marketgauge.plans.maps.points import SCORE_COLOURS, score_fills
from marketgauge.plans.maps.scale_bars import bar_boxes
from marketgauge.plans.maps.style import MapStyle
from marketgauge.runtime.workspace import TableWriter
from marketgauge.schemas import (
    BOUNDARY_COLUMNS,
    MARKET_KEYS,
    MARKET_ROUND_KEYS,
    ROUND_COLUMN,
    require_columns,
)
from marketgauge.sources.tables import select_layers

PAGE = ("sheet_id", ROUND_COLUMN, "metric")
PAGE_WIDTH, PAGE_HEIGHT = 10.6, 6.8
# Base map colours.
LAND, DISPUTED_LAND, PAPER, STATE_BORDER, COUNTRY_BORDER, INK = (
    "#E3E5E6",
    "#F5F5F5",
    "#FFFFFF",
    "#B3B3B3",
    "#595959",
    "#000000",
)
# Marker radius, and the left edge, top and width of the legend's colour ramp, in points.
MARKER_RADIUS = 4
RAMP_LEFT = 24
RAMP_TOP = 42
RAMP_WIDTH = 120
RAMP_STEPS = 40
LEGEND_AREA = {
    "x": RAMP_LEFT - 10,
    "y": RAMP_TOP - 30,
    "width": RAMP_WIDTH + 22,
    "height": 53,
}
LABEL_FONT_SIZE = 6.5

Depth = IntEnum(
    "Depth",
    "START BASE DISPUTED NAMES COUNTIES STATES BORDERS FRAME BAR MARKERS LABELS LEGEND END",
)
PAGE_TAGS = {Depth.START: svg.start(PAGE_WIDTH, PAGE_HEIGHT), Depth.END: svg.END}


def on_page(x: Column, y: Column) -> tuple[Column, Column]:
    """Project to inches from the page's top left, with the row's ``window`` centred, north up and scaled to fit.

    Longitude is scaled by the cosine of the window's central latitude (an equirectangular projection).
    """
    window = F.col("window")
    centre_x, centre_y = (
        (window[f"{axis}min"] + window[f"{axis}max"]) / 2 for axis in "xy"
    )
    width, height = (window[f"{axis}max"] - window[f"{axis}min"] for axis in "xy")
    cos_lat = F.cos(F.radians(centre_y))
    scale = F.least(PAGE_WIDTH / (width * cos_lat), PAGE_HEIGHT / height)
    return (
        PAGE_WIDTH / 2 + (x - centre_x) * cos_lat * scale,
        PAGE_HEIGHT / 2 - (y - centre_y) * scale,
    )


def validate_inputs(
    scores: DataFrame,
    locations: DataFrame,
    boundaries: DataFrame,
    scales: Mapping[str, float],
) -> None:
    """Raise an error if an input table is missing a column required to render the pages."""
    require_columns(scores, [*MARKET_ROUND_KEYS, *scales], "the score table")
    require_columns(locations, [*MARKET_KEYS, "x", "y"], "the market list")
    require_columns(boundaries, BOUNDARY_COLUMNS, "the boundary table")


def project_markets_to_sheets(
    positions: DataFrame, sheets: DataFrame, style: MapStyle
) -> DataFrame:
    """Return each market's ``name``, ``page_x`` and ``page_y`` on every sheet whose window contains it."""
    x, y = F.col("x"), F.col("y")
    sheet_markets = overlap_join(
        positions.withColumn("spot", point_box(x, y)), sheets, "spot", "window"
    )
    page_x, page_y = on_page(x, y)
    columns = {
        "page_x": page_x,
        "page_y": page_y,
        "name": clean_market_label("location", style.market_replacements),
    }
    return sheet_markets.select(*MARKET_KEYS, "sheet_id", *alias_columns(columns))


def find_unplaced_markets(
    scores: DataFrame, positions: DataFrame, page_positions: DataFrame
) -> DataFrame:
    """Return the scored markets that do not appear on any sheet, with the ``reason``."""
    unplaced = null_safe_join(
        scores.select(*MARKET_ROUND_KEYS),
        page_positions.select(*MARKET_KEYS),
        MARKET_KEYS,
        "left_anti",
    )
    reason = F.when(F.isnull("n_listings"), "not in the market list").when(
        F.isnull("x"), "no valid position"
    )
    unplaced = null_safe_join(unplaced, positions, MARKET_KEYS, "left").withColumn(
        "reason", reason.otherwise("outside every sheet")
    )
    return unplaced.select(*MARKET_ROUND_KEYS, "x", "y", "reason")


def page_markers(
    scores: DataFrame, page_positions: DataFrame, scales: Mapping[str, float]
) -> DataFrame:
    """Return one row per scored market on each page, with its position, ``fill``, ``outline`` and ``map_label``."""
    symbol_columns = {
        "outline": missing_score_outline("score"),
        "map_label": score_label("name", "score"),
    }
    markers = score_fills(null_safe_join(scores, page_positions, MARKET_KEYS), scales)
    return markers.select(
        *PAGE, *MARKET_KEYS, "page_x", "page_y", "fill", *alias_columns(symbol_columns)
    )


def build_svg_elements(
    df: DataFrame, keys: Sequence[str], markup: Mapping[Depth, Column | str]
) -> DataFrame:
    """Explode each row into one ``markup`` row per ``depth``, retaining the ``keys`` that identify its drawing."""
    entries = [
        record(depth=F.lit(depth.value), markup=F.lit(text))
        for depth, text in markup.items()
    ]
    return df.select(*keys, F.inline(F.array(*entries)))


def base_elements(
    boundaries: DataFrame,
    sheets: DataFrame,
    ticks: DataFrame,
    style: MapStyle,
    save: TableWriter,
) -> DataFrame:
    """Build each sheet's base map elements: clipped layers, neighbouring country labels, frame and scale bar."""

    def render_path(fill: svg.AttributeValue, stroke: str, width: float) -> Column:
        return svg.element(
            "path",
            d=F.col("d"),
            fill=fill,
            fill_rule="evenodd",
            stroke=stroke,
            stroke_width=width,
        )

    def with_path_data(df: DataFrame, shape: Column) -> DataFrame:
        return df.withColumn("d", svg.shape_to_path_data(shape, on_page)).drop("geom")

    def render_centred_text(
        text: Column, y_offset: svg.AttributeValue, **attributes: svg.AttributeValue
    ) -> Column:
        x, y = map(svg.points, on_page(F.col("x"), F.col("y")))
        return svg.multiline_text(
            text, x, y + y_offset, text_anchor="middle", **attributes
        )

    polygons = split_polygons(select_layers(boundaries, "base", "counties", "states"))
    parts = save(
        with_path_data(
            crop_to_parts(overlap_join(polygons, sheets, "box", "window")),
            F.col("geom"),
        )
    )
    countries, counties, states = (
        select_layers(parts, layer) for layer in ("base", "counties", "states")
    )
    centroid = [
        (F.sum(F.col(axis) * F.col("area")) / F.sum("area")).alias(axis)
        for axis in "xy"
    ]
    neighbours = (
        filter_neighbours(countries, style)
        .groupBy("sheet_id", "window", "feature_id", "map_lab")
        .agg(*centroid)
    )
    name_label = render_centred_text(
        balanced_wrap("map_lab", style.label_width)["wrapped"],
        0,
        font_size=8.5,
        font_weight="bold",
    )

    window = F.col("window")
    boxes = with_path_data(
        bar_boxes(ticks).join(sheets, "sheet_id"), clip_shape("geom", window)
    ).filter("d <> ''")
    ticks = ticks.join(sheets, "sheet_id").filter(
        boxes_intersect(point_box(F.col("x"), F.col("y")), window)
    )

    layers = [
        (
            with_path_data(sheets, bbox_polygon(window)),
            {Depth.FRAME: render_path("none", LAND, 3.8)},
        ),
        (
            countries,
            {
                Depth.BASE: render_path(LAND, "none", 0),
                Depth.BORDERS: render_path("none", COUNTRY_BORDER, 1.3),
            },
        ),
        (
            filter_disputed(countries),
            {Depth.DISPUTED: render_path(DISPUTED_LAND, "none", 0)},
        ),
        (neighbours, {Depth.NAMES: name_label}),
        (counties, {Depth.COUNTIES: render_path(PAPER, LAND, 0.4)}),
        (states, {Depth.STATES: render_path("none", STATE_BORDER, 1.1)}),
        (boxes, {Depth.BAR: render_path(F.col("fill"), INK, 0.8)}),
        (ticks, {Depth.BAR: render_centred_text(F.col("label"), 8, font_size=6)}),
    ]
    return reduce(
        DataFrame.union,
        [build_svg_elements(df, ["sheet_id"], markup) for df, markup in layers],
    )


def expand_to_pages(
    df: DataFrame, rounds: Sequence[int], scales: Mapping[str, float]
) -> DataFrame:
    """Replicate each row per survey round and ``metric``, adding the metric's ``max_score``."""
    metrics = F.array(
        *[
            record(metric=F.lit(name), max_score=F.lit(float(max_score)))
            for name, max_score in scales.items()
        ]
    )
    return df.withColumn(ROUND_COLUMN, F.explode(int_array(rounds))).select(
        "*", F.inline(metrics)
    )


def render_legend(spark: SparkSession) -> Column:
    """Render the legend. Viewers interpolate in sRGB, so the ramp needs many stops to match the marker colours."""
    offset = F.col("id") / RAMP_STEPS
    steps = SCORE_COLOURS.paint(spark.range(RAMP_STEPS + 1, numPartitions=1), offset)
    stop = svg.element("stop", offset=offset, stop_color=F.col("fill"))
    stops = "".join(row[0] for row in steps.select(stop).collect())

    def render_tick_label(fraction: float) -> Column:
        value = format_score(fraction * F.col("max_score"))
        x = RAMP_LEFT + fraction * RAMP_WIDTH
        return svg.multiline_text(
            value, x, RAMP_TOP + 17, font_size=7, text_anchor="middle"
        )

    return F.concat(
        svg.element("rect", **LEGEND_AREA, fill=PAPER),
        svg.multiline_text(
            legend_title("metric"),
            RAMP_LEFT,
            RAMP_TOP - 16,
            font_size=10,
            font_weight="bold",
        ),
        svg.multiline_text(
            F.format_string("Survey round %s", ROUND_COLUMN),
            RAMP_LEFT,
            RAMP_TOP - 6,
            font_size=7,
        ),
        svg.element("linearGradient", F.lit(stops), id="ramp"),
        svg.element(
            "rect",
            x=RAMP_LEFT,
            y=RAMP_TOP,
            width=RAMP_WIDTH,
            height=8,
            fill="url(#ramp)",
        ),
        *map(render_tick_label, (0.0, 0.5, 1.0)),
    )


def marker_symbol() -> Column:
    """Render the SVG circle for a ``page_markers`` row. The circle is hollow if ``fill`` is null."""
    x = svg.points(F.col("page_x"))
    y = svg.points(F.col("page_y"))
    fill = F.coalesce("fill", F.lit("none"))
    return svg.element(
        "circle", cx=x, cy=y, r=MARKER_RADIUS, fill=fill, stroke=F.col("outline")
    )


def marker_label(
    text: Column, x: Column, y: Column, **attributes: svg.AttributeValue
) -> Column:
    """Render a market label with a halo to keep it legible over borders."""
    halo = {
        "stroke": PAPER,
        "stroke_width": 1.5,
        "stroke_linejoin": "round",
        "paint_order": "stroke",
    }
    return svg.multiline_text(
        text, x, y, font_size=LABEL_FONT_SIZE, **halo, **attributes
    )
