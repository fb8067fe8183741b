"""Place each market label at a free corner of its marker, or hide it if no corner is free.

Layout is computed in points, with marker positions rounded to whole points. A page has a finite number of such
positions, each with room for four labels, so the work per task is bounded by the page size rather than the market count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.functions import svg
from marketgauge.operators.joins import null_safe_join
from marketgauge.operators.placement import HIDDEN, PlacementArea, place_labels
from marketgauge.plans.maps import paper
from marketgauge.plans.maps.paper import (
    LABEL_FONT_SIZE,
    MARKER_RADIUS,
    Depth,
    build_svg_elements,
)
from marketgauge.runtime.workspace import TableWriter
from marketgauge.schemas import MARKET_KEYS

# Padding that keeps label text clear of every marker, allowing for rounded marker positions.
CLEARANCE = MARKER_RADIUS + 0.5
TEXT_HEIGHT = 2 * LABEL_FONT_SIZE
# Distance from the top of a line to its baseline.
ASCENT = 0.8 * LABEL_FONT_SIZE


def with_placement(
    markers: DataFrame, group_keys: Sequence[str], save: TableWriter
) -> DataFrame:
    """Add ``placement``: the corner (NE, NW, SE or SW) where ``map_label`` overlaps no other label, marker or legend.

    A label is hidden only if no corner is both free and within the page. Pages with the same ``group_keys`` share one
    layout, sized for each market's widest label, so label positions are stable across metrics.
    """
    markers, (x, y) = save(markers), _label_anchor()
    width = (
        F.ceil(svg.estimate_text_width(_two_line_label(), LABEL_FONT_SIZE))
        + 2 * CLEARANCE
    )
    labels = markers.groupBy(
        *group_keys, *MARKET_KEYS, x.alias("x"), (-y).alias("y")
    ).agg(F.max(width).alias("width"))
    placements = place_labels(
        save(labels),
        group_keys,
        MARKET_KEYS,
        TEXT_HEIGHT + 2 * CLEARANCE,
        _placement_area(),
    )
    return null_safe_join(
        markers, placements.drop("x", "y", "width"), [*group_keys, *MARKET_KEYS]
    )


def render_placed_labels(markers: DataFrame, page_keys: Sequence[str]) -> DataFrame:
    """Build SVG elements for the visible labels, aligning the text towards the marker."""
    (x, y), is_west, is_south = (
        _label_anchor(),
        F.col("placement").endswith("W"),
        F.col("placement").startswith("S"),
    )
    label_x = x + F.when(is_west, -CLEARANCE).otherwise(CLEARANCE)
    label_top = y + F.when(is_south, CLEARANCE).otherwise(-CLEARANCE - TEXT_HEIGHT)
    text_anchor = F.when(is_west, "end").otherwise("start")
    label = paper.marker_label(
        _two_line_label(),
        label_x,
        F.round(label_top + ASCENT, 2),
        text_anchor=text_anchor,
    )
    return build_svg_elements(
        markers.filter(F.col("placement") != HIDDEN), page_keys, {Depth.LABELS: label}
    )


def _placement_area() -> PlacementArea:
    """Return the page area excluding the legend. In layout coordinates, y increases upwards from the top edge."""
    x, y, width, height = paper.LEGEND_AREA.values()
    page_bounds = (
        0,
        -paper.PAGE_HEIGHT * svg.POINTS_PER_INCH,
        paper.PAGE_WIDTH * svg.POINTS_PER_INCH,
        0,
    )
    return PlacementArea(page_bounds, taken=[(x, -y - height, x + width, -y)])


def _label_anchor() -> tuple[Column, Column]:
    return F.rint(F.col("page_x") * svg.POINTS_PER_INCH), F.rint(
        F.col("page_y") * svg.POINTS_PER_INCH
    )


def _two_line_label() -> Column:
    """Return the name and score on two lines. Line breaks in the name become spaces so the text fits its box."""
    return F.regexp_replace("map_label", r"\n(?=[^\n]*\n)", " ")
