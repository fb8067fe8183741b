"""Handle polygons that may cross the antimeridian. Edges are linear in degrees and take the shorter way around.

Such a polygon is *unwrapped* onto a plane where longitude extends beyond ±180. It is then an ordinary planar
polygon, and each copy shifted by a multiple of 360° can be clipped as usual.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgauge.functions.columns import (
    bind,
    chain_steps,
    map_pairwise,
    record,
    scan_array,
)
from marketgauge.functions.geometry import extent
from marketgauge.functions.sphere import antimeridian_crossing_sign

FULL_CIRCLE_DEGREES = 360.0


def longitude_wrap_count(lon: Column) -> Column:
    """Return how many times a longitude wraps past the antimeridian: positive eastwards, negative westwards."""
    return F.floor(lon / FULL_CIRCLE_DEGREES + 0.5)


def wrap_longitude(lon: Column) -> Column:
    """Normalize a longitude to the range [-180, 180)."""
    return lon - FULL_CIRCLE_DEGREES * longitude_wrap_count(lon)


def split_bbox_at_antimeridian(bbox: Column) -> Column:
    """Split a planar bounding box at each antimeridian crossing, returning an array of boxes."""

    def clip_to_wrap(wraps: Column) -> Column:
        west = F.greatest(bbox["xmin"], FULL_CIRCLE_DEGREES * (wraps - 0.5))
        east = F.least(bbox["xmax"], FULL_CIRCLE_DEGREES * (wraps + 0.5))
        return bbox.withField("xmin", west).withField("xmax", east)

    parts = F.transform(
        F.sequence(
            longitude_wrap_count(bbox["xmin"]), longitude_wrap_count(bbox["xmax"])
        ),
        clip_to_wrap,
    )
    return F.filter(parts, lambda part: part["xmin"] < part["xmax"])


def unroll_polygon(polygon: Column) -> Column:
    """Unwrap a polygon so that its longitudes are continuous and its holes lie inside its shell.

    A ring that encircles the globe is closed over the nearer pole.
    """

    def align_holes(rings: Column) -> Column:
        def shift_rings(west: Column) -> Column:
            return F.transform(
                rings,
                lambda ring: _shift_ring(
                    ring, -F.floor((F.get(ring, 0)["x"] - west) / FULL_CIRCLE_DEGREES)
                ),
            )

        holes = F.slice(
            bind(F.array_min(F.get(rings, 0)["x"]), shift_rings), 2, F.size(rings)
        )
        return F.concat(F.slice(rings, 1, 1), holes)

    return bind(F.transform(polygon, _unwrap_ring), align_holes)


def polygon_copies_in_window(polygon: Column, window: Column) -> Column:
    """Return the shifted copies of an unwrapped polygon that overlap a window's longitude range, as a multipolygon."""

    def build_copies(bbox: Column) -> Column:
        lower = (window["xmin"] - bbox["xmax"]) / FULL_CIRCLE_DEGREES
        upper = (window["xmax"] - bbox["xmin"]) / FULL_CIRCLE_DEGREES
        shifts = F.filter(
            F.sequence(F.floor(lower), F.ceil(upper)),
            lambda wraps: (lower < wraps) & (wraps < upper),
        )
        return F.transform(
            shifts,
            lambda wraps: F.transform(polygon, lambda ring: _shift_ring(ring, wraps)),
        )

    return bind(extent(F.get(polygon, 0)), build_copies)


def unwrap_longitude(lon: Column, meridian: float) -> Column:
    """Shift a longitude to within 180° of ``meridian``. The result may lie beyond ±180."""
    return lon + FULL_CIRCLE_DEGREES * antimeridian_crossing_sign(F.lit(meridian), lon)


def unwrap_shape(shape: Column, meridian: float) -> Column:
    """Unwrap each polygon to within 180° of ``meridian``. One spanning the opposite meridian appears at both ends."""
    window = record(
        xmin=F.lit(meridian - FULL_CIRCLE_DEGREES / 2),
        xmax=F.lit(meridian + FULL_CIRCLE_DEGREES / 2),
    )
    return F.flatten(
        F.transform(
            F.transform(shape, unroll_polygon),
            lambda polygon: polygon_copies_in_window(polygon, window),
        )
    )


def _shift_ring(ring: Column, wraps: Column) -> Column:
    return F.transform(
        ring,
        lambda point: record(x=point["x"] + FULL_CIRCLE_DEGREES * wraps, y=point["y"]),
    )


def _unwrap_ring(ring: Column) -> Column:
    def shift_vertices(wraps: Column) -> Column:
        return F.transform(
            ring,
            lambda point, i: record(
                x=point["x"] + FULL_CIRCLE_DEGREES * wraps[i], y=point["y"]
            ),
        )

    def close_ring(line: Column) -> Column:
        first = F.get(line, 0)
        last = F.get(line, F.size(line) - 1)
        pole_lat = F.when(
            F.array_min(line["y"]) + F.array_max(line["y"]) < 0, -90.0
        ).otherwise(90.0)
        closing_points = F.array(
            record(x=last["x"], y=pole_lat), record(x=first["x"], y=pole_lat), first
        )
        return F.when(
            F.abs(last["x"] - first["x"]) > FULL_CIRCLE_DEGREES / 2,
            F.concat(line, closing_points),
        ).otherwise(line)

    crossings = map_pairwise(
        ring, lambda a, b: antimeridian_crossing_sign(a["x"], b["x"])
    )
    return chain_steps(
        scan_array(crossings, F.lit(0.0), lambda acc, x: acc + x),
        shift_vertices,
        close_ring,
    )
