"""Spherical geometry expressions. Coordinates are in degrees, with x as longitude and y as latitude."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.columns import (
    ColumnOrName,
    as_column,
    bind,
    chain_steps,
    map_pairwise,
    sum_struct_fields,
    record,
)

EARTH_RADIUS_KM = 6371.0088
WGS84_SRID = 4326
CARTESIAN_AXES = ("x", "y", "z")
# An area below this fraction of the summed magnitudes of its terms is floating-point cancellation error.
CANCELLATION_TOLERANCE = 1e-14


def is_valid_coordinate(x: ColumnOrName = "x", y: ColumnOrName = "y") -> Column:
    """Check that both coordinates are non-null and in range. Never returns null."""
    return F.coalesce((F.abs(x) <= 180) & (F.abs(y) <= 90), F.lit(False))


def is_gps_fix(x: ColumnOrName = "x", y: ColumnOrName = "y") -> Column:
    """Like ``is_valid_coordinate``, but also reject (0, 0), which devices report when they have no signal."""
    return is_valid_coordinate(x, y) & ((as_column(x) != 0) | (as_column(y) != 0))


def great_circle_km(
    x1: ColumnOrName, y1: ColumnOrName, x2: ColumnOrName, y2: ColumnOrName
) -> Column:
    """Compute the great-circle distance with the haversine formula, which stays accurate for nearby points."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(F.sin(F.radians(as_column(end) - as_column(start)) / 2), 2)

    term = haversine(y1, y2) + F.cos(F.radians(y1)) * F.cos(F.radians(y2)) * haversine(
        x1, x2
    )
    return F.asin(F.sqrt(F.when(term > 1, 1.0).otherwise(term))) * (2 * EARTH_RADIUS_KM)


def unit_vector(x: ColumnOrName = "x", y: ColumnOrName = "y") -> list[Column]:
    """Convert coordinates to a 3D unit vector, whose Euclidean distances rank points like great-circle distances."""
    longitude, latitude = F.radians(x), F.radians(y)
    return [
        F.cos(latitude) * F.cos(longitude),
        F.cos(latitude) * F.sin(longitude),
        F.sin(latitude),
    ]


def points_from_xy(df: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """Add ``point`` and ``srid`` columns, keeping the coordinates. The point is null if either coordinate is null."""
    point = F.struct(F.col(x).alias("x"), F.col(y).alias("y"))
    return df.withColumns(
        {
            "point": F.when(F.isnotnull(x) & F.isnotnull(y), point),
            "srid": F.lit(WGS84_SRID),
        }
    )


def point_coordinates(point: ColumnOrName) -> list[Column]:
    """Extract the ``x`` and ``y`` columns from a point."""
    return [as_column(point)[axis].alias(axis) for axis in "xy"]


def antimeridian_crossing_sign(x1: Column, x2: Column) -> Column:
    """Return 1 if the shorter path from ``x1`` to ``x2`` crosses the antimeridian eastward, -1 if westward, else 0."""
    return F.rint((x1 - x2) / 360)


def spherical_measures(shape: ColumnOrName) -> Column:
    """Return ``struct<area_km2, perimeter_km, x, y>`` for shells minus holes, with minor great-circle arcs as edges.

    A ring encloses the smaller of the two regions it bounds, regardless of winding order, and may enclose a pole or
    cross the antimeridian. The centroid is the surface's 3D centroid projected onto the sphere, and is null if the
    area is zero. A null or empty shape returns null.
    """
    sum_fields = ("area", "terms", "length", *CARTESIAN_AXES)

    def measure_ring(ring: Column, ring_index: Column) -> Column:
        def apply_sign(total: Column) -> Column:
            left_area = 2 * math.pi * total["turns"] - total["area"]
            area = left_area - 4 * math.pi * F.rint(left_area / (4 * math.pi))
            sign = F.signum(area) * F.when(ring_index == 0, 1).otherwise(-1)
            moments = {axis: sign * total[axis] for axis in CARTESIAN_AXES}
            return record(
                area=sign * area,
                terms=total["terms"],
                length=total["length"],
                **moments,
            )

        vertices = F.transform(
            ring,
            lambda point: record(
                at=point, space=F.array(*unit_vector(point["x"], point["y"]))
            ),
        )
        arcs = bind(vertices, lambda arr: map_pairwise(arr, _measure_arc))
        return bind(sum_struct_fields(arcs, (*sum_fields, "turns")), apply_sign)

    def finalize_measures(total: Column) -> Column:
        has_area = total["area"] > CANCELLATION_TOLERANCE * total["terms"]
        return record(
            area_km2=F.when(has_area, total["area"] * EARTH_RADIUS_KM**2).otherwise(
                0.0
            ),
            perimeter_km=total["length"] * EARTH_RADIUS_KM,
            x=F.when(has_area, F.degrees(F.atan2(total["y"], total["x"]))),
            y=F.when(
                has_area,
                F.degrees(F.atan2(total["z"], F.hypot(total["x"], total["y"]))),
            ),
        )

    ring_measures = F.flatten(
        F.transform(shape, lambda polygon: F.transform(polygon, measure_ring))
    )
    return F.when(
        F.array_size(shape) > 0,
        bind(sum_struct_fields(ring_measures, sum_fields), finalize_measures),
    )


def _measure_arc(start: Column, end: Column) -> Column:
    """Return an arc's ``length``, the signed ``area`` between it and the equator, and its moment contribution.

    By Stokes' theorem, the arc's contribution to the moments of the region on its left is the unit normal of its
    great circle times its length.
    """
    a, b = start["at"], end["at"]
    crossing_sign = antimeridian_crossing_sign(a["x"], b["x"])
    half_dlon = F.radians(b["x"] - a["x"] + 360 * crossing_sign) / 2
    half_dlat = F.radians(b["y"] - a["y"]) / 2
    mid_lat = F.radians(a["y"] + b["y"]) / 2
    area = 2 * F.atan2(
        F.sin(half_dlon) * F.sin(mid_lat), F.cos(half_dlon) * F.cos(half_dlat)
    )

    # Use the difference vector instead of the endpoint to keep the cross product precise for nearby vertices.
    origin = start["space"]
    delta = [end["space"][axis] - start["space"][axis] for axis in range(3)]
    normal = [
        origin[i] * delta[j] - origin[j] * delta[i] for i, j in ((1, 2), (2, 0), (0, 1))
    ]
    cosine = sum(origin[axis] * end["space"][axis] for axis in range(3))

    def with_sine(arc: Column) -> Column:
        return arc.withField(
            "sine", F.sqrt(sum(arc[axis] * arc[axis] for axis in CARTESIAN_AXES))
        )

    def to_measures(arc: Column) -> Column:
        moments = {
            axis: F.zeroifnull(F.try_divide(arc[axis] * arc["length"], arc["sine"]))
            for axis in CARTESIAN_AXES
        }
        return record(
            area=arc["area"],
            terms=F.abs(arc["area"]),
            length=arc["length"],
            turns=crossing_sign,
            **moments,
        )

    arc = record(area=area, **dict(zip(CARTESIAN_AXES, normal)))
    return chain_steps(
        arc,
        with_sine,
        lambda arc: arc.withField("length", F.atan2(arc["sine"], cosine)),
        to_measures,
    )
