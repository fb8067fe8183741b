"""Solve the direct geodesic problem on the WGS84 ellipsoid using Vincenty's formulae (1975)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgauge.functions.columns import bind, chain_steps, record

# WGS84 ellipsoid parameters.
EQUATOR_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563
POLAR_RADIUS_KM = EQUATOR_RADIUS_KM * (1 - FLATTENING)
# Each iteration adds almost three digits of precision to the arc length.
NUM_ITERATIONS = 6


def geodesic_destination(y: Column, azimuth: Column, distance_km: Column) -> Column:
    """Return the endpoint of the geodesic from latitude ``y`` along ``azimuth``, in degrees clockwise from north.

    The result is ``struct<x_offset, y>``: the longitude offset, from -180 to 180, and the destination latitude,
    accurate to 0.1 mm. It is computed on an auxiliary sphere, where the geodesic is a great circle.
    """
    reduced_latitude = F.atan((1 - FLATTENING) * F.tan(F.radians(y)))

    def to_great_circle(start: Column) -> Column:
        """Add the arc length from the equator to the start point, and the sine of the equatorial azimuth."""
        arc = F.atan2(F.tan(start["latitude"]), F.cos(start["azimuth"]))
        return start.withField("arc", arc).withField(
            "sine", F.cos(start["latitude"]) * F.sin(start["azimuth"])
        )

    def find_endpoint(circle: Column) -> Column:
        return bind(
            _solve_arc_length(circle, distance_km),
            lambda arc: _arc_endpoint(circle, arc),
        )

    return chain_steps(
        record(latitude=reduced_latitude, azimuth=F.radians(azimuth)),
        to_great_circle,
        find_endpoint,
    )


def _solve_arc_length(circle: Column, distance_km: Column) -> Column:
    def compute_series_terms(u_sq: Column) -> Column:
        coeff_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        coeff_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        return record(guess=distance_km / POLAR_RADIUS_KM / coeff_a, b=coeff_b)

    def solve(terms: Column) -> Column:
        def refine(arc: Column, _: Column) -> Column:
            b = terms["b"]
            sin_arc = F.sin(arc)
            cos_2mid = F.cos(2 * circle["arc"] + arc)
            third_order = (
                b / 6 * cos_2mid * (4 * sin_arc**2 - 3) * (4 * cos_2mid**2 - 3)
            )
            return terms["guess"] + b * sin_arc * (
                cos_2mid + b / 4 * (F.cos(arc) * (2 * cos_2mid**2 - 1) - third_order)
            )

        return F.aggregate(
            F.array_repeat(F.lit(0), NUM_ITERATIONS), terms["guess"], refine
        )

    return chain_steps(
        (1 - circle["sine"] ** 2) * ((EQUATOR_RADIUS_KM / POLAR_RADIUS_KM) ** 2 - 1),
        compute_series_terms,
        solve,
    )


def _arc_endpoint(circle: Column, arc: Column) -> Column:
    latitude = circle["latitude"]
    azimuth = circle["azimuth"]
    cos_sq_alpha = 1 - circle["sine"] ** 2
    end_x = F.cos(latitude) * F.cos(arc) - F.sin(latitude) * F.sin(arc) * F.cos(azimuth)
    end_z = F.sin(latitude) * F.cos(arc) + F.cos(latitude) * F.sin(arc) * F.cos(azimuth)
    end_y = F.sin(arc) * F.sin(azimuth)

    c = FLATTENING / 16 * cos_sq_alpha * (4 + FLATTENING * (4 - 3 * cos_sq_alpha))
    cos_2mid = F.cos(2 * circle["arc"] + arc)
    corrected_arc = arc + c * F.sin(arc) * (
        cos_2mid + c * F.cos(arc) * (2 * cos_2mid**2 - 1)
    )
    return record(
        x_offset=F.degrees(
            F.atan2(end_y, end_x)
            - (1 - c) * FLATTENING * circle["sine"] * corrected_arc
        ),
        y=F.degrees(F.atan2(end_z, (1 - FLATTENING) * F.hypot(end_x, end_y))),
    )
