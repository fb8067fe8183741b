"""Tests for geodesic areas, distances and extents against closed-form solutions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketgauge.functions.antimeridian import wrap_longitude
from marketgauge.functions.geodesics import geodesic_destination
from marketgauge.functions.sphere import EARTH_RADIUS_KM, spherical_measures
from marketgauge.operators.arcs import ArcBox, circular_extent
from marketgauge.operators.spatial import with_centroid
from marketgauge.plans.maps.base import BaseMap, crop_to_sheets
from marketgauge.plans.maps.scale_bars import bar_marks, publish_scale_bars
from marketgauge.plans.maps.wraparound import (
    unwrap_longitudes,
    publish_wraparound_map,
    publish_wraparound_sheets,
    build_wraparound_layers,
)
from marketgauge.sources.tables import read_table
from tests.builders import (
    GEOMETRY_TYPE,
    evaluate_expression,
    features,
    shift_east,
    rectangle,
    ring,
)
from tests.comparing import assert_same_rows


def regular_polygon(
    x: float, y: float, radius: float, n_vertices: int
) -> tuple[list, float, float, np.ndarray]:
    """Return a regular polygon's ring, area, perimeter and moment on the unit sphere. Angles are in degrees."""
    x, y, radius = map(math.radians, (x, y, radius))
    centre = np.array(
        [math.cos(y) * math.cos(x), math.cos(y) * math.sin(x), math.sin(y)]
    )
    east = np.array([-math.sin(x), math.cos(x), 0])
    angles = np.arange(n_vertices)[:, None] * 2 * math.pi / n_vertices
    directions = np.cos(angles) * east + np.sin(angles) * np.cross(centre, east)
    vertices = map(position, math.cos(radius) * centre + math.sin(radius) * directions)
    tan_half_radius_sq = math.tan(radius / 2) ** 2
    step = 2 * math.pi / n_vertices
    area = (
        2
        * n_vertices
        * math.atan2(
            tan_half_radius_sq * math.sin(step), 1 + tan_half_radius_sq * math.cos(step)
        )
    )
    perimeter = 2 * n_vertices * math.asin(math.sin(radius) * math.sin(step / 2))
    inner_radius = math.atan(math.tan(radius) * math.cos(step / 2))
    return ring(*vertices), area, perimeter, centre * perimeter * math.sin(inner_radius)


def position(vector: np.ndarray) -> tuple[float, float]:
    return math.degrees(math.atan2(vector[1], vector[0])), math.degrees(
        math.atan2(vector[2], math.hypot(*vector[:2]))
    )


def test_polygons_with_holes_match_closed_form_across_scales(spark):
    rng = random.Random(5)
    shapes = []
    expected_rows = []
    for x, y in [(31, 7), (179.9999, -17), (40, 89.99), (-100, -80)]:
        for radius in (1e-3, 0.1, 30, 85):
            shell, hole = regular_polygon(x, y, radius, 40), regular_polygon(
                x, y - radius / 10, radius / 2, 3
            )
            shapes.append(
                [[polygon[0][:: rng.choice((1, -1))] for polygon in (shell, hole)]]
            )
            measures = (shell[1] - hole[1]) * EARTH_RADIUS_KM**2, (
                shell[2] + hole[2]
            ) * EARTH_RADIUS_KM
            expected_rows.append((*measures, *position(shell[3] - hole[3])))
    for actual, expected in zip(
        evaluate_expression(spark, spherical_measures("v"), shapes, GEOMETRY_TYPE),
        expected_rows,
        strict=True,
    ):
        assert actual[:2] == pytest.approx(expected[:2], rel=1e-6) and actual[
            2:
        ] == pytest.approx(expected[2:], abs=1e-5)


def test_spherical_measures_of_lune_and_multipolygon(spark):
    lune = [[ring((0, 90), (10, 0), (0, -90), (40, 0))]]
    octants = [[ring((0, 0), (90, 0), (0, 90))], [ring((0, 0), (90, 0), (0, -90))]]
    actual = evaluate_expression(
        spark, spherical_measures("v"), [lune, octants, None], GEOMETRY_TYPE
    )
    sphere_area = 4 * math.pi * EARTH_RADIUS_KM**2
    assert_same_rows(
        [(row.area_km2, row.x, row.y) for row in actual[:2]],
        [(sphere_area / 12, 25.0, 0.0), (sphere_area / 4, 45.0, 0.0)],
    )
    assert actual[2] is None


def test_geodesic_destination_matches_reference_values(spark):
    def dms_to_degrees(degrees: int, minutes: int, seconds: float) -> float:
        return degrees + minutes / 60 + seconds / 3600

    # Flinders Peak to Buninyong, from the manual of the Australian datum, and the meridian arc to 45° north.
    geodesics = [
        (-dms_to_degrees(37, 57, 3.7203), dms_to_degrees(306, 52, 5.37), 54.972271),
        (0, 0, 4984.944378),
    ]
    endpoints = [
        (
            dms_to_degrees(143, 55, 35.3839) - dms_to_degrees(144, 25, 29.5244),
            -dms_to_degrees(37, 39, 10.1561),
        ),
        (0, 45),
    ]
    destination = geodesic_destination(*[F.col("v")[i] for i in range(3)])
    for actual, expected in zip(
        evaluate_expression(spark, destination, geodesics, "array<double>"), endpoints
    ):
        assert tuple(actual) == pytest.approx(expected, abs=5e-8)


def test_scale_bars_widen_with_latitude_and_publish_boxes_and_marks(spark, folder):
    latitudes = (-75, -30, 5, 45, 60, 85)
    states = features(
        spark,
        *[
            {"layer": "states", "geom": [[rectangle(9, y + 0.1, 10, y + 1.1)]]}
            for y in latitudes
        ],
    )
    layers = publish_scale_bars(states, folder)
    marks = {mark[:2]: mark for mark in layers["scale_bar_marks"].collect()}
    assert len(marks) == 3 * len(latitudes)
    for (sheet_id, km), mark in marks.items():
        # A geodesic this short stays within millimetres of the ellipsoid's east-west osculating circle.
        y = math.radians(latitudes[sheet_id])
        arc = km * math.sqrt(1 - 0.00669437999014 * math.sin(y) ** 2) / 6378.137
        assert mark.x_offset == pytest.approx(
            math.degrees(math.atan(math.tan(arc) / math.cos(y))), abs=1e-7
        )
        assert mark.label == f"{km} km"
    corners = [f"geom[0][0][{vertex}].{axis}" for vertex in (0, 2) for axis in "xy"]
    boxes = (
        layers["scale_bar_boxes"].filter("sheet_id = 2").selectExpr("fill", *corners)
    )
    mid_x, end_x = marks[2, 100].x, marks[2, 200].x
    assert_same_rows(
        boxes,
        [("#000000", 9.0, 5.0, mid_x, 5.01), ("#FFFFFF", mid_x, 5.0, end_x, 5.01)],
    )


@pytest.mark.parametrize(
    "spans, edges",
    [
        ([(10, 20), (-30, -20)], (-31, 21)),
        ([(170, 180), (-180, -175)], (169, -174)),
        ([(100, -100), (-170, -160), (-90, -80)], (99, -79)),
        ([(170, 179.5)], (169, -179.5)),
        ([(0, 120), (120, -120), (-120, -1)], (-180, 180)),
        ([], None),
    ],
)
def test_circular_extent_excludes_largest_gap_between_polygons(spark, spans, edges):
    layer = features(
        spark, {"geom": [[rectangle(west, 0, east, 5)] for west, east in spans]}, {}
    )
    assert circular_extent(layer, pad=1) == (
        edges and ArcBox(edges[0], -1, edges[1], 6)
    )


def test_shift_across_antimeridian_preserves_map_width_and_areas(
    spark, sample_dir, folder
):
    boundaries = read_table(spark, sample_dir, "boundaries")
    planar_map = BaseMap(boundaries)
    bbox = spark.range(1).select(planar_map.box).first()[0]
    shift = 180 - (bbox.xmin + bbox.xmax) / 2
    layers = publish_wraparound_map(shift_east(boundaries, shift), folder)

    expected_bbox = (
        bbox.xmin + shift,
        bbox.xmax + shift - 360,
        bbox.xmax - bbox.xmin,
        bbox.ymin,
        bbox.ymax,
    )
    assert_same_rows(spark.read.parquet(str(folder / "crop_box")), [expected_bbox])
    columns = "map_layer", "feature_id", "map_lab", "county", "area"
    expected = (
        planar_map.layers()
        .filter("map_layer NOT IN ('disputed', 'frame')")
        .select(*columns)
    )
    assert_same_rows(
        with_centroid(layers).filter("map_layer <> 'box'").select(*columns), expected
    )
    for vertices in (
        vertices
        for row in layers.collect()
        for polygon in row.geom
        for vertices in polygon
    ):
        assert vertices[0] == vertices[-1] and all(
            0 < vertex.x * np.sign(vertices[0].x) <= 180 for vertex in vertices
        )


def test_shift_across_antimeridian_preserves_sheet_features(spark, sample_dir, folder):
    boundaries = read_table(spark, sample_dir, "boundaries")
    shift = (
        180
        - with_centroid(boundaries).filter("layer = 'states' AND area > 0").first().x
    )
    sheets = publish_wraparound_sheets(shift_east(boundaries, shift), folder)
    expected = crop_to_sheets(boundaries).withColumn(
        "x", wrap_longitude(F.col("x") + shift)
    )
    assert_same_rows(sheets.drop("geom"), expected.drop("share", "geom"))
    assert_same_rows(
        with_centroid(sheets.select("geom")).select("area"), sheets.select("area")
    )
    rings = [
        vertices
        for row in sheets.collect()
        for polygon in row.geom
        for vertices in polygon
    ]
    assert all(
        0 < vertex.x * np.sign(vertices[0].x) <= 180
        for vertices in rings
        for vertex in vertices
    )
    assert {-180, 180} <= {vertex.x for vertices in rings for vertex in vertices}


def test_state_split_at_antimeridian_has_one_sheet_with_scale_bar_at_west_edge(
    spark, folder
):
    layers = features(
        spark,
        {
            "layer": "states",
            "geom": [[rectangle(179, 0, 180, 1)], [rectangle(-180, 0, -178, 1)]],
        },
        {
            "layer": "base",
            "geom": [[rectangle(170, -5, -170, 5), rectangle(179.5, 0, -179.5, 1)]],
        },
        {
            "layer": "base",
            "map_lab": "On the far side",
            "geom": [[rectangle(-5, -5, 5, 5)]],
        },
        {"layer": "counties", "geom": [[rectangle(-180, 0, -178, 1)]]},
        {"layer": "counties", "geom": []},
        {"layer": "states"},
    )
    sheets = publish_wraparound_sheets(layers, folder).withColumn(
        "geom", F.transform("geom", lambda polygon: F.size(polygon))
    )
    assert_same_rows(
        sheets.drop("layer"),
        [(0, 1, 7.0, -180 + 4 / 7, 0.5, [1, 1]), (0, 3, 2.0, -179.0, 0.5, [1])],
    )
    assert (
        bar_marks(unwrap_longitudes(layers))
        .filter("distance_km = 0 AND sheet_id = 0")
        .first()
        .x
        == 179
    )
    assert publish_wraparound_sheets(
        layers.filter("layer <> 'states'"), folder
    ).isEmpty()


def test_polar_cap_closes_over_pole_and_is_not_cropped_without_states(spark):
    polar_cap = [[ring((0, -80), (120, -80), (-120, -80))]]
    layers = build_wraparound_layers(
        features(
            spark,
            *[{"layer": name, "geom": polar_cap} for name in ("base", "counties")],
        ),
        None,
    )
    assert_same_rows(
        with_centroid(layers).select("map_layer", "area"), [("counties", 3600.0)]
    )
