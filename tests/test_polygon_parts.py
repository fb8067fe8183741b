"""Test that clipping yields valid polygons, using a grid-based reference and edge cases with touching boundaries."""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from itertools import pairwise, product

from pyspark.sql import functions as F

from marketgauge.functions.columns import expand_struct
from marketgauge.functions.geometry import perimeter, shape_bbox
from marketgauge.operators.spatial import crop_to_bbox, crop_to_parts
from marketgauge.runtime.workspace import create_small_dataframe
from tests.builders import rectangle, ring
from tests.comparing import assert_same_rows

CASE_SCHEMA = """case string, polygon array<array<struct<x: double, y: double>>>,
    window struct<xmin: double, ymin: double, xmax: double, ymax: double>"""
NEIGHBOUR_OFFSETS = ((0, -1), (1, 0), (0, 1), (-1, 0))
CORNER_OFFSETS = ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
LAND = rectangle(-9, -9, 9, 9)
# Each case is a polygon and the expected (area, hole count) of each part after clipping to the box (0, 0)-(4, 4).
TOUCHING_CASES = {
    "the box inside the land": ([LAND], [(16, 0)]),
    "the box inside a lake": ([LAND, rectangle(-1, -1, 5, 5)], []),
    "the box is the lake": ([LAND, rectangle(0, 0, 4, 4)], []),
    "the box itself": ([rectangle(0, 0, 4, 4)], [(16, 0)]),
    "beside the box": ([rectangle(4, 1, 6, 3)], []),
    "around a corner": ([ring((-1, 3), (-1, 5), (3, 5), (3, 4), (0, 4), (0, 3))], []),
    "through two corners": ([ring((-1, -1), (5, -1), (5, 5))], [(8, 0)]),
    "a notch down to a side": (
        [ring((0, -1), (4, -1), (4, 2), (2, 0), (0, 2))],
        [(2, 0), (2, 0)],
    ),
    "a notch into a corner": (
        [ring((-1, -1), (9, -1), (8, 4), (0, 0), (4, 8), (-1, 9))],
        [(4, 0), (4, 0)],
    ),
    "a lake on one side": ([LAND, ring((0, 2), (1, 1), (1, 3))], [(15, 1)]),
    "a lake on two sides": (
        [LAND, ring((0, 2), (2, 1), (4, 2), (2, 3))],
        [(6, 0), (6, 0)],
    ),
    "a lake on four sides": (
        [LAND, ring((0, 2), (2, 0), (4, 2), (2, 4))],
        [(2, 0)] * 4,
    ),
    "two lakes in a chain": (
        [LAND, ring((0, 2), (2, 2), (1, 3)), ring((2, 2), (4, 2), (3, 3))],
        [(8, 0), (6, 0)],
    ),
    "two lakes that touch": (
        [LAND, rectangle(1, 1, 2, 2), rectangle(2, 2, 3, 3)],
        [(14, 2)],
    ),
    "a cut lake at a cape": (
        [rectangle(1, -9, 3, 2), ring((3, 2), (2, -2), (2, 0))],
        [(3, 0), (0.5, 0)],
    ),
    "a cut lake on an edge of the shore": (
        [rectangle(-9, -9, 9, 2), ring((2, 2), (0, -2), (4, -2))],
        [(3, 0), (3, 0)],
    ),
    "a bridge of no width": (
        [
            ring(
                (0, 1),
                (1, 1),
                (1, 2),
                (3, 2),
                (3, 1),
                (4, 1),
                (4, 3),
                (3, 3),
                (3, 2),
                (1, 2),
                (0, 2),
            )
        ],
        [(2, 0), (1, 0)],
    ),
    "no rings": ([], []),
    "no vertices": ([[]], []),
}


def variant(rings: list, rng: random.Random) -> list:
    """Return an equivalent polygon whose rings have a random orientation and start, and one duplicate vertex."""
    new_rings = []
    for closed_ring in rings:
        vertices = closed_ring[1:][:: rng.choice((1, -1))]
        start = rng.randrange(len(closed_ring) + 1)
        rotated = vertices[start:] + vertices[:start]
        new_rings.append(rotated[:2] + rotated[1:] + rotated[:1])
    return new_rings


def find_connected_regions(cells: set) -> Iterator[set]:
    """Yield the 4-connected components of a set of grid cells."""
    cells = set(cells)
    while cells:
        region = [cells.pop()]
        for x, y in region:
            region += (
                neighbours := cells.intersection(
                    (x + dx, y + dy) for dx, dy in NEIGHBOUR_OFFSETS
                )
            )
            cells -= neighbours
        yield set(region)


def outline(cells: set) -> list[tuple]:
    edge_offsets = list(zip(NEIGHBOUR_OFFSETS, pairwise(CORNER_OFFSETS)))
    return [
        ((x + a[0], y + a[1]), (x + b[0], y + b[1]))
        for (x, y), ((dx, dy), (a, b)) in product(cells, edge_offsets)
        if (x + dx, y + dy) not in cells
    ]


def find_water_regions(cells: set) -> list[set]:
    """Return the components of a connected region's complement: the exterior first, then the holes."""
    return sorted(
        find_connected_regions(set(product(range(-1, 13), repeat=2)) - cells), key=min
    )


def squares_to_polygon(cells: set) -> list:
    rings = []
    for water_region in find_water_regions(cells):
        next_vertex = dict(
            set(outline(cells)).intersection(
                edge[::-1] for edge in outline(water_region)
            )
        )
        vertices = [min(next_vertex)]
        while len(vertices) < len(next_vertex):
            vertices.append(next_vertex[vertices[-1]])
        rings.append(ring(*vertices))
    return rings


def assert_valid_polygon(polygon: list) -> None:
    for ring_index, closed_ring in enumerate(polygon):
        assert (
            closed_ring[0] == closed_ring[-1]
            and len(set(closed_ring)) == len(closed_ring) - 1
        )
        assert (sum(a.x * b.y - b.x * a.y for a, b in pairwise(closed_ring)) > 0) == (
            ring_index == 0
        )


def test_touching_boundaries_produce_separate_valid_parts(spark):
    rng = random.Random(1)
    cases = list(product(TOUCHING_CASES, range(6)))
    rows = [
        (f"{name} {n}", variant(TOUCHING_CASES[name][0], rng), (0, 0, 4, 4))
        for name, n in cases
    ]
    parts = crop_to_parts(
        create_small_dataframe(
            spark, [*rows, ("null", None, (0, 0, 4, 4))], CASE_SCHEMA
        )
    ).collect()
    expected = [
        (f"{name} {n}", float(area), n_holes)
        for name, n in cases
        for area, n_holes in TOUCHING_CASES[name][1]
    ]
    assert_same_rows(
        [(part.case, part.area, len(part.geom[0]) - 1) for part in parts], expected
    )
    for part in parts:
        assert_valid_polygon(part.geom[0])


def test_random_grid_polygons_split_into_connected_regions(spark):
    rng, rows, expected = random.Random(2), [], []
    for case in map(str, range(300)):
        cells = max(
            find_connected_regions(
                {cell for cell in product(range(12), repeat=2) if rng.random() < 0.75}
            ),
            key=len,
        )
        window = (
            rng.randint(-1, 5),
            rng.randint(-1, 5),
            rng.randint(7, 13),
            rng.randint(7, 13),
        )
        rows.append((case, variant(squares_to_polygon(cells), rng), window))
        for part in find_connected_regions(
            cells.intersection(product(range(*window[::2]), range(*window[1::2])))
        ):
            xs, ys = zip(*part)
            metrics = (
                len(part),
                len(outline(part)),
                min(xs),
                min(ys),
                max(xs) + 1,
                max(ys) + 1,
            )
            expected.append(
                (case, len(find_water_regions(part)) - 1, *map(float, metrics))
            )

    parts = crop_to_parts(create_small_dataframe(spark, rows, CASE_SCHEMA))
    metrics = (
        F.size(parts.geom[0]) - 1,
        "area",
        perimeter("geom"),
        expand_struct(shape_bbox("geom")),
    )
    assert_same_rows(parts.select("case", *metrics), expected)


def test_star_polygon_parts_sum_to_clipped_area_and_clipping_is_idempotent(spark):
    def generate_star(n_vertices: int) -> list:
        polar_coords = [
            (rng.uniform(1, 9), 2 * math.pi * i / n_vertices) for i in range(n_vertices)
        ]
        return ring(
            *[
                (radius * math.cos(angle), radius * math.sin(angle))
                for radius, angle in polar_coords
            ]
        )

    rng = random.Random(3)
    vertex_counts = range(9, 700, 23)
    rows = [
        (
            str(n),
            [generate_star(n), rectangle(0, 0, 0.2, 0.2)],
            (rng.uniform(-3, 3), -2.5, 7, 6),
        )
        for n in vertex_counts
    ]
    stars = create_small_dataframe(spark, rows, CASE_SCHEMA)
    parts = crop_to_parts(stars).collect()
    part_areas = create_small_dataframe(
        spark, [(part.case, part.area) for part in parts], "case string, area double"
    )
    clipped = crop_to_bbox(
        stars.withColumn("geom", F.array("polygon")), F.col("window")
    )
    assert_same_rows(
        part_areas.groupBy("case").sum("area"), clipped.select("case", "area")
    )
    reclipped = crop_to_parts(
        create_small_dataframe(
            spark,
            [(part.case, part.geom[0], part.window) for part in parts],
            CASE_SCHEMA,
        )
    )
    assert_same_rows(reclipped.select("case", "area"), part_areas)
