"""Planar polygon geometry as array expressions.

A *ring* is a closed array of ``struct<x, y>`` in either winding order, a *polygon* is its shell followed by its
holes, and a *shape* is an array of polygons (a multipolygon). A *box* is ``struct<xmin, ymin, xmax, ymax>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketgauge.functions.columns import (
    ColumnOrName,
    any_of,
    array_sum,
    bind,
    map_pairwise,
    sum_struct_fields,
    record,
)

BOX_SIDES = ("xmin", "ymin", "xmax", "ymax")
# Areas and lengths below this are floating-point error, which arises where a clip line runs along a boundary.
EPSILON = 1e-13


def ring_edges(ring: Column) -> Column:
    """Return the edges of a ring as ``struct<a, b>`` pairs of consecutive vertices."""
    return map_pairwise(ring, lambda a, b: record(a=a, b=b))


def extent(vertices: Column) -> Column:
    """Return the bounding box of an array of vertices. Its fields are null if the array is empty."""
    xs, ys = vertices["x"], vertices["y"]
    return record(
        xmin=F.array_min(xs),
        ymin=F.array_min(ys),
        xmax=F.array_max(xs),
        ymax=F.array_max(ys),
    )


def shape_bbox(shape: ColumnOrName) -> Column:
    return extent(F.flatten(F.flatten(shape)))


def pad_box(box: Column, margin: float) -> Column:
    return record(
        **{
            side: box[side] + (margin if side.endswith("max") else -margin)
            for side in BOX_SIDES
        }
    )


def point_box(x: Column, y: Column) -> Column:
    return record(xmin=x, ymin=y, xmax=x, ymax=y)


def boxes_intersect(a: Column, b: Column) -> Column:
    """Check whether two boxes overlap or touch."""
    return (
        (a["xmin"] <= b["xmax"])
        & (b["xmin"] <= a["xmax"])
        & (a["ymin"] <= b["ymax"])
        & (b["ymin"] <= a["ymax"])
    )


def box_within(inner: Column, outer: Column) -> Column:
    """Check whether ``inner`` lies within ``outer``, boundary included."""
    corners = [
        point_box(inner[f"x{bound}"], inner[f"y{bound}"]) for bound in ("min", "max")
    ]
    return boxes_intersect(corners[0], outer) & boxes_intersect(corners[1], outer)


def box_clip_lines(box: Column) -> Column:
    """Return a box's four clip lines, each with a ``vertical`` flag, a ``limit`` coordinate and an ``inward`` sign."""
    inward = {side: F.lit(1 if side.endswith("min") else -1) for side in BOX_SIDES}
    return F.array(
        *[
            record(vertical=F.lit(side[0] == "x"), limit=box[side], inward=inward[side])
            for side in inward
        ]
    )


def map_vertices(shape: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    return F.transform(
        shape,
        lambda polygon: F.transform(polygon, lambda ring: F.transform(ring, func)),
    )


def bbox_polygon(box: Column) -> Column:
    """Convert a box to a shape containing one polygon with one counter-clockwise ring."""
    corners = [
        ("xmin", "ymin"),
        ("xmax", "ymin"),
        ("xmax", "ymax"),
        ("xmin", "ymax"),
        ("xmin", "ymin"),
    ]
    return F.array(F.array(F.array(*[record(x=box[x], y=box[y]) for x, y in corners])))


def edge_length(edge: Column) -> Column:
    return F.hypot(edge["b"]["x"] - edge["a"]["x"], edge["b"]["y"] - edge["a"]["y"])


def perimeter(shape: ColumnOrName) -> Column:
    """Return the total length of all rings, including holes."""
    return array_sum(
        F.transform(F.flatten(F.transform(F.flatten(shape), ring_edges)), edge_length)
    )


def signed_ring_area(ring: Column) -> Column:
    """Return the signed area of a ring, which is negative if the ring is clockwise."""
    return array_sum(map_pairwise(ring, lambda a, b: _cross_product(ring[0], a, b))) / 2


def is_point_on_edge(edge: Column, point: Column) -> Column:
    """Check whether a point lies exactly on an edge."""
    is_collinear = _cross_product(edge["a"], edge["b"], point) == 0
    return is_collinear & boxes_intersect(
        extent(F.array(edge["a"], edge["b"])), point_box(point["x"], point["y"])
    )


def polygon_centroid(shape: ColumnOrName) -> Column:
    """Return ``struct<area, x, y>``: the area of shells minus holes, and the centroid (null if the area is zero)."""
    moments = _sum_moments(F.transform(shape, _polygon_moments))
    return bind(
        moments,
        lambda m: record(
            area=m["area"],
            x=F.try_divide(m["x"], m["area"]),
            y=F.try_divide(m["y"], m["area"]),
        ),
    )


def polygon_covers(polygon: ColumnOrName, x: Column, y: Column) -> Column:
    """Check whether a point is inside a polygon or on its boundary, using ray casting with the even-odd rule."""
    point = record(x=x, y=y)

    def touches_point(edge: Column) -> Column:
        return is_point_on_edge(edge, point)

    def crosses_ray(edge: Column) -> Column:
        ends_above = edge["b"]["y"] > y
        return ((edge["a"]["y"] > y) != ends_above) & (
            (_cross_product(edge["a"], edge["b"], point) > 0) == ends_above
        )

    edges = F.flatten(F.transform(polygon, ring_edges))
    return bind(
        edges,
        lambda edges: (F.size(F.filter(edges, crosses_ray)) % 2 == 1)
        | F.exists(edges, touches_point),
    )


def clip_ring(ring: Column, box: Column) -> Column:
    """Clip a ring to a box, keeping it closed. See ``clip_shape``."""
    return F.aggregate(box_clip_lines(box), ring, _clip_at_line)


def clip_shape(shape: ColumnOrName, box: Column) -> Column:
    """Clip a shape to a box using the Sutherland-Hodgman algorithm (1974).

    Zero-area polygons are dropped. Where the box splits a ring, the parts stay connected by degenerate (zero-width)
    edges along the box boundary. These affect neither area nor centroid, and ``clipped_shape_bbox`` ignores them.
    Use ``stitching.polygon_parts`` to get the parts as separate valid polygons.
    """

    def clip_polygon(polygon: Column) -> Column:
        rings = F.transform(polygon, lambda ring: clip_ring(ring, box))
        return F.filter(rings, lambda ring: F.size(ring) > 0)

    return F.filter(
        F.transform(shape, clip_polygon),
        lambda polygon: _polygon_moments(polygon)["area"] > EPSILON,
    )


def clipped_shape_bbox(clipped_shape: ColumnOrName, box: Column) -> Column:
    """Return the bounding box of a shape clipped to ``box``, ignoring degenerate edges along the box boundary.

    The shape reaches a side if the directed edges along that side do not cancel out. Otherwise, the bound comes
    from the outermost edge that passes through the interior of the box.
    """

    def directed_edges(ring: Column, ring_index: Column) -> Column:
        return bind(
            F.when(
                _ring_area_sign(_ring_moments(ring), ring_index) < 0, F.reverse(ring)
            ).otherwise(ring),
            ring_edges,
        )

    def is_on_side(edge: Column, side: str) -> Column:
        return (edge["a"][side[0]] == box[side]) & (edge["b"][side[0]] == box[side])

    def reaches_side(edges: Column, side: str) -> Column:
        axis = "y" if side[0] == "x" else "x"
        lengths = F.transform(
            edges,
            lambda edge: F.when(
                is_on_side(edge, side), edge["b"][axis] - edge["a"][axis]
            ),
        )
        return F.abs(array_sum(lengths)) > EPSILON

    def compute_bounds(edges: Column) -> Column:
        interior_edges = F.filter(
            edges, lambda edge: ~any_of(is_on_side(edge, side) for side in BOX_SIDES)
        )
        interior_bbox = bind(
            interior_edges,
            lambda interior: extent(F.concat(interior["a"], interior["b"])),
        )
        return bind(
            interior_bbox,
            lambda bbox: record(
                **{
                    s: F.when(reaches_side(edges, s), box[s]).otherwise(bbox[s])
                    for s in BOX_SIDES
                }
            ),
        )

    edges = F.transform(
        clipped_shape, lambda polygon: F.flatten(F.transform(polygon, directed_edges))
    )
    return bind(F.flatten(edges), compute_bounds)


def _cross_product(origin: Column, a: Column, b: Column) -> Column:
    """Return twice the signed area of a triangle, which is positive if its vertices are counter-clockwise."""
    x, y = origin["x"], origin["y"]
    return (a["x"] - x) * (b["y"] - y) - (b["x"] - x) * (a["y"] - y)


def _sum_moments(moments: Column) -> Column:
    return sum_struct_fields(moments, ("area", "x", "y"))


def _ring_moments(ring: Column) -> Column:
    """Return the signed area and first moments (area * centroid), triangulating from the first vertex for precision."""
    origin = F.get(ring, 0)

    def triangle_moments(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        area = _cross_product(origin, a, b) / 2
        return record(
            area=area,
            **{axis: area * (origin[axis] + a[axis] + b[axis]) / 3 for axis in "xy"},
        )

    return _sum_moments(F.transform(ring_edges(ring), triangle_moments))


def _ring_area_sign(moments: Column, ring_index: Column) -> Column:
    """Return the sign that makes a shell's area positive and a hole's area negative."""
    return F.signum(moments["area"]) * F.when(ring_index == 0, 1).otherwise(-1)


def _polygon_moments(polygon: Column) -> Column:
    def apply_sign(moments: Column, ring_index: Column) -> Column:
        sign = _ring_area_sign(moments, ring_index)
        return record(
            area=moments["area"] * sign, x=moments["x"] * sign, y=moments["y"] * sign
        )

    return _sum_moments(F.transform(F.transform(polygon, _ring_moments), apply_sign))


def _clip_at_line(ring: Column, side: Column) -> Column:
    """Clip a ring to the inner half-plane of one clip line, keeping it closed."""

    def signed_distance(vertex: Column) -> Column:
        return (
            F.when(side["vertical"], vertex["x"]).otherwise(vertex["y"]) - side["limit"]
        ) * side["inward"]

    def clip_edge(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        dist_a = signed_distance(a)
        dist_b = signed_distance(b)
        x, y = (
            a[axis] + (b[axis] - a[axis]) * F.try_divide(dist_a, dist_a - dist_b)
            for axis in "xy"
        )
        intersection = F.when(side["vertical"], record(x=side["limit"], y=y)).otherwise(
            record(x=x, y=side["limit"])
        )
        return F.array(
            F.when(dist_a >= 0, a),
            F.when(F.signum(dist_a) * F.signum(dist_b) < 0, intersection),
        )

    vertices = F.filter(
        F.flatten(F.transform(ring_edges(ring), clip_edge)),
        lambda vertex: vertex.isNotNull(),
    )
    return bind(
        vertices, lambda open_ring: F.concat(open_ring, F.slice(open_ring, 1, 1))
    )
