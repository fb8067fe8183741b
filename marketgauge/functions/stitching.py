"""Clip a polygon to a box and stitch the result into valid polygons, each with its own holes.

All rings are oriented with the interior on their left and then clipped, leaving *chains* of edges inside the box.
The segments of the box boundary covered by the polygon are also chains, and traversing from chain to chain closes
them into rings (Weiler and Atherton, 1977). Where several chains leave the same vertex, the traversal takes the
sharpest left turn, which separates parts that only touch. Counter-clockwise rings are shells and the rest are holes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.columns import (
    any_of,
    array_sum,
    bind,
    chain_steps,
    map_pairwise,
    chunk_array,
    record,
    with_column_evaluated_once,
)
from marketgauge.functions.geometry import (
    BOX_SIDES,
    EPSILON,
    box_clip_lines,
    box_within,
    boxes_intersect,
    clip_ring,
    is_point_on_edge,
    edge_length,
    extent,
    point_box,
    polygon_covers,
    signed_ring_area,
    ring_edges,
)

# Number of edges that share one bounding-box test against the other rings.
INTERSECTION_BLOCK_SIZE = 32


def polygon_parts(df: DataFrame, box: Column) -> DataFrame:
    """Clip the ``polygon`` column to a box and explode it into one row per connected component of its interior.

    Parts that meet only at points or along zero-width edges are separate. A hole cut open by the box becomes part of
    the shell; one that touches the shell at a single point remains a hole. Shells are counter-clockwise, holes are
    clockwise and no ring repeats a vertex, regardless of the input's winding order, start vertex or duplicates.
    """

    def select_candidate_rings(rings: Column) -> Column:
        indexed_rings = F.transform(
            rings,
            lambda ring, i: record(
                number=i, box=extent(ring), ring=_orient_ring(ring, i)
            ),
        )
        return F.filter(
            indexed_rings, lambda ring_info: boxes_intersect(ring_info["box"], box)
        )

    def clip_edges(rings: Column) -> Column:
        def clip_ring_edges(ring_info: Column) -> Column:
            def clip_to_box(ring: Column) -> Column:
                return F.when(box_within(ring_info["box"], box), ring).otherwise(
                    clip_ring(ring, box)
                )

            return chain_steps(
                _insert_touch_vertices(ring_info, rings), clip_to_box, ring_edges
            )

        return F.filter(
            F.flatten(F.transform(rings, clip_ring_edges)),
            lambda edge: edge["a"] != edge["b"],
        )

    def build_chains(edges: Column) -> Column:
        boundary_chains = F.flatten(
            F.transform(box_clip_lines(box), lambda line: _boundary_chains(edges, line))
        )
        return F.concat(_interior_chains(edges, box), boundary_chains)

    for step in (select_candidate_rings, clip_edges, build_chains, _build_rings):
        df = with_column_evaluated_once(df, "polygon", step(F.col("polygon")))
    return df.withColumn(
        "polygon", F.explode(_assign_holes_to_shells(F.col("polygon")))
    )


def _orient_ring(ring: Column, ring_index: Column) -> Column:
    return F.when((signed_ring_area(ring) > 0) == (ring_index == 0), ring).otherwise(
        F.reverse(ring)
    )


def _insert_touch_vertices(ring_info: Column, rings: Column) -> Column:
    """Insert a vertex into a ring wherever a vertex of another ring lies on one of its edges."""

    def find_nearby_vertices(edges: Column) -> Column:
        def vertices_in_box(box: Column) -> Column:
            other_rings = F.filter(
                rings,
                lambda other: (other["number"] != ring_info["number"])
                & boxes_intersect(other["box"], box),
            )
            return F.filter(
                F.flatten(other_rings["ring"]),
                lambda v: boxes_intersect(point_box(v["x"], v["y"]), box),
            )

        return chain_steps(F.concat(edges["a"], edges["b"]), extent, vertices_in_box)

    def split_edge(edge: Column, nearby: Column) -> Column:
        split_points = F.concat(
            F.filter(nearby, lambda v: is_point_on_edge(edge, v)), F.array(edge["b"])
        )
        with_distance = F.transform(
            split_points,
            lambda v: record(way=edge_length(edge.withField("b", v)), at=v),
        )
        return F.sort_array(with_distance)["at"]

    def split_edges(edges: Column) -> Column:
        return bind(
            find_nearby_vertices(edges),
            lambda nearby: F.flatten(
                F.transform(edges, lambda edge: split_edge(edge, nearby))
            ),
        )

    blocks = chain_steps(
        ring_info["ring"],
        ring_edges,
        lambda edges: chunk_array(edges, INTERSECTION_BLOCK_SIZE),
    )
    noded_ring = F.concat(
        F.slice(ring_info["ring"], 1, 1), F.flatten(F.transform(blocks, split_edges))
    )
    return F.when(F.size(rings) > 1, noded_ring).otherwise(ring_info["ring"])


def _interior_chains(edges: Column, box: Column) -> Column:
    """Group the edges not on the box boundary into vertex chains, split at the boundary and wherever rings meet."""

    def is_on_side(vertex: Column, side: str) -> Column:
        return vertex[side[0]] == box[side]

    def find_duplicates(sorted_vertices: Column) -> Column:
        return F.filter(
            sorted_vertices, lambda vertex, i: vertex == F.get(sorted_vertices, i - 1)
        )

    def split_into_chains(interior_edges: Column) -> Column:
        def find_chain_offsets(junctions: Column) -> Column:
            def index_if_chain_start(edge: Column, i: Column) -> Column:
                start = edge["a"]
                is_junction = any_of(
                    is_on_side(start, side) for side in BOX_SIDES
                ) | F.array_contains(junctions, start)
                return F.when(
                    is_junction | ~start.eqNullSafe(F.get(interior_edges, i - 1)["b"]),
                    i,
                )

            return F.concat(
                F.array_compact(F.transform(interior_edges, index_if_chain_start)),
                F.array(F.size(interior_edges)),
            )

        def slice_chain(start: Column, end: Column) -> Column:
            return F.concat(
                F.array(interior_edges[start]["a"]),
                F.slice(interior_edges, start + 1, end - start)["b"],
            )

        return chain_steps(
            F.sort_array(interior_edges["a"]),
            find_duplicates,
            find_chain_offsets,
            lambda offsets: map_pairwise(offsets, slice_chain),
        )

    def is_interior(edge: Column) -> Column:
        return ~any_of(
            is_on_side(edge["a"], side) & is_on_side(edge["b"], side)
            for side in BOX_SIDES
        )

    return bind(F.filter(edges, is_interior), split_into_chains)


def _boundary_chains(edges: Column, line: Column) -> Column:
    """Return the segments of one box side covered by the polygon. Opposing edges left by clipping cancel out."""

    def is_on_line(vertex: Column) -> Column:
        return (
            F.when(line["vertical"], vertex["x"]).otherwise(vertex["y"])
            == line["limit"]
        )

    def build_segments(line_edges: Column) -> Column:
        def segments_between(low: Column, high: Column) -> Column:
            crossings = F.transform(
                line_edges,
                lambda edge: (edge["a"] <= low).cast("int")
                - (edge["b"] <= low).cast("int"),
            )
            forward = F.array(low, high)
            backward = F.array(high, low)
            return bind(
                array_sum(crossings).cast("int"),
                lambda net_count: F.array_repeat(
                    F.when(net_count > 0, forward).otherwise(backward), F.abs(net_count)
                ),
            )

        split_points = F.sort_array(F.filter(edges["a"], is_on_line))
        return F.flatten(
            bind(
                split_points,
                lambda sorted_points: map_pairwise(sorted_points, segments_between),
            )
        )

    return bind(
        F.filter(edges, lambda edge: is_on_line(edge["a"]) & is_on_line(edge["b"])),
        build_segments,
    )


def _build_rings(chains: Column) -> Column:
    """Link chains into rings, using each chain once. A ring closes when the traversal revisits a vertex on its path."""

    def direction_angle(start: Column, end: Column) -> Column:
        return F.atan2(end["y"] - start["y"], end["x"] - start["x"])

    def get_endpoints(chain: Column, index: Column) -> Column:
        first, second, second_last, last = (
            F.element_at(chain, pos) for pos in (1, 2, -2, -1)
        )
        return record(
            number=index,
            a=first,
            b=last,
            ahead=direction_angle(first, second),
            behind=direction_angle(last, second_last),
        )

    def advance(state: Column, _: Column) -> Column:
        last, unused = state["last"], state["unused"]
        candidates = F.filter(unused, lambda chain: chain["a"] == last["b"])
        turns = F.transform(
            candidates,
            lambda chain: record(
                angle=F.pmod(last["behind"] - chain["ahead"], 2 * math.pi), to=chain
            ),
        )

        def append_chain(chain: Column) -> Column:
            path = F.concat(state["path"], F.array(chain))
            cycle_start = F.array_position(
                F.concat(path["a"], F.array(chain["b"])), chain["b"]
            )
            return record(
                last=chain,
                unused=F.filter(
                    unused, lambda other: other["number"] != chain["number"]
                ),
                path=F.slice(path, 1, cycle_start - 1),
                loops=F.concat(
                    state["loops"],
                    F.array(F.slice(path, cycle_start, F.size(path))["number"]),
                ),
            )

        return bind(F.coalesce(F.array_min(turns)["to"], unused[0]), append_chain)

    def find_cycles(open_chains: Column) -> Column:
        empty_cycles = F.array().cast("array<array<int>>")
        initial = record(
            last=F.get(open_chains, 0),
            unused=open_chains,
            path=F.slice(open_chains, 1, 0),
            loops=empty_cycles,
        )
        return F.filter(
            F.aggregate(open_chains, initial, advance)["loops"],
            lambda indices: F.size(indices) > 0,
        )

    def assemble_ring(indices: Column) -> Column:
        chain_tails = F.transform(
            indices, lambda index: F.slice(chains[index], 2, F.size(chains[index]))
        )
        return F.concat(F.slice(chains[indices[0]], 1, 1), F.flatten(chain_tails))

    cycles = bind(
        F.filter(
            F.transform(chains, get_endpoints), lambda chain: chain["a"] != chain["b"]
        ),
        find_cycles,
    )
    return F.concat(
        F.transform(cycles, assemble_ring),
        F.filter(chains, lambda chain: chain[0] == F.element_at(chain, -1)),
    )


def _assign_holes_to_shells(rings: Column) -> Column:
    """Group each hole with its shell. Rings meet only at vertices, so testing one edge midpoint per hole is enough."""

    def build_polygons(classified: Column) -> Column:
        def attach_holes(shell: Column) -> Column:
            def is_inside(hole: Column) -> Column:
                x, y = ((hole[0][axis] + hole[1][axis]) / 2 for axis in "xy")
                return (F.size(classified["shells"]) == 1) | polygon_covers(
                    F.array(shell), x, y
                )

            return F.concat(F.array(shell), F.filter(classified["holes"], is_inside))

        return F.transform(classified["shells"], attach_holes)

    shells, holes = (
        F.filter(rings, lambda ring: sign * signed_ring_area(ring) > EPSILON)
        for sign in (1, -1)
    )
    return bind(record(shells=shells, holes=holes), build_polygons)
