"""Dissolve counties into state and country outlines.

Adjacent areas share their vertices, so an interior border segment occurs twice. The outline consists of the segments
that occur an odd number of times, so no geometric intersection is needed.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import row_count
from marketgauge.functions.columns import alias_columns
from marketgauge.functions.geometry import edge_length, ring_edges
from marketgauge.operators.areas import explode_area_levels
from marketgauge.operators.graph import connected_components
from marketgauge.operators.joins import full_join_all
from marketgauge.runtime.session import register_pickle_by_value
from marketgauge.runtime.workspace import resolve_output_folder, save_step
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import read_table, select_layers

register_pickle_by_value(__name__)

OUTLINE_KEYS = ("area_level", "state")


def outline_segments(boundaries: DataFrame) -> DataFrame:
    """Return each state or country outline ``segment``, with ``in_counties`` and ``in_states`` source layer flags."""
    rings = select_layers(boundaries, "counties", "states").select(
        "*", F.explode(F.flatten("geom")).alias("ring")
    )
    edges = rings.select(
        "layer", "state", "county", F.inline(ring_edges(F.col("ring")))
    ).filter("a <> b")
    segments = _explode_outline_levels(edges).groupBy(
        *OUTLINE_KEYS, F.expr("struct(least(a, b) a, greatest(a, b) b) segment")
    )
    odd_count_flags = [
        F.expr(f"count_if(layer = '{layer}') % 2 = 1 AS in_{layer}")
        for layer in ("counties", "states")
    ]
    return segments.agg(*odd_count_flags).filter("in_counties OR in_states")


def outline_components(segments: DataFrame) -> DataFrame:
    """Label each outline segment from the county layer with its connected ``component``."""
    src, dst = (
        F.struct(*OUTLINE_KEYS, F.col(f"segment.{endpoint}").alias("at"))
        for endpoint in "ab"
    )
    edges = segments.filter("in_counties").withColumns({"node": src, "other": dst})
    return connected_components(edges, edges.select("node", "other")).select(
        *OUTLINE_KEYS, "segment", "component"
    )


def outline_rings(components: DataFrame) -> DataFrame:
    """Assemble outline segments into closed rings, one ``geom`` per ring.

    A ring has to fit in a single row anyway, so each component is traversed in a single task.
    """
    schema = "area_level string, state string, ring array<struct<x: double, y: double>>"
    rings = components.groupBy("component").applyInArrow(_trace_rings, schema)
    return rings.select(*OUTLINE_KEYS, F.array(F.array("ring")).alias("geom"))


def dissolve_boundaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Dissolve counties into state and country outlines, and report mismatches with the supplied state layer.

    Writes the rings to ``outlines``, and the differing segments with their source layer to ``mismatched_segments``.
    """
    boundaries = read_table(spark, data_dir, "boundaries")
    folder = resolve_output_folder(spark, output)
    segments = save_step(outline_segments(boundaries))
    components = save_step(outline_components(segments))
    is_mismatched = F.col("in_counties") != F.col("in_states")
    layer = F.when(F.col("in_counties"), "counties").otherwise("states").alias("layer")
    write_table(outline_rings(components), folder, "outlines")
    write_table(
        segments.filter(is_mismatched).select(*OUTLINE_KEYS, layer, "segment"),
        folder,
        "mismatched_segments",
    )

    metrics = {
        "n_segments": row_count(),
        "outline_length": F.sum(edge_length(F.col("segment"))),
        "n_pieces": F.count_distinct("component"),
    }
    counties = _explode_outline_levels(select_layers(boundaries, "counties"))
    summaries = [
        counties.groupBy(*OUTLINE_KEYS).agg(row_count().alias("n_features")),
        components.groupBy(*OUTLINE_KEYS).agg(*alias_columns(metrics)),
        segments.groupBy(*OUTLINE_KEYS).agg(
            F.count_if(is_mismatched).alias("n_mismatched")
        ),
    ]
    return full_join_all(summaries, OUTLINE_KEYS).filter("n_features > 0").fillna(0)


def _explode_outline_levels(df: DataFrame) -> DataFrame:
    return explode_area_levels(df).filter("area_level <> 'county'")


def _trace_rings(piece: pa.Table) -> pa.Table:
    """Decompose a connected component's segments into closed rings.

    Every vertex has even degree, so a traversal can always continue until it revisits a vertex and closes a ring.
    """
    adjacency = defaultdict(list)
    for a, b in sorted(
        tuple((point["x"], point["y"]) for point in segment.values())
        for segment in piece["segment"].to_pylist()
    ):
        adjacency[a].append(b)
        adjacency[b].append(a)
    rings = []
    for current in adjacency:
        path = {current: None}
        while adjacency[current]:
            previous = current
            current = adjacency[current].pop()
            adjacency[current].remove(previous)
            if current in path:
                ring = [current]
                while current in path:
                    ring.append(path.popitem()[0])
                rings.append([{"x": x, "y": y} for x, y in ring])
            path[current] = None
    return (
        piece.select(OUTLINE_KEYS)
        .take([0] * len(rings))
        .append_column("ring", pa.array(rings))
    )
