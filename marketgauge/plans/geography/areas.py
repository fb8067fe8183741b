"""Area measurements, the county adjacency graph, and score analysis on that graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import row_count
from marketgauge.functions.columns import array_sum, expand_struct, alias_columns
from marketgauge.functions.geometry import (
    edge_length,
    perimeter,
    ring_edges,
    shape_bbox,
)
from marketgauge.method.standard import WEAK_SCORE_THRESHOLD
from marketgauge.functions.sphere import spherical_measures
from marketgauge.operators.graph import symmetrise_edges, connected_components
from marketgauge.operators.joins import null_safe_join, lookup_join
from marketgauge.operators.laplacian import impute_from_neighbours
from marketgauge.operators.pairs import pair_up
from marketgauge.operators.spatial import with_centroid
from marketgauge.runtime.workspace import materialize
from marketgauge.schemas import COUNTY_KEYS, TOTAL_COLUMN
from marketgauge.sources.tables import (
    read_boundaries_by_layer,
    read_published_scores,
    read_repartitioned,
)


def measure_areas(boundaries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Compute each feature's polygon and hole counts, area, perimeter, centroid and bounding box.

    Features without geometry get zero counts and null measurements.
    """
    hole_counts = F.transform(
        "geom", lambda polygon: F.greatest(F.size(polygon) - 1, F.lit(0))
    )
    has_geometry = F.array_size("geom") > 0
    metrics = {
        "n_polygons": F.zeroifnull(F.array_size("geom")),
        "n_holes": F.zeroifnull(array_sum(hole_counts)).cast("int"),
        "area": F.when(has_geometry, F.col("area")),
        "perimeter": F.when(has_geometry, perimeter("geom")),
    }
    return with_centroid(boundaries).select(
        "feature_id",
        "layer",
        *keep,
        *alias_columns(metrics),
        "x",
        "y",
        expand_struct(shape_bbox("geom")),
    )


def area_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every boundary feature's area, perimeter, bounding box and centroid for label placement."""
    return measure_areas(read_repartitioned(spark, data_dir, "boundaries"))


def measure_on_globe(boundaries: DataFrame) -> DataFrame:
    """Compute each feature's spherical ``area_km2``, ``perimeter_km`` and centroid ``x``, ``y`` (null if undefined)."""
    return boundaries.select(
        "feature_id", "layer", expand_struct(spherical_measures("geom"))
    )


def spherical_feature_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every boundary feature's spherical centroid and area in square kilometres."""
    return measure_on_globe(read_repartitioned(spark, data_dir, "boundaries")).drop(
        "perimeter_km"
    )


def shared_borders(features: DataFrame) -> DataFrame:
    """Return each pair of features that share a ring segment, with the count and total length of shared segments.

    Adjacent areas share their vertices, so the segment itself is the join key and no spatial predicate is needed.
    """
    rings = features.select(
        "feature_id", "state", F.explode(F.flatten("geom")).alias("ring")
    )
    edges = rings.select(
        "feature_id", "state", F.inline(ring_edges(F.col("ring")))
    ).filter("a <> b")
    segments = edges.selectExpr(
        "feature_id",
        "state",
        "struct(least(a, b) AS a, greatest(a, b) AS b) AS segment",
    )
    shared_segments = pair_up(
        materialize(segments.distinct()), ["segment"], "feature_id"
    ).selectExpr(
        "a.feature_id AS feature_a",
        "b.feature_id AS feature_b",
        "a.state <=> b.state AS same_state",
        "segment",
    )
    return shared_segments.groupBy("feature_a", "feature_b").agg(
        row_count().alias("n_segments"),
        F.sum(edge_length(F.col("segment"))).alias("border_length"),
        F.bool_and("same_state").alias("same_state"),
    )


def county_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of adjacent counties and the length of their shared border."""
    return shared_borders(read_boundaries_by_layer(spark, data_dir, "counties"))


def build_county_graph(
    counties: DataFrame, scores: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and edges of the county adjacency graph.

    Each ``node`` is a county feature, and its ``value`` is the mean total score, joined on state and county name.
    """
    mean_scores = scores.groupBy(*COUNTY_KEYS).agg(F.avg(TOTAL_COLUMN).alias("value"))
    nodes = null_safe_join(counties, mean_scores, COUNTY_KEYS, "left").selectExpr(
        "feature_id AS node", "value"
    )
    return materialize(nodes), shared_borders(counties).selectExpr(
        "feature_a AS node", "feature_b AS other"
    )


def outline_weak_regions(counties: DataFrame, scores: DataFrame) -> DataFrame:
    """Group weak or unscored counties into connected components, and return each county with its region."""
    nodes, edges = build_county_graph(counties, scores)
    at_risk = nodes.filter(F.isnull("value") | (F.col("value") < WEAK_SCORE_THRESHOLD))
    for endpoint in ("node", "other"):
        edges = edges.join(
            at_risk.select(F.col("node").alias(endpoint)), endpoint, "left_semi"
        )
    members = materialize(connected_components(at_risk, edges))
    region_aggs = {
        "region_id": F.min("node"),
        "n_features": row_count(),
        "n_unscored": F.count_if(F.isnull("value")),
    }
    regions = members.groupBy("component").agg(*alias_columns(region_aggs))
    members = lookup_join(members, regions, ["component"], spread_by=["node"])
    return members.selectExpr("node AS feature_id", *region_aggs, "value AS own_score")


def weak_county_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions in which every county is weak or unscored."""
    counties = read_boundaries_by_layer(spark, data_dir, "counties")
    return outline_weak_regions(counties, read_published_scores(spark, data_dir))


def impute_county_scores(counties: DataFrame, scores: DataFrame) -> DataFrame:
    """Impute missing county scores as the mean of their neighbours, and add ``hops`` to the nearest observed score."""
    nodes, edges = build_county_graph(counties, scores)
    imputed = impute_from_neighbours(nodes, symmetrise_edges(edges))
    return imputed.selectExpr("node AS feature_id", "hops", "value AS score")


def county_score_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute scores for unsurveyed counties from their neighbours, so that the county map has no gaps."""
    return impute_county_scores(
        read_boundaries_by_layer(spark, data_dir, "counties"),
        read_published_scores(spark, data_dir),
    )
