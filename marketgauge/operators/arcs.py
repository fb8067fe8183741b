"""Antimeridian-aware extents and cropping, for layers whose min and max longitude may not be their bounds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.antimeridian import (
    FULL_CIRCLE_DEGREES,
    polygon_copies_in_window,
    unwrap_shape,
    unroll_polygon,
    wrap_longitude,
)
from marketgauge.functions.columns import expand_struct, with_column_evaluated_once
from marketgauge.functions.geometry import extent
from marketgauge.operators.running import max_before, with_running_aggregates
from marketgauge.operators.spatial import crop_to_parts
from marketgauge.runtime.workspace import scratch_tables

BANDS_PER_DEGREE = 16


@dataclass(frozen=True)
class ArcBox:
    """A bounding box running eastwards from ``west`` to ``east``. It crosses the antimeridian if ``east < west``."""

    west: float
    ymin: float
    east: float
    ymax: float

    @classmethod
    def spanning(cls, xmin: float, ymin: float, xmax: float, ymax: float) -> ArcBox:
        """Build a box from longitudes that may be outside [-180, 180]. Spans of 360 or more cover all longitudes."""
        if xmax - xmin >= FULL_CIRCLE_DEGREES:
            return cls(-FULL_CIRCLE_DEGREES / 2, ymin, FULL_CIRCLE_DEGREES / 2, ymax)
        return cls(
            xmin
            - FULL_CIRCLE_DEGREES
            * ((xmin + FULL_CIRCLE_DEGREES / 2) // FULL_CIRCLE_DEGREES),
            ymin,
            xmax
            + FULL_CIRCLE_DEGREES
            * ((FULL_CIRCLE_DEGREES / 2 - xmax) // FULL_CIRCLE_DEGREES),
            ymax,
        )

    @property
    def width(self) -> float:
        return sum(xmax - xmin for xmin, _, xmax, _ in self.windows)

    @property
    def windows(self) -> list[tuple[float, float, float, float]]:
        """The box as one or two ``(xmin, ymin, xmax, ymax)`` tuples, split at the antimeridian."""
        spans = (
            [
                (self.west, FULL_CIRCLE_DEGREES / 2),
                (-FULL_CIRCLE_DEGREES / 2, self.east),
            ]
            if self.east < self.west
            else [(self.west, self.east)]
        )
        return [(xmin, self.ymin, xmax, self.ymax) for xmin, xmax in spans]


def circular_extent(layer: DataFrame, pad: float = 0.0) -> ArcBox | None:
    """Return the padded bounding box of the shortest longitude arc covering all polygons, or None without vertices.

    The shortest arc excludes the largest gap. With polygons sorted by western edge, an arc starting at one polygon
    must wrap around to the furthest eastern edge of all preceding polygons, which is computed as a running maximum.
    """
    boxes = (
        _unwrap_longitudes(layer.select("geom"))
        .select(expand_struct(extent(F.get("polygon", 0))))
        .filter("xmin IS NOT NULL")
    )
    spans = boxes.withColumn("west", wrap_longitude(F.col("xmin"))).groupBy("west")
    spans = spans.agg(
        *map(
            F.expr,
            [
                "max(xmax + (west - xmin)) AS east",
                "min(ymin) AS ymin",
                "max(ymax) AS ymax",
            ],
        )
    )
    with scratch_tables(layer.sparkSession) as save:
        spans, band = save(spans), F.floor(F.col("west") * BANDS_PER_DEGREE)
        max_east, ymin, ymax = spans.agg(
            F.max("east"), F.min("ymin"), F.max("ymax")
        ).first()
        if max_east is None:
            return None
        spans = with_running_aggregates(
            spans, [], ["west"], band, {"reach": max_before("east")}
        )
        arcs = spans.select(
            "west",
            F.greatest(F.col("reach") + FULL_CIRCLE_DEGREES, F.lit(max_east)).alias(
                "east"
            ),
        )
        shortest_arc = arcs.orderBy(F.col("east") - F.col("west"), "west").first()
    return ArcBox.spanning(
        shortest_arc.west - pad, ymin - pad, shortest_arc.east + pad, ymax + pad
    )


def central_meridian(layer: DataFrame) -> float:
    """Return the midpoint longitude of the layer's circular extent (may exceed 180), or 0 without vertices."""
    box = circular_extent(layer)
    return box.west + box.width / 2 if box else 0.0


def centre_on_meridian(features: DataFrame, meridian: float) -> DataFrame:
    """Unwrap each ``geom`` around a meridian so that longitude is continuous and planar geometry applies."""
    return with_column_evaluated_once(
        features, "geom", unwrap_shape(F.col("geom"), meridian)
    )


def crop_on_globe(features: DataFrame, windows: Column) -> DataFrame:
    """Clip each ``geom`` to its valid parts inside ``windows``, which must be disjoint boxes within [-180, 180].

    Polygons that cross the antimeridian are split there. Features with no remaining area are dropped.
    """
    polygons = _unwrap_longitudes(features).withColumn("window", F.explode(windows))
    copies = polygons.withColumn(
        "polygon",
        F.explode(polygon_copies_in_window(F.col("polygon"), F.col("window"))),
    )
    parts = crop_to_parts(copies).groupBy(*features.drop("geom").columns)
    return parts.agg(F.sort_array(F.flatten(F.collect_list("geom"))).alias("geom"))


def _unwrap_longitudes(features: DataFrame) -> DataFrame:
    polygons = features.withColumn("polygon", F.explode("geom")).drop("geom")
    return with_column_evaluated_once(
        polygons, "polygon", unroll_polygon(F.col("polygon"))
    )
