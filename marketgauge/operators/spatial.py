"""Spatial operators for polygon DataFrames: bounding boxes, clipping and spatial joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.columns import (
    expand_struct,
    int_array,
    record,
    with_column_evaluated_once,
)
from marketgauge.functions.geometry import (
    BOX_SIDES,
    boxes_intersect,
    clip_shape,
    extent,
    pad_box,
    point_box,
    polygon_centroid,
    polygon_covers,
    shape_bbox,
)
from marketgauge.functions.stitching import polygon_parts
from marketgauge.operators.joins import salted_join
from marketgauge.runtime.limits import get_compute_partition_count

MIN_AREA = 1e-9
# Grid cells are 2 ** level degrees wide; the finest are about 100 m.
FINEST_LEVEL = -10


def total_extent(boxes: DataFrame) -> DataFrame:
    """Aggregate ``xmin``, ``ymin``, ``xmax`` and ``ymax`` into a single row with the overall bounding box."""
    return boxes.agg(
        *[
            (F.min if side.endswith("min") else F.max)(side).alias(side)
            for side in BOX_SIDES
        ]
    )


def layer_bbox(layer: DataFrame, pad: float = 0.0) -> Column:
    """Return the layer's padded bounding box as a literal column. Bounds are null if the layer has no vertices."""
    bounds = total_extent(layer.select(expand_struct(shape_bbox("geom")))).first()
    return pad_box(
        record(
            **{
                name: F.lit(bound).cast("double")
                for name, bound in zip(BOX_SIDES, bounds)
            }
        ),
        pad,
    )


def crop_to_bbox(features: DataFrame, bbox: Column) -> DataFrame:
    """Clip each ``geom`` to ``bbox``, add its ``area`` and centroid ``x``, ``y``, and drop rows below ``MIN_AREA``."""
    candidates = features.filter(boxes_intersect(shape_bbox("geom"), bbox))
    return with_centroid(
        with_column_evaluated_once(candidates, "geom", clip_shape("geom", bbox))
    ).filter(F.col("area") >= MIN_AREA)


def with_centroid(features: DataFrame) -> DataFrame:
    """Add the ``area`` of each ``geom`` and its centroid ``x``, ``y``."""
    return features.select("*", expand_struct(polygon_centroid("geom")))


def split_polygons(features: DataFrame) -> DataFrame:
    """Explode ``geom`` into one row per ``polygon``, with its ``part`` index and bounding ``box``.

    This lets distant parts of a multipolygon be joined independently.
    """
    parts = features.select("*", F.posexplode("geom").alias("part", "polygon")).drop(
        "geom"
    )
    return parts.withColumn("box", extent(F.get("polygon", 0)))


def overlap_join(
    left: DataFrame, right: DataFrame, left_bbox_col: str, right_bbox_col: str
) -> DataFrame:
    """Return each pair of rows with intersecting bounding boxes exactly once, using an equi-join on grid cells.

    Each box is assigned to the finest grid level whose cells are large enough for it, and two boxes are joined
    at the coarser of their levels. A box therefore touches at most four cells per level, regardless of its size.
    Skewed cells, which contain many ``left`` boxes, are salted.
    """
    left, right = _with_grid_level(left, left_bbox_col), _with_grid_level(
        right, right_bbox_col
    )
    left_levels, right_levels = (
        df.agg(F.collect_set("_level")).first()[0] for df in (left, right)
    )
    left_cells = _grid_cells(left, left_bbox_col, right_levels).withColumnRenamed(
        "_level", "_left_level"
    )
    right_cells = _grid_cells(right, right_bbox_col, left_levels)

    a = F.col(left_bbox_col)
    b = F.col(right_bbox_col)
    level = F.greatest("_left_level", "_level")
    first_shared_cell = _cell(
        level,
        *[
            _cell_number(F.greatest(a[side], b[side]), level)
            for side in ("xmin", "ymin")
        ],
    )
    pairs = salted_join(
        left_cells, right_cells, ["_cell"], spread_by=[left_bbox_col], how="inner"
    )
    return pairs.filter(
        boxes_intersect(a, b) & (F.col("_cell") == first_shared_cell)
    ).drop("_cell", "_left_level", "_level")


def covering_features(points: DataFrame, features: DataFrame) -> DataFrame:
    """Return the lowest covering ``feature_id`` for each distinct ``x``, ``y``. Uncovered points are dropped."""
    x, y = F.col("x"), F.col("y")
    distinct_points = (
        points.select("x", "y").distinct().withColumn("spot", point_box(x, y))
    )
    candidates = overlap_join(
        distinct_points,
        split_polygons(features.select("feature_id", "geom")),
        "spot",
        "box",
    )
    covered = candidates.filter(polygon_covers("polygon", x, y))
    return covered.groupBy("x", "y").agg(F.min("feature_id").alias("feature_id"))


def crop_to_boxes(features: DataFrame, windows: DataFrame) -> DataFrame:
    """Apply ``crop_to_bbox`` for each ``window`` box, returning one row per ``window_id`` and ``feature_id``."""
    pairs = overlap_join(
        split_polygons(features.select("feature_id", "geom")), windows, "box", "window"
    )
    pairs = pairs.repartition(
        get_compute_partition_count(pairs), "window_id", "feature_id"
    )
    shapes = pairs.groupBy("window_id", "feature_id", "window").agg(
        F.expr("sort_array(collect_list(struct(part, polygon))).polygon AS geom")
    )
    return crop_to_bbox(shapes, F.col("window")).drop("window")


def crop_to_parts(polygons: DataFrame) -> DataFrame:
    """Clip each row's ``polygon`` to its ``window``, returning one row per valid part.

    Each part has a single-polygon ``geom``, an ``area`` and a centroid ``x``, ``y``. A large country intersects
    many windows, so the input is repartitioned before clipping to avoid skew.
    """
    polygons = polygons.repartition(
        get_compute_partition_count(polygons), "polygon", "window"
    )
    parts = (
        polygon_parts(polygons, F.col("window"))
        .withColumn("geom", F.array("polygon"))
        .drop("polygon")
    )
    return with_centroid(parts).filter(F.col("area") >= MIN_AREA)


def _with_grid_level(df: DataFrame, bbox_col: str) -> DataFrame:
    bbox = F.col(bbox_col)
    size = F.greatest(
        bbox["xmax"] - bbox["xmin"],
        bbox["ymax"] - bbox["ymin"],
        F.lit(2.0**FINEST_LEVEL),
    )
    return df.filter(bbox["xmin"].isNotNull()).withColumn(
        "_level", F.ceil(F.log2(size)).cast("int")
    )


def _cell_number(coordinate: Column, level: Column) -> Column:
    return F.floor(coordinate / F.pow(2.0, level))


def _cell(level: Column, column: Column, row: Column) -> Column:
    return record(level=level, column=column, row=row)


def _grid_cells(df: DataFrame, bbox_col: str, other_levels: list[int]) -> DataFrame:
    bbox = F.col(bbox_col)
    level = F.col("_meeting_level")
    join_levels = F.transform(
        int_array(other_levels), lambda other_level: F.greatest(other_level, "_level")
    )
    cells = df.withColumn("_meeting_level", F.explode(F.array_distinct(join_levels)))
    for axis in "xy":
        cell_range = F.sequence(
            _cell_number(bbox[f"{axis}min"], level),
            _cell_number(bbox[f"{axis}max"], level),
        )
        cells = cells.withColumn(f"_{axis}", F.explode(cell_range))
    return cells.select(
        *df.columns, _cell(level, F.col("_x"), F.col("_y")).alias("_cell")
    )
