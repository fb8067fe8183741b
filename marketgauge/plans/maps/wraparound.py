"""Base map, labels and state sheets for any country, including one that crosses the antimeridian."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.antimeridian import (
    FULL_CIRCLE_DEGREES,
    split_bbox_at_antimeridian,
    longitude_wrap_count,
    wrap_longitude,
)
from marketgauge.functions.columns import (
    constant_array,
    expand_struct,
    alias_columns,
    record,
)
from marketgauge.functions.geometry import (
    BOX_SIDES,
    bbox_polygon,
    clipped_shape_bbox,
    map_vertices,
)
from marketgauge.functions.labels import recode_values
from marketgauge.functions.sphere import spherical_measures
from marketgauge.functions.wrapping import balanced_wrap
from marketgauge.operators.arcs import (
    ArcBox,
    central_meridian,
    centre_on_meridian,
    circular_extent,
    crop_on_globe,
)
from marketgauge.operators.spatial import (
    crop_to_bbox,
    crop_to_parts,
    overlap_join,
    split_polygons,
)
from marketgauge.plans.maps.base import filter_neighbours, sheet_windows
from marketgauge.plans.maps.style import DEFAULT_STYLE, MapStyle, read_style
from marketgauge.runtime.files import Folder
from marketgauge.runtime.workspace import (
    resolve_output_folder,
    scratch_tables,
    create_small_dataframe,
)
from marketgauge.schemas import BOUNDARY_COLUMNS, require_columns
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import read_repartitioned, select_layers

WORLD_BOUNDS = (-180.0, -90.0, 180.0, 90.0)
# The margin can extend the crop box past a pole, so these bounds exceed the valid latitude range.
HEMISPHERE_BOUNDS = {
    "west": (-180.0, -180.0, 0.0, 180.0),
    "east": (0.0, -180.0, 180.0, 180.0),
}
CROP_BOX_SCHEMA = "west double, east double, width double, ymin double, ymax double"


def build_wraparound_layers(
    boundaries: DataFrame, crop_box: ArcBox | None
) -> DataFrame:
    """Return each non-empty feature with its ``map_layer``, attributes and ``geom`` split at the antimeridian.

    The ``base`` layer is cropped to ``crop_box``, counties and states are uncropped, and ``box`` is the box itself.
    """
    windows = _bbox_array(crop_box.windows if crop_box else [])
    features = select_layers(boundaries, "base", "counties", "states").select(
        *BOUNDARY_COLUMNS
    )
    layer_windows = F.when(F.col("layer") == "base", windows).otherwise(
        _bbox_array([WORLD_BOUNDS])
    )
    features = crop_on_globe(features, layer_windows).withColumnRenamed(
        "layer", "map_layer"
    )
    box_layer = create_small_dataframe(
        boundaries.sparkSession, [("box",)], "map_layer string"
    )
    box_layer = box_layer.withColumn(
        "geom", F.flatten(F.transform(windows, bbox_polygon))
    )
    return features.unionByName(box_layer, allowMissingColumns=True).filter(
        F.array_size("geom") > 0
    )


def publish_wraparound_map(
    boundaries: DataFrame, folder: Folder, style: MapStyle = DEFAULT_STYLE
) -> DataFrame:
    """Publish ``wraparound_map``, partitioned by layer, and its ``crop_box`` (the states' extent plus a margin).

    Input layers may cross the antimeridian, whether or not they are already split there.
    """
    require_columns(boundaries, BOUNDARY_COLUMNS, "the boundary table")
    crop_box = circular_extent(select_layers(boundaries, "states"), style.margin)
    box_rows = (
        [(crop_box.west, crop_box.east, crop_box.width, crop_box.ymin, crop_box.ymax)]
        if crop_box
        else []
    )
    write_table(
        create_small_dataframe(boundaries.sparkSession, box_rows, CROP_BOX_SCHEMA),
        folder,
        "crop_box",
    )
    return write_table(
        build_wraparound_layers(boundaries, crop_box),
        folder,
        "wraparound_map",
        ["map_layer"],
    )


def measure_by_hemisphere(layers: DataFrame) -> DataFrame:
    """Compute the planar area and extent of each ``build_wraparound_layers`` feature per east/west hemisphere."""
    hemispheres = [
        record(hemisphere=F.lit(name), half=_bbox_array([bounds])[0])
        for name, bounds in HEMISPHERE_BOUNDS.items()
    ]
    cropped = crop_to_bbox(
        layers.select(
            "map_layer", "feature_id", "geom", F.inline(F.array(*hemispheres))
        ),
        F.col("half"),
    )
    return cropped.select(
        "map_layer",
        "feature_id",
        "hemisphere",
        "area",
        expand_struct(clipped_shape_bbox("geom", F.col("half"))),
    )


def wraparound_base_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and publish a base map, handling countries that cross the antimeridian."""
    boundaries = read_repartitioned(spark, data_dir, "boundaries")
    return measure_by_hemisphere(
        publish_wraparound_map(boundaries, resolve_output_folder(spark, output))
    )


def publish_globe_labels(
    layers: DataFrame, folder: Folder, style: MapStyle = DEFAULT_STYLE
) -> DataFrame:
    """Publish ``globe_labels``, with a label for each neighbouring area from ``build_wraparound_layers``.

    Labels use balanced line wrapping and are placed at the spherical centroid of the cropped geometry,
    even if it spans the antimeridian.
    """
    label_columns = {
        "lab_wrap": balanced_wrap("map_lab", style.label_width)["wrapped"],
        "short_name": recode_values("map_lab", style.country_short_names),
    }
    neighbours = filter_neighbours(layers.filter("map_layer = 'base'"), style)
    attributes = "feature_id", "adm0_name", "iso3", "disp_area", "map_lab"
    labels = neighbours.select(
        *attributes,
        *alias_columns(label_columns),
        expand_struct(spherical_measures("geom")),
    )
    return write_table(labels.drop("perimeter_km"), folder, "globe_labels")


def globe_label_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label each neighbouring area at the spherical centroid of its cropped geometry, with balanced line wrapping."""
    boundaries = read_repartitioned(spark, data_dir, "boundaries")
    style = read_style(spark, data_dir)
    crop_box = circular_extent(select_layers(boundaries, "states"), style.margin)
    layers = build_wraparound_layers(select_layers(boundaries, "base"), crop_box)
    return publish_globe_labels(layers, resolve_output_folder(spark, output), style)


def unwrap_longitudes(boundaries: DataFrame) -> DataFrame:
    """Centre all layers on the states' central meridian, so longitudes continue past 180 instead of wrapping."""
    return centre_on_meridian(
        boundaries, central_meridian(select_layers(boundaries, "states"))
    )


def publish_wraparound_sheets(
    boundaries: DataFrame, folder: Folder, style: MapStyle = DEFAULT_STYLE
) -> DataFrame:
    """Publish ``wraparound_sheets``: the countries and counties on each state's sheet, with ``area`` and centroid.

    Each ``geom`` is cropped into valid parts and split at the antimeridian. A state that spans the antimeridian
    gets a single sheet, and the sheet of a state next to it includes features from the other side.
    """
    require_columns(boundaries, BOUNDARY_COLUMNS, "the boundary table")
    with scratch_tables(boundaries.sparkSession) as save:
        layers = save(
            unwrap_longitudes(boundaries.select("feature_id", "layer", "geom"))
        )
        sheets = sheet_windows(layers, style).withColumn(
            "window", F.explode(split_bbox_at_antimeridian(F.col("window")))
        )
        polygons = split_polygons(select_layers(layers, "base", "counties"))
        parts = crop_to_parts(overlap_join(polygons, sheets, "box", "window"))

        west = F.col("window.xmin")
        wrapped_geom = map_vertices(
            "geom",
            lambda vertex: record(
                x=vertex["x"] - FULL_CIRCLE_DEGREES * longitude_wrap_count(west),
                y=vertex["y"],
            ),
        )
        sheet_features = parts.groupBy("sheet_id", "feature_id", "layer").agg(
            F.sum("area").alias("area"),
            *[
                (F.sum(F.col(axis) * F.col("area")) / F.sum("area")).alias(axis)
                for axis in "xy"
            ],
            F.sort_array(F.flatten(F.collect_list(wrapped_geom))).alias("geom"),
        )
        return write_table(
            sheet_features.withColumn("x", wrap_longitude(F.col("x"))),
            folder,
            "wraparound_sheets",
        )


def wraparound_state_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and publish a cropped base map for each state, including states that cross the antimeridian."""
    boundaries = read_repartitioned(spark, data_dir, "boundaries")
    return publish_wraparound_sheets(
        boundaries, resolve_output_folder(spark, output)
    ).drop("geom")


def _bbox_array(boxes: Iterable[Sequence[float]]) -> Column:
    box_type = f"struct<{', '.join(f'{side}: double' for side in BOX_SIDES)}>"
    return constant_array([dict(zip(BOX_SIDES, bounds)) for bounds in boxes], box_type)
