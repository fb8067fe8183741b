"""Build the base map shared by all score maps, and a map sheet for each state."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.columns import (
    expand_struct,
    alias_columns,
    with_column_evaluated_once,
)
from marketgauge.functions.geometry import (
    BOX_SIDES,
    bbox_polygon,
    clipped_shape_bbox,
    pad_box,
    polygon_centroid,
    shape_bbox,
)
from marketgauge.functions.labels import fill_missing_label, recode_values, wrap_label
from marketgauge.functions.sphere import points_from_xy
from marketgauge.operators.spatial import (
    MIN_AREA,
    crop_to_bbox,
    crop_to_boxes,
    layer_bbox,
    total_extent,
)
from marketgauge.plans.maps.style import DEFAULT_STYLE, MapStyle, read_style
from marketgauge.runtime.files import Folder
from marketgauge.runtime.workspace import materialize, resolve_output_folder
from marketgauge.schemas import BOUNDARY_COLUMNS, require_columns
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import read_repartitioned, select_layers


def filter_disputed(areas: DataFrame) -> DataFrame:
    """Return the disputed areas, where ``disp_area`` is exactly ``YES``."""
    return areas.filter(F.col("disp_area") == "YES")


def filter_neighbours(areas: DataFrame, style: MapStyle) -> DataFrame:
    """Exclude the home country. Missing labels are filled with the default first, so unnamed areas are retained."""
    areas = areas.withColumn(
        "map_lab", fill_missing_label("map_lab", style.unnamed_area)
    )
    return areas.filter(F.col("map_lab") != style.home_country)


class BaseMap:
    """Background layers for the market points. Validates the boundary table on creation and crops countries once."""

    def __init__(self, boundaries: DataFrame, style: MapStyle = DEFAULT_STYLE) -> None:
        require_columns(boundaries, BOUNDARY_COLUMNS, "the boundary table")
        self.boundaries = boundaries
        self.style = style

    @cached_property
    def box(self) -> Column:
        """The map extent: the bounding box of all states, plus a margin."""
        return layer_bbox(select_layers(self.boundaries, "states"), self.style.margin)

    @cached_property
    def countries(self) -> DataFrame:
        """The home country and surrounding areas, cropped to the map extent, with their area and centroid."""
        return materialize(
            crop_to_bbox(select_layers(self.boundaries, "base"), self.box)
        )

    def layers(self) -> DataFrame:
        """Return the features of every ``map_layer``, with their attributes, ``geom``, ``area`` and extent."""
        countries = self.countries.drop("x", "y").select(
            "*", expand_struct(clipped_shape_bbox("geom", self.box))
        )
        admin_areas = select_layers(self.boundaries, "counties", "states")
        admin_areas = with_column_evaluated_once(
            admin_areas, "area", polygon_centroid("geom")["area"]
        ).filter(F.col("area") >= MIN_AREA)
        admin_areas = admin_areas.select("*", expand_struct(shape_bbox("geom")))

        frame = (
            total_extent(countries)
            .filter("xmin IS NOT NULL")
            .withColumn("geom", bbox_polygon(F.struct(*BOX_SIDES)))
        )
        frame = frame.selectExpr("*", "(xmax - xmin) * (ymax - ymin) AS area")

        layers = admin_areas
        for name, layer in {
            "base": countries,
            "disputed": filter_disputed(countries),
            "frame": frame,
        }.items():
            layers = layers.unionByName(
                layer.withColumn("layer", F.lit(name)), allowMissingColumns=True
            )
        return layers.withColumnRenamed("layer", "map_layer")

    def scale_bar_anchor(self) -> DataFrame:
        """Return the scale bar's start point, just below the lower-left corner of the counties' extent."""
        counties = select_layers(self.boundaries, "counties").select(
            expand_struct(shape_bbox("geom"))
        )
        anchor = {"x": F.col("xmin"), "y": F.col("ymin") - self.style.scale_bar_drop}
        return total_extent(counties).select(*alias_columns(anchor))

    def neighbour_labels(self) -> DataFrame:
        """Return the label text and position for each cropped area other than the home country."""
        label_columns = {
            "lab_wrap": wrap_label("map_lab", self.style.label_width),
            "short_name": recode_values("map_lab", self.style.country_short_names),
        }
        neighbours = filter_neighbours(self.countries, self.style)
        return neighbours.select(
            "feature_id",
            "adm0_name",
            "iso3",
            "disp_area",
            "map_lab",
            *alias_columns(label_columns),
            "x",
            "y",
        )

    def publish_layers(self, folder: Folder) -> DataFrame:
        """Publish ``base_map``, partitioned by layer, and ``scale_bar_anchor``."""
        write_table(self.scale_bar_anchor(), folder, "scale_bar_anchor")
        return write_table(self.layers(), folder, "base_map", ["map_layer"])

    def publish_labels(self, folder: Folder) -> DataFrame:
        """Publish the point layer ``neighbour_labels``."""
        return write_table(
            points_from_xy(self.neighbour_labels()), folder, "neighbour_labels"
        ).drop("point", "srid")


def base_map_layers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and publish the base map: cropped countries, disputed areas, counties, states and the frame."""
    layers = BaseMap(read_repartitioned(spark, data_dir, "boundaries")).publish_layers(
        resolve_output_folder(spark, output)
    )
    return layers.select("map_layer", "feature_id", "area", *BOX_SIDES)


def neighbour_label_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the label text and position for every neighbouring area on the cropped base map."""
    base_map = BaseMap(
        read_repartitioned(spark, data_dir, "boundaries"), read_style(spark, data_dir)
    )
    return base_map.publish_labels(resolve_output_folder(spark, output))


def sheet_windows(boundaries: DataFrame, style: MapStyle = DEFAULT_STYLE) -> DataFrame:
    """Return the feature id (``sheet_id``) and padded bounding box (``window``) of each state with vertices."""
    padded_bbox = pad_box(shape_bbox("geom"), style.margin).alias("window")
    sheets = select_layers(boundaries, "states").select(
        F.col("feature_id").alias("sheet_id"), padded_bbox
    )
    return sheets.filter("window.xmin IS NOT NULL")


def crop_to_sheets(boundaries: DataFrame, style: MapStyle = DEFAULT_STYLE) -> DataFrame:
    """Crop countries and counties to each state's sheet; ``share`` is the visible fraction of each feature's area."""
    sheets = sheet_windows(boundaries, style).withColumnRenamed("sheet_id", "window_id")
    features = select_layers(boundaries, "base", "counties")
    uncropped_areas = features.select(
        "feature_id", "layer", polygon_centroid("geom")["area"].alias("whole")
    )
    cropped = crop_to_boxes(features, sheets).join(uncropped_areas, "feature_id")
    return cropped.selectExpr(
        "window_id AS sheet_id",
        "feature_id",
        "layer",
        "area",
        "try_divide(area, whole) AS share",
        "x",
        "y",
        "geom",
    )


def state_map_sheets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Crop the base map for each state, and publish the geometry as ``state_sheets``."""
    sheets = crop_to_sheets(read_repartitioned(spark, data_dir, "boundaries"))
    return write_table(
        sheets, resolve_output_folder(spark, output), "state_sheets"
    ).drop("geom")
