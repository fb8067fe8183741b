"""Export clipped base map and state sheet geometries as valid polygons that a GIS can edit and outline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.columns import expand_struct, alias_columns
from marketgauge.functions.geometry import BOX_SIDES, perimeter, shape_bbox
from marketgauge.operators.spatial import crop_to_parts, overlap_join, split_polygons
from marketgauge.plans.maps.base import BaseMap, sheet_windows
from marketgauge.plans.maps.style import DEFAULT_STYLE, MapStyle
from marketgauge.runtime.workspace import resolve_output_folder
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import read_table, select_layers

# Round areas to this precision when sorting, so equal-sized parts tie regardless of their rings' starting vertex.
COMPARISON_DECIMALS = 11


def map_parts(boundaries: DataFrame, style: MapStyle = DEFAULT_STYLE) -> DataFrame:
    """Return the clipped parts of countries on the base map (null ``sheet_id``) and of countries and counties per sheet.

    ``part_no`` numbers a feature's parts on each map by descending area, breaking ties left to right, then bottom to top.
    """
    polygons = split_polygons(
        select_layers(boundaries, "base", "counties").select(
            "feature_id", "layer", "geom"
        )
    )
    sheet_polygons = overlap_join(
        polygons, sheet_windows(boundaries, style), "box", "window"
    )
    base_polygons = select_layers(polygons, "base").withColumn(
        "window", BaseMap(boundaries, style).box
    )
    parts = crop_to_parts(
        sheet_polygons.unionByName(base_polygons, allowMissingColumns=True)
    )

    sort_keys = F.round("area", COMPARISON_DECIMALS).desc(), *BOX_SIDES
    part_columns = {
        "part_no": F.row_number().over(
            Window.partitionBy("sheet_id", "feature_id").orderBy(*sort_keys)
        ),
        "n_holes": F.size(F.col("geom")[0]) - 1,
        "area": F.col("area"),
        "perimeter": perimeter("geom"),
    }
    parts = parts.select("*", expand_struct(shape_bbox("geom")))
    return parts.select(
        "sheet_id",
        "feature_id",
        *alias_columns(part_columns),
        *BOX_SIDES,
        "layer",
        "geom",
    )


def cropped_polygon_parts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split clipped base map and state sheet geometries into valid polygons and publish ``polygon_parts``."""
    parts = map_parts(read_table(spark, data_dir, "boundaries"))
    return write_table(
        parts, resolve_output_folder(spark, output), "polygon_parts"
    ).drop("layer", "geom")
