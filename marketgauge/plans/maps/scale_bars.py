"""Scale bars for the base map and each state sheet, allowing for degrees of longitude shrinking towards the poles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketgauge.functions.columns import expand_struct, label_at, alias_columns, record
from marketgauge.functions.geodesics import geodesic_destination
from marketgauge.functions.geometry import bbox_polygon, shape_bbox
from marketgauge.plans.maps.style import DEFAULT_STYLE, MapStyle
from marketgauge.runtime.files import Folder
from marketgauge.runtime.workspace import resolve_output_folder
from marketgauge.sources.sinks import write_table
from marketgauge.sources.tables import read_table, select_layers

DUE_EAST = 90.0
# Fill colours of the scale bar boxes, from left to right.
BOX_FILLS = ("#000000", "#FFFFFF")


def bar_marks(boundaries: DataFrame, style: MapStyle = DEFAULT_STYLE) -> DataFrame:
    """Return each scale bar's tick marks with their ``label``. Base map ticks have a null ``sheet_id``.

    A sheet's bar starts below the lower left corner of its state's bounding box, and the base map's below that of the
    counties; the base map has a bar only if there are also states. Each tick is at the longitude reached after
    ``distance_km`` along the geodesic starting due east, without wrapping at the antimeridian. The bar is horizontal
    and spans ``y`` to ``y_top``.
    """
    admin_areas = select_layers(boundaries, "states", "counties")
    bboxes = admin_areas.select(
        F.col("feature_id").alias("sheet_id"),
        "layer",
        expand_struct(shape_bbox("geom")),
    )
    sheets = select_layers(bboxes, "states").selectExpr(
        "sheet_id", "xmin", "ymin", "ymax - ymin AS height"
    )
    base_map = bboxes.selectExpr(
        "bigint(NULL)",
        "min(xmin) FILTER (WHERE layer = 'counties')",
        "min(ymin) FILTER (WHERE layer = 'counties')",
        "max(ymax) FILTER (WHERE layer = 'states') - min(ymin) FILTER (WHERE layer = 'states')",
    )
    distances = F.lit([i * style.scale_bar_step_km for i in range(len(BOX_FILLS) + 1)])
    ticks = (
        sheets.union(base_map)
        .dropna(subset=["xmin", "height"])
        .withColumn("distance_km", F.explode(distances))
    )

    y = F.col("ymin") - style.scale_bar_drop
    ticks = ticks.withColumn(
        "x_offset",
        geodesic_destination(y, F.lit(DUE_EAST), F.col("distance_km"))["x_offset"],
    )
    tick_columns = {
        "x": F.col("xmin") + F.col("x_offset"),
        "y": y,
        "y_top": y + style.scale_bar_height * F.col("height"),
        "label": F.format_string("%s km", "distance_km"),
    }
    return ticks.select(
        "sheet_id", "distance_km", "x_offset", *alias_columns(tick_columns)
    )


def bar_boxes(ticks: DataFrame) -> DataFrame:
    """Return the ``geom`` and ``fill`` of the box between each pair of consecutive ticks."""
    window_spec = Window.partitionBy("sheet_id").orderBy("distance_km")
    boxes = ticks.withColumns(
        {
            "start": F.lag("x").over(window_spec),
            "number": F.row_number().over(window_spec) - 2,
        }
    )
    shape = bbox_polygon(
        record(
            xmin=F.col("start"), ymin=F.col("y"), xmax=F.col("x"), ymax=F.col("y_top")
        )
    )
    box_columns = {"fill": label_at("number", BOX_FILLS), "geom": shape}
    return boxes.filter("start IS NOT NULL").select(
        "sheet_id", "distance_km", *alias_columns(box_columns)
    )


def publish_scale_bars(
    boundaries: DataFrame, folder: Folder, style: MapStyle = DEFAULT_STYLE
) -> dict[str, DataFrame]:
    """Publish the point layer ``scale_bar_marks`` and the polygon layer ``scale_bar_boxes``."""
    ticks = write_table(bar_marks(boundaries, style), folder, "scale_bar_marks")
    return {
        "scale_bar_marks": ticks,
        "scale_bar_boxes": write_table(bar_boxes(ticks), folder, "scale_bar_boxes"),
    }


def map_scale_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build scale bars for the base map and every state sheet, with ticks at 100 km geodesic intervals."""
    layers = publish_scale_bars(
        read_table(spark, data_dir, "boundaries"), resolve_output_folder(spark, output)
    )
    return layers["scale_bar_marks"].drop("label")
