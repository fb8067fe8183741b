"""Read and write GIS map layers as GeoJSON text sequences: one feature per line, so files are splittable.

``ogr2ogr -f GeoJSONSeq`` converts a layer of a GeoPackage or a shapefile to this format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.columns import record
from marketgauge.functions.geometry import map_vertices
from marketgauge.functions.sphere import is_valid_coordinate
from marketgauge.runtime.files import Folder
from marketgauge.schemas import BOUNDARY_COLUMNS
from marketgauge.sources.sinks import publish

ATTRIBUTES = [
    name for name in BOUNDARY_COLUMNS if name not in ("feature_id", "layer", "geom")
]
# Polygons and multipolygons nest to different depths, so their coordinates are first read as strings.
FEATURE_SCHEMA = f"""properties struct<feature_id: bigint, {", ".join(f"{name}: string" for name in ATTRIBUTES)}>,
    geometry struct<type: string, coordinates: string>"""


def read_boundary_layer(spark: SparkSession, path: str, layer: str) -> DataFrame:
    """Read one layer of polygon features as rows of the boundary table.

    A missing ``feature_id`` property defaults to a hash of the feature's content. Non-polygon features get a null
    geometry.
    """
    features = spark.read.schema(FEATURE_SCHEMA).json(path, mode="FAILFAST")
    geometry_type = F.col("geometry.type")
    coordinates_json = F.col("geometry.coordinates")
    multipolygon_json = F.when(geometry_type == "MultiPolygon", coordinates_json).when(
        geometry_type == "Polygon", F.concat(F.lit("["), coordinates_json, F.lit("]"))
    )
    geometry = map_vertices(
        F.from_json(multipolygon_json, "array<array<array<array<double>>>>"),
        lambda v: record(x=v[0], y=v[1]),
    )
    feature_id = F.coalesce(
        "properties.feature_id", F.xxhash64(F.lit(layer), "properties", "geometry")
    )
    return features.select(
        feature_id.alias("feature_id"),
        F.lit(layer).alias("layer"),
        *[f"properties.{name}" for name in ATTRIBUTES],
        geometry.alias("geom"),
    )


def write_features(df: DataFrame, folder: Folder, name: str) -> None:
    """Publish a DataFrame as GeoJSON features: multipolygons if it has ``geom``, otherwise points at ``x``, ``y``."""
    if "geom" in df.columns:
        geometry_type = "MultiPolygon"
        coordinates = map_vertices(F.col("geom"), lambda v: F.array(v["x"], v["y"]))
    else:
        geometry_type = "Point"
        coordinates = F.when(is_valid_coordinate(), F.array("x", "y"))
    feature = record(
        type=F.lit("Feature"),
        geometry=F.when(
            coordinates.isNotNull(),
            record(type=F.lit(geometry_type), coordinates=coordinates),
        ),
        properties=F.struct(*df.drop("geom").columns),
    )
    publish(
        df.select(F.to_json(feature, {"ignoreNullFields": "false"})).write.format(
            "text"
        ),
        folder,
        name,
    )
