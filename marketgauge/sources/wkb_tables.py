"""Import and export GIS boundary layers as Parquet tables with well-known binary (WKB) geometry, as in GeoParquet.

``ogr2ogr -f Parquet`` converts a GeoPackage layer or a shapefile to this format. Geometry columns copied
directly from a GeoPackage or a spatial database are also supported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.columns import alias_columns, quoted
from marketgauge.functions.wkb import to_wkb, with_decoded_wkb
from marketgauge.runtime.files import Folder
from marketgauge.runtime.workspace import scratch_tables
from marketgauge.schemas import BOUNDARY_COLUMNS, SchemaError, require_columns
from marketgauge.sources.geojson import ATTRIBUTES
from marketgauge.sources.sinks import write_table

GEOMETRY_COLUMN = "geometry"


def export_layers(
    layers: DataFrame, folder: Folder, name: str, big_endian: Column | bool = False
) -> DataFrame:
    """Write features with all their attributes, encoding ``geom`` as the WKB column ``geometry``."""
    require_columns(layers, ["geom"], "the layer")
    return write_table(
        layers.withColumn(GEOMETRY_COLUMN, to_wkb(F.col("geom"), big_endian)).drop(
            "geom"
        ),
        folder,
        name,
    )


def decode_features(
    df: DataFrame, layer: str | None = None, geometry_column: str = GEOMETRY_COLUMN
) -> DataFrame:
    """Decode features into the boundary columns, plus the raw ``wkb``, ``geometry_type`` and any error in ``fault``.

    Input with a ``layer`` column is filtered to the given layer, if any; otherwise all rows are assigned to that layer.
    Missing attributes are null, and a missing ``feature_id`` defaults to a hash of the feature's content.
    """
    require_columns(
        df,
        [geometry_column] if layer else [geometry_column, "layer"],
        "the geometry table",
    )
    if (actual_type := df.select(quoted(geometry_column)).dtypes[0][1]) != "binary":
        raise SchemaError(
            f"the column {geometry_column} should be binary, but is {actual_type}"
        )
    input_columns = {name.lower() for name in df.columns}

    def get_column_or_default(
        name: str, data_type: str, default: str | None = None
    ) -> Column:
        return (F.col(name) if name in input_columns else F.lit(default)).cast(
            data_type
        )

    columns = {
        "layer": get_column_or_default("layer", "string", layer),
        **{name: get_column_or_default(name, "string") for name in ATTRIBUTES},
    }
    feature_id = F.coalesce(
        get_column_or_default("feature_id", "long"),
        F.xxhash64(*columns.values(), quoted(geometry_column)),
    )
    features = df.select(
        feature_id.alias("feature_id"),
        *alias_columns(columns),
        F.col(quoted(geometry_column)).alias("wkb"),
    )
    features = features.filter(F.col("layer") == layer) if layer else features
    return with_decoded_wkb(features, "wkb").select(
        *BOUNDARY_COLUMNS, "wkb", "geometry_type", "fault"
    )


def import_layer(
    df: DataFrame, layer: str, folder: Folder, geometry_column: str = GEOMETRY_COLUMN
) -> DataFrame:
    """Import one layer into the folder's ``boundaries`` table and return the table. Other layers are unchanged.

    Features that fail to decode are quarantined in ``boundary_quarantine/<layer>`` with their raw bytes and a
    ``reason``. If no feature can be decoded, the existing layer is preserved.
    """
    with scratch_tables(df.sparkSession) as write_scratch:
        decoded = write_scratch(decode_features(df, layer, geometry_column))
        write_table(
            get_quarantined_features(decoded), folder / "boundary_quarantine", layer
        )
        valid_features = decoded.filter("fault IS NULL").select(*BOUNDARY_COLUMNS)
        return write_table(valid_features, folder, "boundaries", ["layer"], merge=True)


def get_quarantined_features(decoded: DataFrame) -> DataFrame:
    return decoded.filter("fault IS NOT NULL").selectExpr(
        "feature_id", "layer", "fault AS reason", "wkb"
    )
