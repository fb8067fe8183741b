"""Export the boundary layers as WKB for GIS tools, with a round-trip verification report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.plans.geography.areas import measure_areas
from marketgauge.runtime.files import Folder
from marketgauge.runtime.workspace import save_step
from marketgauge.sources.sinks import write_table
from marketgauge.sources.wkb_tables import (
    decode_features,
    export_layers,
    get_quarantined_features,
)


def export_and_verify_boundaries(
    boundaries: DataFrame, folder: Folder, big_endian: Column | bool = False
) -> DataFrame:
    """Write ``boundaries_wkb``, then decode the stored bytes and return a verification report for every feature.

    The report has each WKB value's geometry type, size and SHA-256, plus its polygon counts and planar measurements.
    Features that fail to decode, e.g. because of an unclosed ring, are also written to ``boundaries_wkb_quarantine``.
    """
    decoded = save_step(
        decode_features(export_layers(boundaries, folder, "boundaries_wkb", big_endian))
    )
    write_table(get_quarantined_features(decoded), folder, "boundaries_wkb_quarantine")
    metrics = {
        "n_bytes": F.length("wkb").cast("long"),
        "wkb_sha256": F.sha2("wkb", 256),
        "n_vertices": F.zeroifnull(F.array_size(F.flatten(F.flatten("geom")))).cast(
            "long"
        ),
    }
    report = measure_areas(
        decoded.withColumns(metrics), keep=["geometry_type", *metrics]
    )
    return report.drop("xmin", "ymin", "xmax", "ymax")
