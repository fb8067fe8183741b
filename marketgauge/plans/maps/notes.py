"""Balanced line wrapping of area names and field remarks for map labels and notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.columns import expand_struct
from marketgauge.functions.labels import fill_missing_label
from marketgauge.functions.wrapping import balanced_wrap
from marketgauge.operators.revisions import latest_revisions
from marketgauge.plans.maps.style import DEFAULT_STYLE, MapStyle
from marketgauge.sources.tables import read_interviews, read_table, select_layers


def wrap_map_texts(
    boundaries: DataFrame, interviews: DataFrame, style: MapStyle = DEFAULT_STYLE
) -> DataFrame:
    """Wrap every base-layer area name and the non-null remarks from each interview's latest revision."""
    name = fill_missing_label("map_lab", style.unnamed_area)
    areas = select_layers(boundaries, "base").select(F.lit("area"), "feature_id", name)
    latest = latest_revisions(interviews.select("interview_id", "revision", "remarks"))
    remarks = latest.filter("remarks IS NOT NULL").select(
        F.lit("remark"), "interview_id", "remarks"
    )
    texts = areas.union(remarks).toDF("text_kind", "text_id", "text")
    return texts.select(
        "text_kind", "text_id", expand_struct(balanced_wrap("text", style.label_width))
    )


def balanced_text_wrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap area names and field remarks into lines of similar length, for use as map labels and notes."""
    return wrap_map_texts(
        read_table(spark, data_dir, "boundaries"), read_interviews(spark, data_dir)
    )
