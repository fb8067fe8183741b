"""Administrative levels for rolling up markets: county, state and country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AREA_KEYS = ("area_level", "state", "county")


def explode_area_levels(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``area_level``, setting area names below that level to null.

    ``area_level`` distinguishes a state total from a county with a null name.
    """
    level = F.col("area_level")
    return df.withColumn(
        "area_level", F.explode(F.lit(["county", "state", "country"]))
    ).withColumns(
        {
            "state": F.when(level != "country", F.col("state")),
            "county": F.when(level == "county", F.col("county")),
        }
    )
