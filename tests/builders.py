"""Test data builders. All names, answers and invalid values are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketgauge.functions.antimeridian import wrap_longitude
from marketgauge.functions.geometry import map_vertices
from marketgauge.method.questionnaire import Questionnaire
from marketgauge.runtime.workspace import create_small_dataframe
from marketgauge.schemas import INTERVIEWS_SCHEMA, MARKET_KEYS

START = datetime(2024, 1, 1, tzinfo=UTC)
GEOMETRY_TYPE = "array<array<array<struct<x: double, y: double>>>>"
BOUNDARIES_SCHEMA = f"""feature_id bigint, layer string, adm0_name string, iso3 string, map_lab string, disp_area string,
    state string, county string, geom {GEOMETRY_TYPE}"""

# Default interview with every question answered and no problems reported.
BASELINE_INTERVIEW = {
    **dict.fromkeys(Questionnaire(INTERVIEWS_SCHEMA).options, 0),
    "revision": 1,
    "survey_round": 1,
    "received_at": START,
    "state": "S",
    "county": "C",
    "location": "M",
    "accessibility_social_access": "no",
    "affordability_price_volatility": "no",
    "infrastructure_storage": "yes_own",
}

# Columns of each non-config table that are excluded from null injection; all others are nullable.
NON_NULL_COLUMNS = {
    "interviews": ("interview_id", "revision", "survey_round", "received_at"),
    "survey_csv_lines": ("upload_id", "line_no"),
    "cleaning_log": ("log_id", "logged_at"),
    "market_locations": (),
    "published_scores": ("survey_round", *MARKET_KEYS),
    "boundaries": ("feature_id", "layer"),
}
TABLES_ALLOWING_DUPLICATES = ("interviews", "market_locations")
CONFIG_TABLES = ("item_catalog", "label_rules", "weight_schemes", "indicator_rules")


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def make_interview(interview_id: int, **overrides: object) -> dict:
    return {**BASELINE_INTERVIEW, "interview_id": interview_id, **overrides}


def make_arrow_table(
    rows: Sequence[dict], schema: StructType = INTERVIEWS_SCHEMA
) -> pa.Table:
    assert all(name in schema.names for row in rows for name in row)
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def survey(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows), INTERVIEWS_SCHEMA)


def write_rows(
    path: Path, rows: Sequence[dict], schema: StructType = INTERVIEWS_SCHEMA
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def ring(*vertices: tuple[float, float]) -> list[dict]:
    return [{"x": x, "y": y} for x, y in (*vertices, vertices[0])]


def rectangle(xmin: float, ymin: float, xmax: float, ymax: float) -> list[dict]:
    return ring((xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax))


def features(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a boundaries DataFrame with sequential feature IDs starting at 0."""
    names = StructType.fromDDL(BOUNDARIES_SCHEMA).names[1:]
    return create_small_dataframe(
        spark,
        [(feature_id, *map(row.get, names)) for feature_id, row in enumerate(rows)],
        BOUNDARIES_SCHEMA,
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Sequence, data_type: str
) -> list:
    """Evaluate the expression for each input value, supplied as column ``v``."""
    df = create_small_dataframe(spark, [(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def write_dirty_copy(source_dir: str, target_dir: Path) -> str:
    rng = np.random.default_rng(7)
    for name in (*NON_NULL_COLUMNS, *CONFIG_TABLES):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name == "interviews":
            table = _with_hot_keys(table)
        if name in NON_NULL_COLUMNS:
            table = _inject_missing_values(table, NON_NULL_COLUMNS[name], rng)
        if name in TABLES_ALLOWING_DUPLICATES:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.1)]
            )
        pq.write_table(
            table.take(rng.permutation(len(table))), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _with_hot_keys(interviews: pa.Table) -> pa.Table:
    hot_key_mask = interviews["interview_id"].to_numpy() % 3 == 0
    skewed_columns = {
        name: pc.if_else(hot_key_mask, interviews[name][0], interviews[name])
        for name in (*MARKET_KEYS, "enumerator_id")
    }
    return pa.table(
        {
            name: skewed_columns.get(name, interviews[name])
            for name in interviews.column_names
        }
    )


def _inject_missing_values(
    table: pa.Table, non_null_columns: Sequence[str], rng: np.random.Generator
) -> pa.Table:
    """Set random cells to null or NaN. Rows of the same interview share a mask, so duplicates stay identical."""
    is_survey = "revision" in table.column_names
    draw_indices = (
        np.unique(table["interview_id"], return_inverse=True)[1]
        if is_survey
        else np.arange(len(table))
    )

    def inject_into_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
        draws = rng.random(len(table))[draw_indices]
        if column.type == pa.float64():
            column = pc.if_else(draws > 0.98, np.nan, column)
        return pc.if_else(draws < (0.001 if is_survey else 0.04), None, column)

    return pa.table(
        {
            name: (
                table[name]
                if name in non_null_columns
                else inject_into_column(table[name])
            )
            for name in table.column_names
        }
    )


def shift_east(boundaries_df: DataFrame, degrees: float) -> DataFrame:
    """Shift features east, wrapping longitudes at +/-180 without splitting rings at the antimeridian."""
    return boundaries_df.withColumn(
        "geom",
        map_vertices(
            "geom",
            lambda vertex: vertex.withField("x", wrap_longitude(vertex.x + degrees)),
        ),
    )
