"""Schema inference for uploaded files, based on column values rather than column names.

Loading a file with the standard questionnaire schema ignores any columns added by a field office. This module
profiles those columns and parses their numeric and boolean values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketgauge.functions.columns import (
    alias_columns,
    quoted,
    with_column_evaluated_once,
)
from marketgauge.functions.inference import (
    infer_common_type,
    is_compatible_type,
    compatible_type_mask,
)
from marketgauge.functions.text import parse_csv_line
from marketgauge.operators.joins import lookup_join
from marketgauge.runtime.workspace import collect_bounded, materialize
from marketgauge.schemas import SchemaError
from marketgauge.sources.csv_files import BYTE_ORDER_MARK
from marketgauge.sources.tables import read_repartitioned

COLUMN_KEYS = ["upload_id", "column_no"]


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return one row per upload and header field, with its ``inferred_type``, ``n_values`` and numeric range.

    Empty columns default to boolean. Uploads without a readable header produce no rows. Every record whose field count
    matches its header is included, even a repeated header. Cells are partially aggregated before the shuffle, which
    keeps large files cheap to process.
    """
    headers = _parse_headers(lines)
    cells = _parse_records(lines, headers).select(
        "upload_id", F.posexplode("fields").alias("column_no", "text")
    )
    cells = cells.filter("text IS NOT NULL").withColumn(
        "types", compatible_type_mask(F.col("text"))
    )
    cells = cells.withColumn(
        "number",
        F.when(
            is_compatible_type(F.col("types"), "double"), F.col("text").cast("double")
        ),
    )
    column_names = headers.select(
        "upload_id", F.posexplode("names").alias("column_no", "column_name")
    )

    inferred_type = infer_common_type(F.col("types"))
    aggregations = {
        "inferred_type": inferred_type,
        "n_values": F.count("types"),
        "min_number": F.when(inferred_type != "string", F.min("number")),
        "max_number": F.when(inferred_type != "string", F.max("number")),
    }
    profiles = column_names.join(
        cells.groupBy(*COLUMN_KEYS).agg(*alias_columns(aggregations)),
        COLUMN_KEYS,
        "left",
    )
    return profiles.fillna({"inferred_type": "boolean", "n_values": 0}).withColumn(
        "column_no", F.col("column_no") + 1
    )


def parse_typed_upload(lines: DataFrame, upload_id: int) -> DataFrame:
    """Return one upload's records with ``line_no`` and each header column cast to its inferred type.

    Empty or duplicate column names are suffixed with the column position, as in ``price_7``.
    """
    lines = lines.filter(F.col("upload_id") == upload_id)
    columns = sorted(collect_bounded(infer_column_types(lines), "the header"))
    if not columns:
        raise SchemaError(f"upload {upload_id} has no readable header")
    names = _deduplicate_column_names(column.column_name for column in columns)
    cast_exprs = [
        f"{c.inferred_type}(fields[{c.column_no - 1}]) AS {quoted(name)}"
        for c, name in zip(columns, names)
    ]
    return _parse_records(lines, _parse_headers(lines)).selectExpr(
        "line_no", *cast_exprs
    )


def survey_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in each uploaded survey file from its values."""
    return infer_column_types(read_repartitioned(spark, data_dir, "survey_csv_lines"))


def _parse_headers(lines: DataFrame) -> DataFrame:
    header = F.replace("raw_line", F.lit(BYTE_ORDER_MARK))
    headers = lines.filter((F.col("line_no") == 0) & (header != ""))
    return materialize(
        headers.select("upload_id", parse_csv_line(header).alias("names"))
    ).filter("names IS NOT NULL")


def _parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    field_counts = headers.select("upload_id", F.size("names").alias("n_fields"))
    records = lookup_join(
        lines.filter("line_no <> 0"), field_counts, ["upload_id"], ["line_no"], "inner"
    )
    return with_column_evaluated_once(
        records, "fields", parse_csv_line("raw_line")
    ).filter("size(fields) = n_fields")


def _deduplicate_column_names(names: Iterable[str | None]) -> Iterator[str]:
    used_names = {"", "line_no"}
    for position, name in enumerate(names, 1):
        name = name or ""
        while name.lower() in used_names:
            name += f"_{position}"
        used_names.add(name.lower())
        yield name
