"""Parse and validate uploaded survey files, given as a table of text lines in which each file has its own header.

Each distinct header is parsed into a small *layout* row that lists its items and column positions. Joining the
layouts to the lines lets a single query plan read any number of files with different layouts, and split a large
file across many tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from marketgauge.functions.columns import (
    any_of,
    bind,
    first_match,
    alias_columns,
    quoted,
    record,
    string_array,
    with_column_evaluated_once,
)
from marketgauge.functions.labels import recode_values
from marketgauge.functions.text import parse_csv_line, is_plain_number
from marketgauge.method.indicators import N_PRICED, N_STOCKED
from marketgauge.method.questionnaire import (
    STANDARD_NAMING,
    ColumnNaming,
    Questionnaire,
)
from marketgauge.operators.joins import lookup_join
from marketgauge.runtime.files import Folder
from marketgauge.runtime.workspace import materialize
from marketgauge.schemas import (
    INTERVIEWS_SCHEMA,
    KEY_ALIASES,
    MARKET_KEYS,
    UPLOAD_LINES_SCHEMA,
    subschema,
)
from marketgauge.sources.csv_files import BYTE_ORDER_MARK, OPTION_SEPARATORS
from marketgauge.sources.ledger import Ledger
from marketgauge.sources.lines import read_numbered_lines

FORM = Questionnaire(INTERVIEWS_SCHEMA)
# Columns an uploaded file can contain; IDs, timestamps and coordinates are set by the collection server.
FILE_COLUMNS = [*MARKET_KEYS, *FORM.answers, "remarks"]
LINE_KEYS = ("upload_id", "line_no")
REJECTION_STATUSES = ("bad_file", "bad_shape", "bad_value")
VALID_FLAG_VALUES = ("0", "1", "TRUE", "FALSE")
STATUS_COUNTS = {f"n_{status}": status for status in ("ok", *REJECTION_STATUSES)}
MEASURE_TYPES = {
    "availability": StringType(),
    "price": DoubleType(),
    "stock": DoubleType(),
    "restock": DoubleType(),
}
ITEM_MEASURES_SCHEMA = StructType(
    [
        *subschema(UPLOAD_LINES_SCHEMA, LINE_KEYS),
        *(
            StructField(*field)
            for field in {"item": StringType(), **MEASURE_TYPES}.items()
        ),
    ]
)

TABLE_SCHEMAS = {
    "survey": StructType(
        [*subschema(UPLOAD_LINES_SCHEMA, LINE_KEYS), *INTERVIEWS_SCHEMA]
    ),
    "other_goods": ITEM_MEASURES_SCHEMA,
    "quarantine": StructType(
        [
            *UPLOAD_LINES_SCHEMA,
            StructField("status", StringType()),
            StructField("reason", StringType()),
        ]
    ),
    "tally": StructType(
        [
            StructField(name, LongType())
            for name in ("upload_id", *STATUS_COUNTS, "n_markets")
        ]
    ),
}


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under a path as upload lines, with the ``file`` name and its hash as ``upload_id``."""
    lines = read_numbered_lines(spark, path)
    return lines.selectExpr(
        "xxhash64(file) AS upload_id", "int(line_no) AS line_no", "raw_line", "file"
    )


def classify_lines(
    lines: DataFrame,
    keys: Sequence[str] = MARKET_KEYS,
    naming: ColumnNaming = STANDARD_NAMING,
) -> DataFrame:
    """Assign each line a ``status``: header, ok, or the first match in ``REJECTION_STATUSES``, with a ``reason``.

    Accepted lines get ``cells`` in ``FILE_COLUMNS`` order, a ``filled_fields`` count, the file's price and stock
    column counts, and ``goods``, which holds each item's measures (see ``MEASURE_TYPES``). ``other_goods`` holds the
    items with a column outside the standard form, and ``prices`` holds the prices of all items. Valid headers get
    their items in ``asked``, with null for each missing measure. Headers and rejected lines keep their ``raw_line``.
    ``keys`` are additional aliases for the state, county and location columns.
    """
    is_header = F.col("line_no") == 0
    headers = lines.filter(is_header).withColumn(
        "header", F.unhex(F.sha2(F.coalesce("raw_line", F.lit("")), 256))
    )
    layouts = materialize(
        _parse_header_layouts(
            headers.select("header", "raw_line").dropDuplicates(["header"]),
            keys,
            naming,
        )
    )
    records = lookup_join(
        lines,
        materialize(headers.select("upload_id", "header")),
        ["upload_id"],
        spread_by=LINE_KEYS,
    )
    records = lookup_join(records, layouts, ["header"], spread_by=LINE_KEYS).withColumn(
        "fields", parse_csv_line("raw_line")
    )
    records = with_column_evaluated_once(
        records, "fault", _first_validation_error(is_header)
    )

    is_valid = F.isnull("fault")
    output_columns = {
        "status": F.when(is_header, "header")
        .when(is_valid, "ok")
        .otherwise(F.col("fault.status")),
        "reason": F.col("fault.reason"),
        "raw_line": F.when(~is_valid, F.col("raw_line")),
        "cells": F.when(is_valid, _fields_at("positions")),
        "filled_fields": F.when(is_valid, F.size(F.array_compact("fields"))),
        "goods": F.when(is_valid, F.transform("asked", _parse_item_measures)),
        "other_goods": F.when(
            is_valid,
            F.transform(
                F.filter("asked", lambda item: ~item["on_form"]), _parse_item_measures
            ),
        ),
        "prices": F.when(
            is_valid, F.array_compact(_fields_at("asked.price")).cast("array<double>")
        ),
        "asked": F.when(is_header & F.isnull("header_problem"), F.col("asked")),
    }
    return records.select(
        *LINE_KEYS, *alias_columns(output_columns), N_PRICED, N_STOCKED
    )


def typed_cell(name: str) -> Column:
    """Extract a survey column from a classified line's ``cells`` and cast it; null if the file lacks the column."""
    cell_expr = f"cells[{FILE_COLUMNS.index(name)}]" if name in FILE_COLUMNS else "NULL"
    if name in FORM.flags:
        cell_expr = f"boolean({cell_expr})"
    return F.expr(
        f"CAST({cell_expr} AS {INTERVIEWS_SCHEMA[name].dataType.simpleString()}) AS {quoted(name)}"
    )


def parse_accepted_records(classified: DataFrame) -> DataFrame:
    """Parse accepted lines into typed rows with the standard interview schema."""
    return classified.filter("status = 'ok'").select(
        *LINE_KEYS, *map(typed_cell, INTERVIEWS_SCHEMA.names)
    )


def extract_item_measures(
    classified: DataFrame, items_column: str = "goods"
) -> DataFrame:
    """Explode accepted lines to long format, with one row per line and item that has a non-null measure."""
    return classified.select(*LINE_KEYS, F.inline(items_column)).dropna(
        how="all", subset=list(MEASURE_TYPES)
    )


def with_numbered_items(
    classified: DataFrame, naming: ColumnNaming = STANDARD_NAMING
) -> DataFrame:
    """Combine accepted lines into one survey, naming each file's items by position: ``good0``, ``good1`` and so on.

    Files are scored independently, so the same index may refer to different items in different files.
    """
    records = classified.filter("status = 'ok'")
    n_items, n_stocked = (
        count or 1
        for count in records.agg(F.max(F.size("goods")), F.max(N_STOCKED)).first()
    )
    item_columns = [
        F.expr(f"get(goods, {index}).{role}").alias(f"good{index}{suffixes[0]}")
        for role, suffixes in naming.endings.items()
        for index in range(n_items if role in ("availability", "price") else n_stocked)
    ]
    questions = [
        name
        for name in FILE_COLUMNS
        if STANDARD_NAMING.role(name) in ("option", "choice")
    ]
    return records.select(
        "upload_id", N_PRICED, N_STOCKED, *map(typed_cell, questions), *item_columns
    )


def rejected_records(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("status").isin(*REJECTION_STATUSES)).select(
        *TABLE_SCHEMAS["quarantine"].names
    )


def rejected_files(classified: DataFrame) -> DataFrame:
    """Return the uploads with a missing or invalid header, along with the rejection reason."""
    return (
        classified.filter("status IN ('header', 'bad_file')")
        .select("upload_id", "reason")
        .dropna()
        .distinct()
    )


def summarize_uploads(classified: DataFrame) -> DataFrame:
    """Count each upload's records by status, and the distinct markets among its accepted records."""
    counts = {
        name: F.count_if(F.col("status") == status)
        for name, status in STATUS_COUNTS.items()
    }
    per_market = classified.groupBy("upload_id", *map(typed_cell, MARKET_KEYS)).agg(
        *alias_columns(counts)
    )
    totals = {
        **{name: F.sum(name) for name in counts},
        "n_markets": F.count_if(per_market["n_ok"] > 0),
    }
    return per_market.groupBy("upload_id").agg(*alias_columns(totals))


class UploadStore:
    """Stores the typed ``survey``, ``other_goods``, ``quarantine`` and ``tally`` tables, committing them atomically."""

    def __init__(self, folder: Folder) -> None:
        self.ledger = Ledger(folder)

    def add(self, classified: DataFrame) -> None:
        """Append uploads that are not yet stored. Materialize ``classified`` first, as it is read several times."""
        state = self.ledger.state()
        if state:
            existing_uploads = self.read("tally").select(
                "upload_id", F.lit(True).alias("stored")
            )
            classified = lookup_join(
                classified, existing_uploads, ["upload_id"], spread_by=["line_no"]
            ).filter("stored IS NULL")
        tables = {
            "survey": parse_accepted_records(classified),
            "other_goods": extract_item_measures(classified, "other_goods"),
            "quarantine": rejected_records(classified),
            "tally": summarize_uploads(classified),
        }
        for name, df in tables.items():
            existing_parts = self.ledger.compacted(
                state.get(name, []), TABLE_SCHEMAS[name], "upload_id"
            )
            state[name] = [*existing_parts, self.ledger.write(df, name)]
        self.ledger.record(state)

    def read(self, table: str) -> DataFrame:
        return self.ledger.read(
            self.ledger.state().get(table, []), TABLE_SCHEMAS[table]
        )


def _fields_at(positions: str) -> Column:
    return F.transform(positions, lambda position: F.get("fields", position))


def _parse_item_measures(asked: Column) -> Column:
    measures = {
        role: F.get("fields", asked[role]).cast(data_type)
        for role, data_type in MEASURE_TYPES.items()
    }
    return record(item=asked["item"], **measures)


def _first_validation_error(is_header: Column) -> Column:
    has_invalid_flag = F.exists(
        _fields_at("flags"), lambda text: ~text.isin(*VALID_FLAG_VALUES)
    )
    has_invalid_number = F.exists(
        _fields_at("numbers"), lambda text: ~is_plain_number(text)
    )
    checks = [
        (F.isnull("header"), "bad_file", "no header"),
        (F.isnotnull("header_problem"), "bad_file", F.col("header_problem")),
        (is_header, "header", None),
        (F.isnull("raw_line"), "bad_shape", "the line is missing"),
        (F.isnull("fields"), "bad_shape", "a quote is not closed"),
        (
            F.size("fields") != F.col("n_fields"),
            "bad_shape",
            "more or fewer fields than the header",
        ),
        (has_invalid_flag, "bad_value", "an option is not 0, 1, TRUE or FALSE"),
        (has_invalid_number, "bad_value", "a number is unreadable"),
    ]
    return first_match(
        (condition, record(status=F.lit(status), reason=F.lit(reason)))
        for condition, status, reason in checks
    )


def _find_header_items(naming: ColumnNaming) -> Column:
    """Return the retail items in ``names`` with each measure's column index. Items with a stock column sort first."""
    suffix_pattern = "|".join(
        re.escape(suffix) for suffixes in naming.endings.values() for suffix in suffixes
    )
    retail_item_pattern = rf"(?s)\A(?!.*(?:{re.escape(naming.wholesale)}|{re.escape(naming.summary)}))(.+?)(?:{suffix_pattern})\z"
    items = F.transform(
        "names", lambda name: F.regexp_extract(name, retail_item_pattern, 1)
    )

    def build_item_layout(item: Column) -> Column:
        columns = {
            role: [F.concat(item, F.lit(suffix)) for suffix in suffixes]
            for role, suffixes in naming.endings.items()
        }
        indices = {
            role: F.greatest(*map(_column_index, names), F.lit(None))
            for role, names in columns.items()
        }
        has_nonstandard_column = any_of(
            F.array_contains("off_form", name)
            for names in columns.values()
            for name in names
        )
        return record(
            unstocked=indices["stock"].isNull(),
            item=item,
            on_form=~has_nonstandard_column,
            **indices,
        )

    return F.sort_array(
        F.transform(
            F.array_except(items, string_array(["", *naming.currencies])),
            build_item_layout,
        )
    )


def _column_index(name: Column) -> Column:
    return bind(
        F.array_position("names", name).cast("int"),
        lambda position: F.when(position > 0, position - 1),
    )


def _parse_header_layouts(
    headers: DataFrame, keys: Sequence[str], naming: ColumnNaming
) -> DataFrame:
    aliases = KEY_ALIASES | {
        key.lower(): canonical_key
        for key, canonical_key in zip(keys, MARKET_KEYS, strict=True)
    }
    normalized_line = F.lower(
        F.regexp_replace(
            F.replace("raw_line", F.lit(BYTE_ORDER_MARK)), OPTION_SEPARATORS, "__"
        )
    )
    headers = with_column_evaluated_once(
        headers,
        "names",
        F.transform(
            parse_csv_line(normalized_line), lambda n: recode_values(n, aliases)
        ),
    )
    headers = with_column_evaluated_once(
        headers, "off_form", F.array_except("names", string_array(FILE_COLUMNS))
    )
    headers = with_column_evaluated_once(headers, "asked", _find_header_items(naming))
    names = F.col("names")

    def find_positions(columns: Iterable[str], suffixes: Sequence[str] = ()) -> Column:
        target_names = string_array(columns)

        def get_index_if_matched(name: Column, index: Column) -> Column:
            return F.when(
                F.array_contains(target_names, name)
                | any_of(map(name.endswith, suffixes)),
                index,
            )

        return F.array_compact(F.transform(names, get_index_if_matched))

    n_priced, n_stocked = (
        F.size(F.array_compact(f"asked.{role}")) for role in ("price", "stock")
    )
    header_checks = [
        (names.isNull(), "the header is unreadable"),
        (
            F.size(F.array_intersect(string_array(MARKET_KEYS), names))
            < len(MARKET_KEYS),
            "the header lacks a key column",
        ),
        (n_priced == 0, "the header has no retail price column"),
        (n_stocked == 0, "the header has no retail stock column"),
    ]
    numeric_suffixes = [
        naming.endings[role][0] for role in ("price", "stock", "restock")
    ]
    layout = {
        "header_problem": first_match(header_checks),
        "n_fields": F.size(names),
        "positions": F.transform(string_array(FILE_COLUMNS), _column_index),
        "flags": find_positions(FORM.flags),
        "numbers": find_positions(
            (name for name in FORM.numbers if name not in FORM.flags), numeric_suffixes
        ),
        N_PRICED: n_priced,
        N_STOCKED: n_stocked,
    }
    return headers.select("header", "asked", *alias_columns(layout))
