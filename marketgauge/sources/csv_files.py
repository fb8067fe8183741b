"""Read the surveys, market lists and scores that teams exchange as CSV files or Parquet tables.

CSV is parsed by Spark's reader. Quotes inside quoted fields are escaped by doubling; a quote in the middle of a field
is literal text. With ``multi_line``, quoted fields may contain line breaks and each file is read by a single task, so
deliver large tables as many files. Without it, every line is a record and files are splittable. The mode is never
chosen based on file size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from marketgauge.functions.columns import quoted
from marketgauge.functions.inference import infer_common_type, compatible_type_mask
from marketgauge.method.questionnaire import STANDARD_NAMING, ColumnNaming
from marketgauge.runtime.files import Folder
from marketgauge.schemas import (
    INTERVIEWS_SCHEMA,
    KEY_ALIASES,
    MARKET_KEYS,
    MARKET_LOCATIONS_SCHEMA,
    PILLARS,
    ROUND_COLUMN,
    ROUND_SCORES_SCHEMA,
    TOTAL_COLUMN,
    SchemaError,
    require_columns,
)
from marketgauge.sources.tables import replace_nan_scores

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
OPTION_SEPARATORS = "[./]"
CSV_EXTENSIONS = (".csv", ".csv.gz", ".csv.bz2")
# Holds the raw text of a record with an unparseable number, or with more or fewer fields than the header.
CORRUPT_RECORD_COLUMN = "_misfit"
# NA is read as NaN rather than null, so that it is preserved in string columns.
FIELD_OPTIONS = {"escape": '"', "nanValue": "NA"}
# Column pruning is disabled because Spark detects a wrong field count only if it parses every field.
READ_OPTIONS = {
    **FIELD_OPTIONS,
    "columnPruning": False,
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
FORM_TYPES = {field.name: field.dataType.simpleString() for field in INTERVIEWS_SCHEMA}


def read_survey_csv(
    spark: SparkSession,
    path: str,
    naming: ColumnNaming = STANDARD_NAMING,
    keys: Sequence[str] = MARKET_KEYS,
    multi_line: bool = True,
) -> DataFrame:
    """Read survey CSV files that share one header.

    Columns that belong to the standard form or match a naming convention are typed by name, even if entirely empty;
    an unparseable value in one fails the job, reporting the file and column. Other types are inferred in an extra
    pass as the first of boolean, bigint and double that fits all values, falling back to string. The market ``keys``
    are always strings. Empty fields are null. ``NA`` is null too, except in string columns.
    """
    get_known_type = partial(_infer_type_from_name, naming, keys)
    records, column_refs = _read_records(
        spark, path, multi_line, lambda name: get_known_type(name) == "double"
    )
    inferred_types = _infer_types_from_values(
        records,
        {name: ref for name, ref in column_refs.items() if not get_known_type(name)},
    )

    def build_column_expr(name: str) -> str:
        data_type = get_known_type(name) or inferred_types[name]
        value_sql = (
            column_refs[name]
            if get_known_type(name) == "double"
            else _cast_cell_sql(name, column_refs[name], data_type)
        )
        return f"{f'nanvl({value_sql}, NULL)' if data_type == 'double' else value_sql} AS {quoted(name)}"

    return records.selectExpr(*map(build_column_expr, column_refs))


def read_locations_csv(
    spark: SparkSession,
    path: str,
    keys: Sequence[str] = MARKET_KEYS,
    multi_line: bool = True,
) -> DataFrame:
    """Read a market list with its coordinates, treating ``NA`` as null."""
    records, column_refs = _read_records(spark, path, multi_line)
    return records.selectExpr(
        _cast_to_schema_exprs(
            _standardize_key_names(column_refs, keys),
            MARKET_LOCATIONS_SCHEMA,
            ["label"],
            "the market list",
        )
    )


def score_csv_scan(
    spark: SparkSession,
    path: str,
    keys: Sequence[str] = MARKET_KEYS,
    multi_line: bool = True,
) -> DataFrame:
    """Read saved scores, treating ``NA`` as null. Columns are resolved by name, in any order."""
    records, column_refs = _read_records(spark, path, multi_line)
    column_refs = _standardize_key_names(
        _rename_cells(column_refs, _get_legacy_score_aliases(column_refs)), keys
    )
    return records.selectExpr(
        _cast_to_schema_exprs(
            column_refs,
            ROUND_SCORES_SCHEMA,
            [ROUND_COLUMN, "n_interviews"],
            "the score file",
        )
    )


def load_survey(
    spark: SparkSession,
    path: str,
    naming: ColumnNaming = STANDARD_NAMING,
    keys: Sequence[str] = MARKET_KEYS,
    multi_line: bool = True,
) -> DataFrame:
    """Load a survey from CSV or Parquet, normalizing column names to use ``__`` between question and option."""
    if _is_csv_path(spark, path):
        return read_survey_csv(spark, path, naming, keys, multi_line)
    return _normalize_column_names(spark.read.parquet(path))


def load_locations(
    spark: SparkSession, path: str, keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Load a market list from CSV or Parquet. Its key columns may use the standard names or those in ``keys``."""
    return (
        read_locations_csv(spark, path, keys)
        if _is_csv_path(spark, path)
        else _read_with_standard_keys(spark, path, keys)
    )


def load_scores(
    spark: SparkSession, path: str, keys: Sequence[str] = MARKET_KEYS
) -> DataFrame:
    """Load saved scores from CSV or Parquet, replacing NaN with null. For ``keys``, see ``load_locations``."""
    read = score_csv_scan if _is_csv_path(spark, path) else _read_with_standard_keys
    return replace_nan_scores(read(spark, path, keys))


def rename_admin_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rename a country's three administrative level columns, given highest level first, to ``MARKET_KEYS``."""
    if len(keys) != len(MARKET_KEYS):
        raise SchemaError(
            f"a market is named by {len(MARKET_KEYS)} columns, not by {list(keys)}"
        )
    require_columns(df, keys, "the table")
    renames = {key.lower(): level for key, level in zip(keys, MARKET_KEYS)}
    names = [renames.get(name.lower(), name) for name in df.columns]
    conflicts = [level for level in MARKET_KEYS if names.count(level) > 1]
    if conflicts:
        raise SchemaError(f"the table has other columns named {', '.join(conflicts)}")
    return df if names == df.columns else df.toDF(*names)


def _is_csv_path(spark: SparkSession, path: str) -> bool:
    """Detect CSV from the extension of a data file under the path or, for a glob pattern, of the path itself."""
    return (
        (Folder(spark, path).first_data_file() or path).lower().endswith(CSV_EXTENSIONS)
    )


def _read_with_standard_keys(
    spark: SparkSession, path: str, keys: Sequence[str]
) -> DataFrame:
    df = spark.read.parquet(path)
    return df if set(MARKET_KEYS) <= set(df.columns) else rename_admin_keys(df, keys)


def _read_records(
    spark: SparkSession,
    path: str,
    multi_line: bool,
    is_double: Callable[[str], bool] = lambda _: False,
) -> tuple[DataFrame, dict[str, str]]:
    """Return the CSV records and a mapping from normalized column names to quoted column references.

    Columns are read as strings unless ``is_double`` matches their name. Missing fields are null. The job fails on
    values beyond the last header column, and on a multi-line record with the wrong field count, which is what an
    unclosed quote produces.
    """
    reader = spark.read.options(
        **READ_OPTIONS, multiLine=multi_line, recursiveFileLookup=True
    )
    header = _read_header(reader, path)
    names = [_normalize_column_name(name or f"_c{i}") for i, name in enumerate(header)]
    if not names:
        raise SchemaError(f"the files below {path} have no header")
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise SchemaError(
            f"the header of {path} repeats the columns: {', '.join(duplicates)}"
        )

    # Spark validates each file's header against the schema, but a schema cannot have two unnamed columns.
    validate_header = header.count("") < 2
    double_columns = {i: name for i, name in enumerate(names) if is_double(name)}
    columns = header if validate_header else names
    types = [
        DoubleType() if i in double_columns else StringType()
        for i in range(len(names) + 1)
    ]
    schema = StructType([*map(StructField, [*columns, CORRUPT_RECORD_COLUMN], types)])
    records = reader.csv(path, schema, header=True, enforceSchema=not validate_header)
    # Spark cannot reorder operators across a filter that uses input_file_name(), so renaming first would copy every row again.
    column_refs = list(map(quoted, columns))
    return records.filter(
        f"IF({CORRUPT_RECORD_COLUMN} IS NULL, true, {_corrupt_record_check_sql(column_refs, double_columns)})"
    ), dict(zip(names, column_refs))


def _read_header(reader: DataFrameReader, path: str) -> list[str]:
    """Return the raw header names.

    Spark appends the column index to blank and duplicate names, so the header is re-read only if a name has that suffix.
    """
    names = reader.csv(path, header=True).columns
    if any(name.endswith(str(i)) for i, name in enumerate(names)):
        return [name or "" for name in reader.csv(path, header=False).first()]
    return names


def _corrupt_record_check_sql(
    column_refs: Sequence[str], double_columns: Mapping[int, str]
) -> str:
    """Build a SQL predicate that accepts corrupt records with only missing or extra empty fields, and raises on others."""
    extra_fields_pattern = (
        rf"""\\A(?:(?:"(?:[^"]++|"")*+")?+[^,]*+,){{{len(column_refs)}}}[,"]*+\\S"""
    )
    record_preview = f"'the record ' || left({CORRUPT_RECORD_COLUMN}, 80)"
    errors = rf"""transform(array({_invalid_number_message_sql(len(column_refs), double_columns)}), bad_number -> CASE
        WHEN bad_number IS NULL AND {CORRUPT_RECORD_COLUMN} RLIKE '\\S\\s*\\n\\s*\\S' THEN {record_preview} || ' seems to leave a quote open'
        WHEN {CORRUPT_RECORD_COLUMN} RLIKE '{extra_fields_pattern}' THEN {record_preview} || ' has more fields than the header names'
        ELSE bad_number END)"""
    # Spark rejects queries that read only the corrupt record column, as a count would, so reference a data column too.
    return f"forall(array_compact({errors}), _problem -> isnull(coalesce({_raise_error_sql('_problem')}, {column_refs[0]})))"


def _invalid_number_message_sql(
    n_columns: int, double_columns: Mapping[int, str]
) -> str:
    """Build SQL for the error message about a corrupt record's first unparseable number.

    The field is identified by parsing the record's numeric columns both as strings and as doubles.
    """

    def build_parse_sql(data_type: str) -> str:
        schema = ", ".join(
            f"c{i} {data_type if i in double_columns else 'string'}"
            for i in range(n_columns)
        )
        options = ", ".join(
            _sql_string_literal(text)
            for option in FIELD_OPTIONS.items()
            for text in option
        )
        fields = ", ".join(f"fields.c{i}" for i in double_columns)
        return f"transform(array(from_csv({CORRUPT_RECORD_COLUMN}, '{schema}', map({options}))), fields -> array({fields}))[0]"

    invalid_values = f"zip_with({build_parse_sql('string')}, {build_parse_sql('double')}, (text, n) -> IF(n IS NULL AND text <> '', text, NULL))"
    prefixes = ", ".join(
        _invalid_value_message_sql(name, "a number") for name in double_columns.values()
    )
    messages = (
        f"zip_with(array({prefixes}), {invalid_values}, (start, text) -> start || text)"
    )
    return f"get(array_compact({messages}), 0)" if double_columns else "string(NULL)"


def _normalize_column_name(name: str) -> str:
    return re.sub(OPTION_SEPARATORS, "__", name.replace(BYTE_ORDER_MARK, "")).lower()


def _normalize_column_names(df: DataFrame) -> DataFrame:
    names = list(map(_normalize_column_name, df.columns))
    return df if names == df.columns else df.toDF(*names)


def _rename_cells(
    column_refs: Mapping[str, str], renames: Mapping[str, str]
) -> dict[str, str]:
    return {renames.get(name, name): ref for name, ref in column_refs.items()}


def _standardize_key_names(
    column_refs: Mapping[str, str], keys: Sequence[str]
) -> dict[str, str]:
    custom_aliases = {key.lower(): level for key, level in zip(keys, MARKET_KEYS)}
    default_aliases = {
        alias: key for alias, key in KEY_ALIASES.items() if key not in column_refs
    }
    return _rename_cells(
        column_refs,
        (
            custom_aliases
            if custom_aliases.keys() <= column_refs.keys()
            else default_aliases
        ),
    )


def _get_legacy_score_aliases(names: Iterable[str]) -> dict[str, str]:
    """Map the legacy columns ``<prefix>_<pillar>_pillar_score`` and ``<prefix>_score`` to their current names."""
    aliases = {}
    for name in names:
        if match := re.fullmatch(rf"(\w+?)_({'|'.join(PILLARS)})_pillar_score", name):
            aliases |= {name: match[2], f"{match[1]}_score": TOTAL_COLUMN}
    return aliases


def _cast_to_schema_exprs(
    column_refs: Mapping[str, str],
    schema: StructType,
    optional_columns: Sequence[str],
    table_name: str,
) -> list[str]:
    if missing := [
        name
        for name in schema.names
        if name not in column_refs and name not in optional_columns
    ]:
        raise SchemaError(f"{table_name} lacks the columns: {', '.join(missing)}")

    def build_cast_sql(name: str, data_type: str) -> str:
        column_ref = column_refs[name]
        return (
            f"nullif({column_ref}, 'NA')"
            if data_type == "string"
            else _validate_value_sql(
                name, column_ref, f"try_cast({column_ref} AS {data_type})"
            )
        )

    fields = [field for field in schema if field.name in column_refs]
    return [
        f"{build_cast_sql(field.name, field.dataType.simpleString())} AS {field.name}"
        for field in fields
    ]


def _infer_type_from_name(
    naming: ColumnNaming, keys: Sequence[str], name: str
) -> str | None:
    if (
        name in KEY_ALIASES
        or name in map(_normalize_column_name, keys)
        or name.endswith(naming.availability)
    ):
        return "string"
    return (
        "double"
        if naming.is_number(name)
        else "flag" if naming.is_flag(name) else FORM_TYPES.get(name)
    )


def _infer_types_from_values(
    records: DataFrame, column_refs: Mapping[str, str]
) -> dict[str, str]:
    """Infer column types from the data. Empty columns stay strings, which are comparable with any type a method expects."""
    if not column_refs:
        return {}
    values = records.select(F.posexplode(F.array(*column_refs.values()))).filter(
        "col NOT IN ('', 'NA')"
    )
    types = dict(
        values.groupBy("pos")
        .agg(infer_common_type(compatible_type_mask(F.col("col"))))
        .collect()
    )
    return {name: types.get(i, "string") for i, name in enumerate(column_refs)}


def _cast_cell_sql(name: str, column_ref: str, data_type: str) -> str:
    """Build a validated cast as a SQL string, because a survey has hundreds of columns and each JVM call adds overhead."""
    if data_type == "string":
        return column_ref
    if data_type == "flag":
        flag_sql = f"coalesce(int(try_cast({column_ref} AS boolean)), try_cast(try_cast({column_ref} AS double) AS int))"
        return f"CASE {column_ref} WHEN '0' THEN 0 WHEN '1' THEN 1 ELSE {_validate_value_sql(name, column_ref, flag_sql)} END"
    return _validate_value_sql(
        name,
        column_ref,
        f"try_cast({column_ref} AS {data_type})",
        "a time" if data_type == "timestamp" else "a number",
    )


def _validate_value_sql(
    name: str, column_ref: str, value_sql: str, expected: str = "a number"
) -> str:
    """Wrap ``value_sql`` to raise an error on null, unless the raw value is null, empty or ``NA``."""
    return f"coalesce({value_sql}, IF({column_ref} NOT IN ('', 'NA'), {_raise_error_sql(_invalid_value_message_sql(name, expected), column_ref)}, NULL))"


def _invalid_value_message_sql(name: str, expected: str) -> str:
    return _sql_string_literal(f"{name} should be {expected}, but is ")


def _raise_error_sql(*message_parts: str) -> str:
    """Build SQL that raises an error prefixed with the input file name.

    The file name is looked up only on failure; as a column, it would be copied into every row.
    """
    return f"raise_error(concat(input_file_name(), ': ', {', '.join(message_parts)}))"


def _sql_string_literal(text: str) -> str:
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"
