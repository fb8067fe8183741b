"""Tests for reading user-supplied CSV files. All test files, including malformed ones, are synthetic."""

from __future__ import annotations

import csv
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketgauge.method.questionnaire import ColumnNaming
from marketgauge.plans.intake.column_types import parse_typed_upload
from marketgauge.runtime.workspace import create_small_dataframe
from marketgauge.schemas import UPLOAD_LINES_SCHEMA, SchemaError
from marketgauge.sources.csv_files import read_survey_csv
from tests.comparing import assert_same_rows
from tests.conftest import session_settings
from tests.event_log import recorded

# Each case is (raw CSV record, expected parsed fields).
STRAY_QUOTE_CASES = [
    ('A,sells 5" nails,1', ("A", 'sells 5" nails', 1.0)),
    *[("plain,,2", ("plain", None, 2.0))] * 20,
    ('B,sells 3" pipe,3', ("B", 'sells 3" pipe', 3.0)),
    ("", None),
    ("E,after an empty line", ("E", "after an empty line", None)),
    ('G,"half" quoted,NA,,', ("G", '"half" quoted', None)),
    ("I,no line break,8", ("I", "no line break", 8.0)),
]
LINE_BREAK_CASES = [
    ('C,"two\nlines, ""quoted""",4', ("C", 'two\nlines, "quoted"', 4.0)),
    ('"F\n\n","ends in a comma\n,",6', ("F\n\n", "ends in a comma\n,", 6.0)),
    ('"\n","a lone\rreturn",', ("\n", "a lone\rreturn", None)),
]
UNCLOSED_QUOTE_CASES = [
    ('D,"never closed,5', ("D", "never closed,5", None)),
    ('H,"open too', ("H", "open too", None)),
]


def scan_csv_text(
    spark,
    tmp_path,
    text: str,
    header: str = "location,remarks,rice_price_unit_ssp\n",
    **options,
):
    (tmp_path / "survey.csv").write_text(header + text, newline="")
    return read_survey_csv(
        spark,
        str(tmp_path / "survey.csv"),
        ColumnNaming(multiple_choice=("q",)),
        **options,
    )


@pytest.mark.parametrize("n_pieces", [1, 19])
@pytest.mark.parametrize(
    "multi_line, more", [(True, LINE_BREAK_CASES), (False, UNCLOSED_QUOTE_CASES)]
)
def test_preserves_rows_with_stray_quotes_and_splits_file_only_in_single_line_mode(
    spark, tmp_path, multi_line, more, n_pieces
):
    raw_records, expected = zip(*STRAY_QUOTE_CASES[:9], *more, *STRAY_QUOTE_CASES[9:])
    with session_settings(
        spark,
        {
            "spark.sql.files.minPartitionNum": n_pieces,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        df = scan_csv_text(
            spark, tmp_path, "\n".join(raw_records), multi_line=multi_line
        )
        assert_same_rows(df, filter(None, expected))
        assert df.count() == len(expected) - 1
        n_partitions = df.select(F.spark_partition_id()).distinct().count()
    assert n_partitions == 1 if multi_line else n_partitions > n_pieces / 2


@pytest.mark.parametrize("multi_line", [True, False])
def test_reads_spreadsheet_export(spark, tmp_path, multi_line):
    header = '\N{ZERO WIDTH NO-BREAK SPACE}"","location",remarks\r\n'
    df = scan_csv_text(
        spark, tmp_path, '"1",A,x\r\n"2",B,"y"\r\n', header, multi_line=multi_line
    )
    assert df.columns == ["_c0", "location", "remarks"]
    assert_same_rows(df, [(1, "A", "x"), (2, "B", "y")])
    assert_same_rows(
        scan_csv_text(spark, tmp_path, "A,,\n", "location,,\n", multi_line=multi_line),
        [("A", None, None)],
    )


def test_infers_types_from_column_names_and_preserves_na_in_string_columns(
    spark, tmp_path
):
    header = "Town,q.a,q/b,rice_price_unit_ssp,oil_stock_current,note\n"
    df = scan_csv_text(
        spark, tmp_path, 'NA,TRUE,0.0,NaN,,"a,\n""b"""\n x ,,NA,7,,""\n', header
    )
    assert df.columns[:3] == ["town", "q__a", "q__b"]
    assert [dtype for _, dtype in df.dtypes] == [
        "string",
        "int",
        "int",
        "double",
        "double",
        "string",
    ]
    assert_same_rows(
        df, [("NA", 1, 0, None, None, 'a,\n"b"'), (" x ", None, None, 7.0, None, None)]
    )


def test_infers_id_coordinate_and_unknown_column_types_but_keeps_keys_as_strings(
    spark, tmp_path
):
    header = (
        "interview_id,survey_round,gps_x,Zone,stalls,owner's share,open,mixed,blank\n"
    )
    text = "7,25,31,007,3,1,T,1,\n8,,31.5,010,NA,2.5e-1,false,T,\n"
    df = scan_csv_text(spark, tmp_path, text, header, keys=("Region", "Zone", "Bazaar"))
    assert (
        " ".join(dict(df.dtypes).values())
        == "bigint int double string bigint double boolean string string"
    )
    expected = [
        (7, 25, 31.0, "007", 3, 1.0, True, "1", None),
        (8, None, 31.5, "010", None, 0.25, False, "T", None),
    ]
    assert_same_rows(df, expected)


def test_large_multiline_file_is_scanned_once_without_copying(spark, tmp_path):
    rng = random.Random(8)
    rows = [
        (str(i), "x" * 1000 + "".join(rng.choices('a,"\n', k=8))) for i in range(9000)
    ]
    with (tmp_path / "survey.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows(
            [("location", "remarks"), *rows]
        )
    with recorded(spark, tmp_path / "log") as run:
        assert_same_rows(read_survey_csv(spark, str(tmp_path / "survey.csv")), rows)
    assert run.rows_read < len(rows) + 10 and "WriteFiles" not in "".join(run.plans)


@pytest.mark.parametrize(
    "text, message",
    [
        (
            "A,,1\nB,,cheap\n",
            "survey.csv: rice_price_unit_ssp should be a number, but is cheap",
        ),
        (
            'A,"two\nlines, ""quoted""","1,5"\n',
            "survey.csv: rice_price_unit_ssp should be a number, but is 1,5",
        ),
        (
            "A,,#N/A,,\n",
            "survey.csv: rice_price_unit_ssp should be a number, but is #N/A",
        ),
        ("A,nails, pipe,1\n", "survey.csv: the record A,nails, pipe,1 has more fields"),
        (
            'A,"never closed,1\nB,,2\n',
            '(?s)survey.csv: the record A,"never closed.* seems to leave a quote open',
        ),
    ],
)
def test_malformed_record_error_reports_file_and_cause(spark, tmp_path, text, message):
    with pytest.raises(PySparkException, match=message):
        scan_csv_text(spark, tmp_path, text).collect()


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize(
    "record, column", [("NA,lots,1,B", "o'il_stock_current"), ('"",2,often,B', "q__a")]
)
def test_invalid_value_error_reports_file_and_column(
    spark, tmp_path, multi_line, record, column
):
    header = "rice_price_unit_ssp,o'il_stock_current,q.a,location\n"
    (tmp_path / "good.csv").write_text(header + "1,NA,0,A\n2\n")
    (tmp_path / "bad.csv").write_text(header + "1,2,0,A\n" * 5_000 + record)
    survey = read_survey_csv(
        spark,
        str(tmp_path),
        ColumnNaming(multiple_choice=("q",)),
        multi_line=multi_line,
    )
    assert (
        survey.count()
        == survey.join(survey.select("location").distinct(), "location", "left").count()
        == 5_003
    )
    with pytest.raises(PySparkException, match=f"bad.csv: {column} should be a number"):
        survey.collect()


def test_scan_is_planned_with_one_task_and_has_single_projection(
    spark, tmp_path, capsys
):
    with recorded(spark, tmp_path / "log") as planning_run:
        df = scan_csv_text(
            spark, tmp_path, "A,1,2\n", "Location,q.a,rice_price_unit_ssp\n"
        )
    df.explain()
    assert (
        len(planning_run.tasks) == 1 and capsys.readouterr().out.count("Project [") == 1
    )


@pytest.mark.parametrize("multi_line", [True, False])
def test_supports_arbitrary_column_names(spark, tmp_path, multi_line):
    header = 'problem,Text,a`b,"it\'s, (x)",adm4,fields\n'
    df = scan_csv_text(
        spark, tmp_path, "a,b,c,d,e,f\nshort\n", header, multi_line=multi_line
    )
    assert (
        df.columns == ["problem", "text", "a`b", "it's, (x)", "adm4", "fields"]
        and df.count() == 2
    )
    assert_same_rows(df, [tuple("abcdef"), ("short", *[None] * 5)])


def test_rejects_duplicate_columns_and_missing_or_mismatched_headers(spark, tmp_path):
    with pytest.raises(SchemaError, match="repeats the columns: q__a"):
        scan_csv_text(spark, tmp_path, "", "q.a,Q/A\n")
    with pytest.raises(SchemaError, match="no header"):
        scan_csv_text(spark, tmp_path, "", "")
    scan_csv_text(spark, tmp_path, "A,x\n", "location,remarks\n")
    (tmp_path / "other.csv").write_text("remarks,location\nx,A\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_survey_csv(spark, str(tmp_path)).collect()


def test_parses_upload_with_inferred_schema(spark):
    raw_lines = [
        "Town,stalls,a.b,STALLS,,line_no",
        "NA,+3,1e3,T,,x",
        "cut,short",
        '"B, C",-4,.5,False,,',
    ]
    lines_df = create_small_dataframe(
        spark,
        [*((1, *line) for line in enumerate(raw_lines)), (2, 1, "no,header")],
        UPLOAD_LINES_SCHEMA,
    )
    parsed_df = parse_typed_upload(lines_df, 1)
    assert parsed_df.columns == [
        "line_no",
        "Town",
        "stalls",
        "a.b",
        "STALLS_4",
        "_5",
        "line_no_6",
    ]
    assert (
        " ".join(dict(parsed_df.dtypes).values())
        == "int string bigint double boolean boolean string"
    )
    assert_same_rows(
        parsed_df,
        [
            (1, "NA", 3, 1000.0, True, None, "x"),
            (3, "B, C", -4, 0.5, False, None, None),
        ],
    )
    with pytest.raises(SchemaError, match="upload 2 has no readable header"):
        parse_typed_upload(lines_df, 2)
