"""Tests for uploads, the cleaning log and rule checks, using synthetic valid and malformed inputs."""

from __future__ import annotations

import math

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from marketgauge.plans.intake.cleaning import (
    QUARANTINED_OUTCOMES,
    apply_log_entries,
    cleaning_log_merge,
    classify_log_entries,
)
from marketgauge.plans.intake.sql import CLEANED_INTERVIEWS
from marketgauge.plans.intake.uploads import load_uploads, score_uploads
from marketgauge.runtime.workspace import create_small_dataframe
from marketgauge.schemas import (
    CLEANING_LOG_SCHEMA,
    INTERVIEWS_SCHEMA,
    UPLOAD_LINES_SCHEMA,
)
from marketgauge.sources.csv_files import BYTE_ORDER_MARK
from marketgauge.sources.uploads import UploadStore, read_upload_files
from tests.builders import at, make_interview, survey
from tests.comparing import assert_matches_sql, assert_same_rows

HEADER = "state,county,location,rice_price_unit_ssp,rice_stock_current,modalities_which.barter"
# Maps each upload ID to its header and (record, expected status) pairs.
FILES = {
    1: (
        HEADER,
        [
            ('S,NA,"M, ""old""",10.5,"",TRUE', "ok"),
            (",,,,,", "ok"),
            ("S,C,M,1,1", "bad_shape"),
            ("S,C,M,1,1,1,1", "bad_shape"),
            ('S,C,"M,1,1,1', "bad_shape"),
            (None, "bad_shape"),
            ("", "bad_shape"),
            ("S,C,M,NA,1,1", "bad_value"),
            ("S,C,M,1, 1,1", "bad_value"),
            ("S,C,M,1,1,true", "bad_value"),
            (HEADER, "bad_value"),
        ],
    ),
    2: (
        BYTE_ORDER_MARK
        + '"OIL_Price_Unit_SSP",oil_stock_current,oil_available,tea_available,Market,adm2,Province',
        [("-3,1,available,available, M,C,S", "ok")] * 2,
    ),
    3: (
        "state,location,rice_price_unit_ssp,rice_stock_current",
        [("S,M,1,1", "bad_file")],
    ),
    4: (
        "state,county,location,rice_wholesale_price_unit_ssp,rice_stock_current",
        [("S,C,M,1,1", "bad_file")],
    ),
    5: (None, [("S,C,M,1,1,1", "bad_file")]),
    6: (HEADER, []),
}


@pytest.fixture
def lines(spark):
    rows = [
        (upload_id, 0, header) for upload_id, (header, _) in FILES.items() if header
    ]
    rows += [
        (upload_id, line_no, line)
        for upload_id, (_, records) in FILES.items()
        for line_no, (line, _) in enumerate(records, 1)
    ]
    return create_small_dataframe(spark, rows, UPLOAD_LINES_SCHEMA)


def test_load_uploads_uses_per_file_headers_and_is_idempotent(lines, folder):
    store = UploadStore(folder)
    load_uploads(lines.filter("upload_id IN (1, 3)"), store)
    load_results = load_uploads(lines, store)

    records = [
        (upload_id, line_no, *record)
        for upload_id, (_, rows) in FILES.items()
        for line_no, record in enumerate(rows, 1)
    ]
    assert_same_rows(
        load_results.select("upload_id", "line_no", "status"),
        [(upload_id, line_no, status) for upload_id, line_no, _, status in records],
    )
    assert_same_rows(
        store.read("quarantine").drop("reason"),
        [record for record in records if record[3] != "ok"],
    )

    stored = store.read("survey").drop("upload_id", "line_no")
    assert stored.schema == INTERVIEWS_SCHEMA
    price_columns = ["rice_price_unit_ssp", "oil_price_unit_ssp"]
    answers = stored.select(
        "county", "location", *price_columns, "modalities_which__barter"
    )
    assert_same_rows(
        answers,
        [
            ("NA", 'M, "old"', 10.5, None, 1),
            (None,) * 5,
            *[("C", " M", None, -3.0, None)] * 2,
        ],
    )
    assert_same_rows(
        store.read("tally").filter("upload_id IN (1, 6)"),
        [(1, 2, 0, 5, 4, 2), (6, 0, 0, 0, 0, 0)],
    )


def test_lines_are_numbered_per_file_across_input_splits(spark, tmp_path):
    line_counts = {"small.csv": 3, "large.csv": 12_000}
    for name, n_lines in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"{line_no},{'x' * 1000}\r\n" for line_no in range(n_lines))
        )
    match_count = F.count_if(
        F.substring_index("raw_line", ",", 1).cast("int") == F.col("line_no")
    )
    file_stats = (
        read_upload_files(spark, str(tmp_path))
        .groupBy("upload_id")
        .agg(match_count, F.count("raw_line"))
    )
    assert_same_rows(
        file_stats.drop("upload_id"),
        [(n_lines, n_lines) for n_lines in line_counts.values()],
    )


def read_score_index(spark, folder) -> dict[int, str]:
    return dict(spark.read.parquet(str(folder / "upload_score_index")).collect())


def test_each_upload_is_scored_with_its_own_items(spark, lines, folder):
    scores = score_uploads(lines, folder)
    assert_same_rows(
        scores.filter("upload_id = 2").select("n_rows", "availability"), [(2, 60.0)]
    )
    assert read_score_index(spark, folder).keys() == {1, 2}
    assert (
        spark.read.csv(str(folder / read_score_index(spark, folder)[2]), header=True)
        .first()
        .availability
        == "60.0"
    )
    reasons = [
        (3, "the header lacks a key column"),
        (4, "the header has no retail price column"),
        (5, "no header"),
    ]
    assert_same_rows(spark.read.parquet(str(folder / "rejected_files")), reasons)


def test_rerun_removes_only_uploads_without_valid_records_from_score_index(
    spark, lines, folder
):
    score_uploads(lines, folder)
    initial_index = read_score_index(spark, folder)
    initial_files = set(Path(str(folder)).rglob("*.csv"))
    malformed_lines = create_small_dataframe(
        spark, [(2, 0, HEADER), (2, 1, "cut off")], UPLOAD_LINES_SCHEMA
    )
    assert score_uploads(malformed_lines, folder).isEmpty()
    assert (
        read_score_index(spark, folder) == {1: initial_index[1]}
        and set(Path(str(folder)).rglob("*.csv")) == initial_files
    )
    score_uploads(lines, folder)
    assert (
        not (folder / initial_index[1]).exists()
        and len((folder / "upload_scores").names()) == 1
    )


def test_non_standard_items_are_cast_counted_and_stored(spark, folder):
    raw_lines = [
        f"{HEADER},fuel_price_unit_ssp,tea_stock_current",
        "S,C,M,1,1,1,2.5,4",
        "S,C,M,1,1,1,dear,",
    ]
    store = UploadStore(folder)
    load_results = load_uploads(
        create_small_dataframe(
            spark, [(1, *line) for line in enumerate(raw_lines)], UPLOAD_LINES_SCHEMA
        ),
        store,
    )
    assert_same_rows(
        load_results.select("status", "price_sum"), [("ok", 3.5), ("bad_value", None)]
    )
    other_goods = store.read("other_goods").select("item", "price", "stock")
    assert_same_rows(other_goods, [("fuel", 2.5, None), ("tea", None, 4.0)])


def test_log_entries_get_first_matching_outcome(spark, either_limits):
    price_col = "rice_price_unit_ssp"
    option_col = "modalities_which__barter"
    entries = [
        (None, 0, "remove", None, None, "no_interview"),
        (9, 0, None, price_col, "1", "no_interview"),
        (2, 0, "keep", price_col, None, "ignored"),
        (1, 9, "Change", price_col, "1", "ignored"),
        (2, 0, "remove", None, None, "removed"),
        (2, 0, "change", "nonsense", "1", "removed"),
        (1, 0, "blank", "state", None, "bad_question"),
        (1, 0, "blank", None, None, "bad_question"),
        (1, 9, "change", price_col, "1e3", "bad_value"),
        (1, 0, "change", option_col, "2", "bad_value"),
        (1, 0, "change", "rice_available", None, "bad_value"),
        (1, 5, "change", price_col, "2", "superseded"),
        (1, 5, "change", price_col, "-3.5", "applied"),
        (1, 4, "blank", price_col, None, "superseded"),
        (1, 0, "blank", option_col, "anything", "applied"),
    ]
    rows = [
        (log_id, interview_id, at(minute), *edit, None)
        for log_id, (interview_id, minute, *edit, _) in enumerate(entries)
    ]
    interviews = survey(
        spark,
        [
            make_interview(interview_id, rice_price_unit_ssp=7.0)
            for interview_id in (1, 2, 3)
        ],
    )
    classified = classify_log_entries(
        create_small_dataframe(spark, rows, CLEANING_LOG_SCHEMA), interviews
    )
    assert_same_rows(
        classified.select("log_id", "outcome"),
        [(log_id, entry[-1]) for log_id, entry in enumerate(entries)],
    )
    cleaned = apply_log_entries(interviews, classified)
    assert_same_rows(
        cleaned.select("interview_id", price_col, option_col),
        [(1, -3.5, None), (3, 7.0, 0)],
    )


def test_cleaning_log_merge_is_idempotent(spark, rough_dir, folder):
    for _ in range(2):
        outcomes = cleaning_log_merge(spark, rough_dir, str(folder))
    assert_matches_sql(
        spark.read.parquet(str(folder / "cleaned_interviews")),
        CLEANED_INTERVIEWS,
        rough_dir,
    )
    quarantined = spark.read.parquet(str(folder / "quarantined_entries"))
    assert_same_rows(
        quarantined.select("log_id"),
        outcomes.filter(F.col("outcome").isin(*QUARANTINED_OUTCOMES)).select("log_id"),
    )
