"""Tests for column expressions, covering boundary values and null handling."""

from __future__ import annotations

import csv
import io
import math
import random
import textwrap
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketgauge.functions import aggregates, labels, points
from marketgauge.functions.columns import (
    NamePattern,
    apply_across,
    positive_or_null,
    row_sum,
    select_by_pattern,
)
from marketgauge.functions.sphere import (
    great_circle_km,
    is_gps_fix,
    is_valid_coordinate,
    points_from_xy,
)
from marketgauge.functions.text import parse_csv_line, is_plain_number
from marketgauge.functions.times import utc_date
from marketgauge.method.standard import AFFORD_PRICE, STANDARD
from marketgauge.runtime.workspace import create_small_dataframe
from tests.builders import at, evaluate_expression

# Expected scores just below, at, and just above each threshold.
SCORING_THRESHOLDS = {
    "access_physical": {5: (8, 6, 6), 10: (6, 4, 4), 25: (4, 2, 2), 50: (2, 0, 0)},
    "access_roads": {5: (4, 3, 3), 10: (3, 2, 2), 25: (2, 1, 1), 50: (1, 0, 0)},
    "access_safety": {5: (3, 2, 2), 10: (2, 1, 1), 20: (1, 0, 0)},
    "afford_finance": {10: (9, 6, 6), 25: (6, 3, 3), 50: (3, 0, 0)},
    "afford_price_volatility": {10: (6, 4, 4), 25: (4, 2, 2), 50: (2, 0, 0)},
    "resilience_supplier_diversity": {25: (3, 3, 2), 50: (2, 2, 1), 75: (1, 1, 0)},
    "resilience_supply_chain": {
        5: (12, 9, 9),
        10: (9, 6, 6),
        25: (6, 3, 3),
        50: (3, 0, 0),
    },
    "infra_facilities": {5: (4, 3, 3), 10: (3, 2, 2), 25: (2, 1, 1), 50: (1, 0, 0)},
    "infra_storage": {10: (3, 2, 2), 25: (2, 1, 1), 50: (1, 0, 0)},
    "infra_payment": {25: (0, 0, 1), 50: (1, 1, 2), 75: (2, 2, 3)},
}


@pytest.mark.parametrize("name", SCORING_THRESHOLDS)
def test_band_score_at_each_threshold(spark, name):
    percentages = [
        threshold + offset
        for threshold in SCORING_THRESHOLDS[name]
        for offset in (-0.1, 0.0, 0.1)
    ]
    scores = evaluate_expression(
        spark,
        points.band_score("v", STANDARD.indicator(name).bands),
        [*percentages, None],
        "double",
    )
    assert scores == [
        *(
            score
            for expected in SCORING_THRESHOLDS[name].values()
            for score in expected
        ),
        None,
    ]


def test_relative_price_score_at_each_threshold(spark):
    expected = {
        4.0: 2,
        4.1: 1.5,
        6.0: 1.5,
        6.1: 1,
        7.2: 1,
        7.3: 0,
        8.8: 0,
        8.9: -1,
        10.0: -1,
        10.1: -1.5,
        12.0: -1.5,
    }
    expected |= {12.1: -2, -99.0: 2, None: None}
    score = points.relative_price_score(F.col("v"), F.lit(8.0), AFFORD_PRICE.bands)
    assert evaluate_expression(spark, score, list(expected), "double") == list(
        expected.values()
    )


def test_stock_gap_score(spark):
    assert evaluate_expression(
        spark, points.stock_gap_score("v"), [3.1, 3, 0.1, 0, -0.1, None], "double"
    ) == [3, 2, 2, 1, 0, None]


def test_flags_and_categories_match_exactly_and_preserve_nulls(spark):
    answers = ["yes", "Yes", "yes ", "no", None]
    assert evaluate_expression(spark, points.yes_flag("v"), answers, "string") == [
        1,
        0,
        0,
        0,
        None,
    ]
    assert evaluate_expression(
        spark, points.value_in_set_flag("v", ["Yes", "no"]), answers, "string"
    ) == [0, 1, 0, 1, None]
    assert evaluate_expression(
        spark, points.category_score("v", {"no": 2}), answers, "string"
    ) == [None, None, None, 2, None]


def test_row_wise_functions_propagate_nulls_unless_skipped(spark):
    rows = [[0, 0], [1, 1], [1, None], [None, None]]
    options = [F.col("v")[0], F.col("v")[1]]
    assert evaluate_expression(
        spark, points.multiselect_any_flag(options), rows, "array<int>"
    ) == [0, 1, None, None]
    assert evaluate_expression(spark, row_sum(options), rows, "array<int>") == [
        0,
        2,
        None,
        None,
    ]
    assert evaluate_expression(
        spark, row_sum(options, skip_nulls=True), rows, "array<int>"
    ) == [0, 2, 1, 0]


@pytest.mark.parametrize(
    ("aggregate", "expected"),
    [
        (aggregates.pct_strict, [33.3, None, None]),
        (aggregates.pct_of_answered, [33.3, 50.0, None]),
        (aggregates.pct_null_as_zero, [33.3, 33.3, 0.0]),
        (aggregates.any_strict, [True, None, None]),
        (aggregates.any_of_answered, [True, True, None]),
        (aggregates.any_null_as_zero, [True, True, False]),
        (aggregates.group_median, [0.0, 0.5, None]),
        (aggregates.group_mode, [0, 0, None]),
        (aggregates.group_mode_count, [2, 1, None]),
    ],
)
def test_aggregate_null_handling(spark, aggregate, expected):
    groups = [[1, 0, 0], [1, 0, None], [None, None]]
    assert [
        evaluate_expression(spark, aggregate("v"), flags, "int")[0] for flags in groups
    ] == expected


def test_rounds_half_to_even(spark):
    assert evaluate_expression(
        spark, aggregates.round_half_even("v"), [6.25, 6.35, 0.15, 4.951], "double"
    ) == [6.2, 6.4, 0.2, 5.0]


def test_positive_or_null_keeps_only_finite_positive_values(spark):
    assert evaluate_expression(
        spark, positive_or_null("v"), [0.5, 0, -99, math.nan, math.inf], "double"
    ) == [0.5, *[None] * 4]


def test_column_patterns_are_literal_and_case_insensitive(spark):
    df = create_small_dataframe(
        spark,
        [(1, 2, 3, 4, 5)],
        "id int, `Q.a` int, `q.skip` int, qxa int, other_END int",
    )
    patterns = NamePattern("q.", exclude=("SKIP",)), NamePattern(ends_with="_end")
    assert select_by_pattern(df, *patterns, keep=["id"]).columns == [
        "id",
        "Q.a",
        "other_END",
    ]
    assert df.agg(*apply_across(df, NamePattern("q."), F.sum)).first().asDict() == {
        "Q.a": 2,
        "q.skip": 3,
    }


def test_market_label_rules_apply_in_order_and_replace_first_match(spark):
    rules = [
        (" Town", ""),
        ("_", " "),
        ("Old Fort", "Old-Fort"),
        ("(a.b)", r"$1\n"),
        ("\\E", "é"),
    ]
    names = ["Old_Fort_RC Town Town", "x(a.b)(a.b)", "(axb)", "line\nbreak_\\E", None]
    expected = ["Old-Fort_RC Town", r"x$1\n(a.b)", "(axb)", "line\nbreak é", None]
    assert (
        evaluate_expression(
            spark, labels.clean_market_label("v", rules), names, "string"
        )
        == expected
    )


def test_score_labels(spark):
    scores = [25.0, 6.25, 99.96, -0.04, 12345678.9, None]
    expected = ["A\n25", "A\n6.2", "A\n100", "A\n0", "A\n12345678.9", "A\nNA"]
    assert (
        evaluate_expression(
            spark, labels.score_label(F.lit("A"), "v"), scores, "double"
        )
        == expected
    )
    assert evaluate_expression(
        spark, labels.score_label("v", F.lit(1.5)), [None], "string"
    ) == ["NA\n1.5"]


def test_wrap_label_is_greedy_and_does_not_break_words(spark):
    rng = random.Random(1)
    words = [letter * length for letter in "aé😀" for length in range(1, 25)]
    texts = [" \t".join(rng.choices(words, k=rng.randint(0, 7))) for _ in range(300)]
    expected = [
        textwrap.fill(" ".join(text.split()), 20, break_long_words=False)
        for text in texts
    ]
    assert (
        evaluate_expression(
            spark, labels.wrap_label("v"), [f" {text} " for text in texts], "string"
        )
        == expected
    )


def test_map_symbols(spark):
    scores = [0.0, 15.0, 30.0, 30.1, -0.1, None]
    assert evaluate_expression(
        spark, labels.diverging_scale("v", 30), scores, "double"
    ) == [0, 0.5, 1, None, None, None]
    assert evaluate_expression(
        spark, labels.missing_score_outline("v"), [999.0, None], "double"
    ) == ["#FFFFFF", "#505050"]
    assert evaluate_expression(
        spark, labels.pillar_title("v"), ["resilience"], "string"
    ) == ["Resilience Pillar"]
    short_name = labels.recode_values(
        labels.fill_missing_label("v", "Nameless"), {"Long Land": "LL"}
    )
    assert evaluate_expression(
        spark, short_name, ["Long Land", "Long", None], "string"
    ) == ["LL", "Long", "Nameless"]


def test_parse_csv_line_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    rows = [
        ["".join(rng.choices('ab ,"é', k=rng.randint(0, 5))) for _ in range(4)]
        for _ in range(300)
    ]
    rows.append(['a "long", remark ' * 20_000, ""])
    buffer = io.StringIO()
    for row in rows:
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(row)
    expected = [[field or None for field in row] for row in rows]
    assert (
        evaluate_expression(
            spark, parse_csv_line("v"), buffer.getvalue().splitlines(), "string"
        )
        == expected
    )
    assert evaluate_expression(
        spark, parse_csv_line("v"), ['a,"open', None, ""], "string"
    ) == [None, None, [None]]


def test_is_plain_number(spark):
    valid = ["0", "-99", "12.50"]
    invalid = ["", "1.", ".5", "+1", "1e3", " 1", "1\n", "NaN", "١٢"]
    assert evaluate_expression(
        spark, is_plain_number("v"), valid + invalid, "string"
    ) == [True] * len(valid) + [False] * len(invalid)


def test_coordinate_validation_and_great_circle_distance(spark):
    coordinates = [
        (180.0, -90.0),
        (0.0, 0.0),
        (180.1, 0.0),
        (math.nan, 1.0),
        (None, 1.0),
    ]
    df = points_from_xy(
        create_small_dataframe(spark, coordinates, "x double, y double")
    )
    checks = df.select(
        is_valid_coordinate(), is_gps_fix(), F.isnotnull("point")
    ).collect()
    assert list(zip(*checks)) == [
        (True, True, False, False, False),
        (True, *[False] * 4),
        (*[True] * 4, False),
    ]
    distance_km = df.select(great_circle_km("x", "y", F.lit(10.0), F.lit(0.0))).first()[
        0
    ]
    assert distance_km == pytest.approx(6371.0088 * math.pi / 2)


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [at(-0.001), at(0), at(0).replace(year=1969, hour=12)]
    assert evaluate_expression(spark, utc_date("v"), timestamps, "timestamp") == [
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(1969, 1, 1),
    ]
