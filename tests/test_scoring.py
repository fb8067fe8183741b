"""Test the scoring rules against a seven-vendor example with hand-calculated results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketgauge.method.overrides import method_with
from marketgauge.method.questionnaire import Questionnaire
from marketgauge.method.standard import (
    ACCESS_ROADS,
    AFFORD_PRICE,
    ANSWERED_ONLY,
    DOCUMENTED,
    STANDARD,
)
from marketgauge.operators.joins import full_join_all
from marketgauge.plans.scoring.configured import validate_rules, score_by_rules
from marketgauge.plans.scoring.markets import score_survey
from marketgauge.plans.scoring.scorecard import (
    indicator_scores,
    score_indicator,
    score_markets,
)
from marketgauge.runtime.workspace import materialize, create_small_dataframe
from marketgauge.schemas import MARKET_KEYS, SchemaError, as_schema
from marketgauge.sources.csv_files import (
    rename_admin_keys,
    score_csv_scan,
    read_survey_csv,
)
from tests.builders import make_interview, survey
from tests.comparing import assert_same_rows

LOCAL_KEYS = ("Region", "Zone", "Bazaar")
# Transposed survey data: one line per column and one field per vendor. A dash marks an empty field.
VENDOR_ANSWERS = """
Region S1 S1 S1 S1 S1 S1 S2
Zone C1 C1 C1 C1 C1 C1 -
Bazaar A A A A B B C
accessibility_physical.no_issues 0 0 1 1 0 1 1
accessibility_physical.curfew 1 0 0 0 0 0 0
accessibility_physical.hazardous_roads 0 1 0 0 0 0 0
accessibility_physical.hazardous_buildings 0 0 0 0 1 0 0
accessibility_social_access no no no no no no -
accessibility_safety/dont_know TRUE FALSE FALSE FALSE FALSE FALSE FALSE
accessibility_safety/theft FALSE FALSE FALSE FALSE FALSE FALSE TRUE
maize_available limited available limited available available available -
soap_available unavailable limited - - unavailable unavailable -
usd_available available available available available available available available
maize_price_unit_ssp 90 100 120 80 140 160 -
soap_price_unit_ssp 40 40 40 - 20 NA -
maize_wholesale_price_unit_ssp 1 1 1 1 999 999 5
affordability_financial.no_issues 0 1 1 1 1 1 1
affordability_financial.cannot_pay 1 0 0 0 0 0 0
affordability_price_volatility yes yes no no no no no
maize_stock_current 10 5 5 2 30 30 -
maize_restock_duration 2 2 5 5 5 5 -
soap_available_stock_current - - - - 20 20 -
soap_restock_duration - - - - 3 - -
food_supplier_local_single yes no no no no no -
food_supplier_imported_single yes yes no - no no -
nfi_supplier_single - - - - no no -
resilience_supply_chain.no_difficulties 0 0 1 1 1 1 1
resilience_supply_chain.roads 1 1 0 0 0 0 0
infrastructure_storage yes_own no_store_at_home yes_own yes_own yes_own yes_own yes_own
modalities_which.cash_local 1 1 - 1 1 1 -
modalities_which.mobile_money 1 1 - 0 1 1 -
"""
A = ("S1", "C1", "A")
B = ("S1", "C1", "B")
C = ("S2", None, "C")
EXPECTED_POINTS = [
    (*A, 2, 1, 2, 3, 5, 7.5, 3, 0, 1.5, 4, 0, 4, 1, 1),
    (*B, 8, 4, 2, 3, 3, 6.75, 9, 6, 6.0, 9, 12, 0, 3, 3),
    (*C, 8, 4, None, 0, 0, 6.0, 9, 6, 0.0, 0, 12, 4, 3, 0),
]
EXPECTED_SCORES = [
    (*A, 11.764706, 25.0, 5.833333, 18.333333, 6.0, 66.931373),
    (*B, 25.0, 15.0, 12.083333, 90.0, 6.0, 148.083333),
    (*C, None, 0.0, 11.666667, 40.0, 7.0, None),
]


@pytest.fixture(scope="module")
def vendor_file(tmp_path_factory) -> str:
    columns = [
        ["" if field == "-" else field for field in line.split()]
        for line in VENDOR_ANSWERS.strip().splitlines()
    ]
    path = tmp_path_factory.mktemp("example") / "vendors.csv"
    path.write_text(
        "\n".join(",".join(row) for row in zip(*columns)), encoding="utf-8-sig"
    )
    return str(path)


@pytest.fixture(scope="module")
def vendors(spark, vendor_file):
    return materialize(
        rename_admin_keys(read_survey_csv(spark, vendor_file), LOCAL_KEYS)
    )


def test_indicator_points(vendors):
    assert_same_rows(indicator_scores(vendors).drop("n_rows"), EXPECTED_POINTS)


def test_joining_individually_scored_indicators_gives_same_points(vendors):
    dfs = [
        score_indicator(vendors, indicator).select(*MARKET_KEYS, indicator.score_column)
        for indicator in STANDARD.indicators
    ]
    assert_same_rows(full_join_all(dfs, MARKET_KEYS), EXPECTED_POINTS)


def test_score_survey_reads_csv_and_writes_scores(spark, vendor_file, folder):
    assert_same_rows(
        score_survey(spark, vendor_file, str(folder), LOCAL_KEYS),
        EXPECTED_SCORES,
        tolerance=1e-6,
    )
    assert_same_rows(
        score_csv_scan(spark, str(folder / "market_scores")),
        EXPECTED_SCORES,
        tolerance=1e-6,
    )


def test_scores_are_unchanged_by_replicated_rows_and_irrelevant_columns(
    vendors, tight_limits
):
    extra_columns = {
        "food_summary_available": F.lit("available"),
        "soap_wholesale_available": F.lit("available"),
        "maize_wholesale_stock_current": F.lit(99.0),
        "usd_price_ind": F.lit(5.0),
    }
    replicated = (
        vendors.withColumn("copy", F.explode(F.lit([1, 2, 3, 4])))
        .repartition(3)
        .withColumns(extra_columns)
    )
    assert_same_rows(
        score_markets(replicated).drop("n_rows"), EXPECTED_SCORES, tolerance=1e-6
    )


def test_percentage_is_rounded_before_banding(spark):
    rows = [
        make_interview(i, accessibility_physical__hazardous_roads=int(i < 5))
        for i in range(101)
    ]
    assert_same_rows(
        score_indicator(survey(spark, rows), ACCESS_ROADS), [("S", "C", "M", 5.0, 3)]
    )


def test_zero_national_median_is_valid_benchmark(spark):
    rows = [
        ("S", "C", "free", 0.0),
        ("S", "C", "free", 0.0),
        ("S", "C", "dear", 1.0),
        ("S", "C", "nan", float("nan")),
    ]
    prices = create_small_dataframe(
        spark,
        rows,
        "state string, county string, location string, rice_price_unit_ssp double",
    )
    scores = score_indicator(prices, AFFORD_PRICE).select(
        "location", "afford_price_score"
    )
    assert_same_rows(scores, [("free", 12.0), ("dear", 0.0), ("nan", 6.0)])


def test_scoring_method_variants(spark, vendors):
    median_gap_scores = score_indicator(
        vendors, DOCUMENTED.indicator("resilience_restock")
    )
    assert_same_rows(median_gap_scores, [(*A, 2.0), (*B, 6.0), (*C, 0.0)])
    survey_with_null = survey(
        spark, [make_interview(1), make_interview(2, accessibility_social_access=None)]
    )
    assert (
        score_indicator(survey_with_null, STANDARD.indicator("access_social")).first()[
            -1
        ]
        is None
    )
    assert (
        score_indicator(
            survey_with_null, ANSWERED_ONLY.indicator("access_social")
        ).first()[-1]
        == 2
    )


def test_overrides_apply_to_names_bands_and_weights(vendors):
    method = method_with(
        {
            "naming": {"price": "_cost"},
            "pillars": {"infrastructure": {"weight": 20}},
            "indicators": {
                "infra_facilities": {"bands": {"cuts": [60], "points": [4, 0]}},
                "access_social": {"null_policy": "as_no"},
            },
        }
    )
    renamed = vendors.toDF(
        *[name.replace("_price_unit_ssp", "_cost") for name in vendors.columns]
    )
    scores = score_markets(renamed, method).select(
        "location", "accessibility", "affordability", "infrastructure"
    )
    expected = [
        ("A", 11.764706, 5.833333, 12.0),
        ("B", 25.0, 12.083333, 20.0),
        ("C", 20.588235, 11.666667, 14.0),
    ]
    assert_same_rows(scores, expected, tolerance=1e-6)


@pytest.mark.parametrize(
    "overrides",
    [
        {"weights": {}},
        {"pillars": {"charm": {"weight": 1}}},
        {"indicators": {"access_roads": {"cuts": [1]}}},
        {"indicators": {"access_roads": {"bands": {"cuts": [1]}}}},
        {"indicators": {"access_roads": {"null_policy": "guess"}}},
    ],
)
def test_invalid_overrides_raise_value_error(overrides):
    with pytest.raises(ValueError):
        method_with(overrides)


@pytest.mark.parametrize(
    ("dropped", "complaint"),
    [
        ("county", "county"),
        ("accessibility_safety", "accessibility_safety"),
        ("hazardous_roads", "hazardous_roads"),
        ("nfi_supplier", "nfi_supplier_single"),
        ("_price_unit", "no retail price"),
        ("_stock_current", "no retail stock"),
        ("soap_restock", "exactly one restock column"),
    ],
)
def test_missing_survey_columns_raise_schema_error(vendors, dropped, complaint):
    with pytest.raises(SchemaError, match=complaint):
        score_markets(
            vendors.drop(*[name for name in vendors.columns if dropped in name])
        )


def test_items_are_matched_by_full_name(spark):
    items = ["lamp_oil", "oil_can", "oil"]
    columns = [
        f"{item}_{measure} double"
        for item in items
        for measure in ("stock_current", "restock_duration")
    ]
    questionnaire = Questionnaire(as_schema(", ".join(columns)))
    assert questionnaire.restocks == {
        item: f"{item}_restock_duration" for item in items
    }
    with pytest.raises(SchemaError, match="exactly one restock column"):
        Questionnaire(
            as_schema(", ".join([*columns, "oil_delivery_duration double"]))
        ).stock_gaps()


def test_invalid_indicator_rules_are_rejected_with_reason(spark, vendors):
    schema = """rule_name string, name_pattern string, excluded array<string>, hit_values array<string>,
        null_policy string, cuts array<double>, points array<double>, right_closed boolean"""
    rules = [
        ("hazards", "__HAZARDOUS", [None], None, "strict", [50, 25], [2, 1, 0], True),
        ("no column", "cooling", None, None, "strict", [1], [1, 0], False),
        ("no text column", "curfew", None, ["yes"], "strict", [1], [1, 0], False),
        ("policy", "curfew", None, None, "Strict", [1], [1, 0], False),
        ("points", "curfew", None, None, "strict", [1], [1], False),
    ]
    valid_rules, rejected = validate_rules(
        create_small_dataframe(spark, rules, schema), Questionnaire(vendors.schema)
    )
    assert [name for name, reason in rejected if reason] == [
        "no column",
        "no text column",
        "policy",
        "points",
    ]
    expected = [
        ("hazards", *A, 25.0, 2.0),
        ("hazards", *B, 50.0, 1.0),
        ("hazards", *C, 0.0, 2.0),
    ]
    assert_same_rows(score_by_rules(vendors, valid_rules), expected)
