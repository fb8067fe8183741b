"""Example inputs and expected outputs for the item, pillar and score queries."""

from __future__ import annotations

from math import nan

from tests.builders import START
from tests.examples import (
    BASELINE_TOTAL_SCORE,
    PRICE_SCORE_PER_POINT,
    Example,
    interviews,
    make_market_location,
    rice,
    score,
)

HAZARDOUS_ROADS_COLUMN = "accessibility_physical__hazardous_roads"
# Contribution of one accessibility point to the total score.
ACCESS_SCORE_PER_POINT = 25 / 17


def oil(stock_days: float | None, restock_days: float | None) -> dict:
    return {"oil_stock_current": stock_days, "oil_restock_duration": restock_days}


def entry(
    log_id: int,
    interview_id: int,
    edit_kind: str,
    question: str | None = None,
    new_value: str | None = None,
) -> dict:
    edit = {"edit_kind": edit_kind, "question": question, "new_value": new_value}
    return {"log_id": log_id, "interview_id": interview_id, "logged_at": START, **edit}


EXAMPLES = {
    "item_observations": Example(
        interviews(
            {
                **oil(5, 2),
                "lamp_oil_restock_duration": 9,
                "tea_price_unit_ssp": nan,
                "usd_available": "available",
            },
            {
                "soap_available": "NA",
                "soap_available_stock_current": -1,
                "soap_restock_duration": 0,
            },
            {"rice_wholesale_price_unit_ssp": 7},
        ),
        "interview_id item availability price stock_days restock_days gap_score",
        [
            (0, "oil", None, None, 5.0, 2.0, 2),
            (0, "lamp_oil", None, None, None, 9.0, None),
            (1, "soap", "NA", None, -1.0, 0.0, 0),
        ],
    ),
    "vendor_stock_scores": Example(
        interviews(
            oil(7.5, 4), oil(7, 4), oil(4, 4), oil(3.5, 4), oil(nan, 4), oil(4, None)
        ),
        "interview_id oil_gap_score lamp_oil_gap_score",
        [
            (0, 3, None),
            (1, 2, None),
            (2, 1, None),
            (3, 0, None),
            (4, None, None),
            (5, None, None),
        ],
    ),
    "market_item_availability": Example(
        interviews(
            {
                "rice_available": "unavailable",
                "tea_available": "Available",
                "salt_available": "unavailable",
            },
            {"rice_available": "limited", "tea_available": "available"},
        ),
        "item n_answers top_answer top_count points",
        [
            ("rice", 2, "limited", 1, 2),
            ("tea", 2, "Available", 1, None),
            ("salt", 1, "unavailable", 1, 0),
            ("oil", 0, None, 0, None),
        ],
        "item IN ('rice', 'tea', 'salt', 'oil')",
    ),
    "national_median_prices": Example(
        interviews(
            rice(-99),
            rice(0),
            rice(10),
            rice(30, None),
            rice(50, "M", 2),
            rice(nan, "M", 3),
        ),
        "survey_round n_prices median_price",
        [(1, 4, 5.0), (2, 1, 50.0), (3, 0, None), (None, 5, 10.0)],
        "item = 'rice'",
    ),
    "market_item_prices": Example(
        interviews(
            rice(50, "A"),
            rice(75, "B"),
            rice(100, "C"),
            rice(150, None),
            rice(151, "E"),
            rice(None, "F"),
        ),
        "location n_prices market_median national_median points",
        [
            ("A", 1, 50.0, 100.0, 2.0),
            ("B", 1, 75.0, 100.0, 1.5),
            ("C", 1, 100.0, 100.0, 0.0),
            (None, 1, 150.0, 100.0, -1.5),
            ("E", 1, 151.0, 100.0, -2.0),
            ("F", 0, None, 100.0, None),
        ],
        "item = 'rice'",
    ),
    "market_item_stock": Example(
        interviews(oil(30, 1), oil(-1, 0), oil(nan, 1)),
        "item n_gaps n_short median_gap median_score",
        [("oil", 2, 1, 14.0, 1.5), ("lamp_oil", 0, 0, None, None)],
        "item LIKE '%oil'",
    ),
    "answer_option_shares": Example(
        interviews(
            {HAZARDOUS_ROADS_COLUMN: 1},
            *[{}] * 15,
            {HAZARDOUS_ROADS_COLUMN: 1, "location": None},
            {HAZARDOUS_ROADS_COLUMN: None, "location": None},
        ),
        "location n_rows n_answered n_selected pct_all pct_answered pct_strict",
        [("M", 16, 16, 1, 6.2, 6.2, 6.2), (None, 2, 1, 1, 50.0, 100.0, None)],
        "option_name = 'hazardous_roads'",
    ),
    "pillar_accessibility": Example(
        # 25% is exactly on a threshold: 2 points for barriers, 1 for roads, and 0 for exclusion or safety.
        interviews(
            {"accessibility_physical__prefer_not_answer": 1},
            {HAZARDOUS_ROADS_COLUMN: 1},
            {"accessibility_social_access": "yes"},
            {"accessibility_safety__theft": 1},
            {
                "location": "B",
                "accessibility_physical__dont_know": None,
                "accessibility_social_access": "Yes",
            },
            {"location": None, HAZARDOUS_ROADS_COLUMN: None},
        ),
        "location accessibility",
        [("M", 3 * ACCESS_SCORE_PER_POINT), ("B", 25.0), (None, None)],
    ),
    "pillar_availability": Example(
        interviews(
            {
                "rice_available": "available",
                "tea_available": "limited",
                "usd_available": "available",
            }
        ),
        "availability_score availability",
        [(5, 5 / 102 * 30)],
    ),
    "pillar_affordability": Example(
        interviews(
            rice(100, affordability_financial__cannot_pay=1), rice(100), rice(10, "B")
        ),
        "location afford_price_sum affordability",
        [("M", 0.0, 12 / 27 * 15), ("B", 2.0, 35 / 3 + 2 * PRICE_SCORE_PER_POINT)],
    ),
    "pillar_resilience": Example(
        # 50% of non-null answers report a single supplier, and that band's upper bound is inclusive.
        interviews(
            {**oil(9, 1), "nfi_supplier_single": "yes"},
            {**oil(2, 1), "nfi_supplier_single": "no"},
            {},
        ),
        "resil_restock_score resil_supply_diverse_score resil_supply_score resilience",
        [(2.5, 2, 12, 11.0)],
    ),
    "pillar_infrastructure": Example(
        interviews(
            {"modalities_which__barter": 1, "infrastructure_storage": "dont_know"},
            {
                "modalities_which__barter": 1,
                "modalities_which__credit": None,
                "infrastructure_storage": "other",
            },
        ),
        "infra_storage infra_payment infrastructure",
        [(50.0, 50.0, 5.0)],
    ),
    "answered_only_market_score": Example(
        interviews(
            {HAZARDOUS_ROADS_COLUMN: 1},
            {HAZARDOUS_ROADS_COLUMN: None},
            {"location": "B"},
            {"location": None, HAZARDOUS_ROADS_COLUMN: None},
        ),
        "location total_score rescued",
        [
            ("M", BASELINE_TOTAL_SCORE - 4 * ACCESS_SCORE_PER_POINT, True),
            ("B", BASELINE_TOTAL_SCORE, False),
            (None, None, False),
        ],
    ),
    "documented_method_score": Example(
        # The median gap of 14 days scores 3, whereas the median of the individual scores (3 and 0) is 1.5.
        interviews(
            {
                **oil(30, 1),
                "accessibility_safety__prefer_not_answer": 1,
                "infrastructure_storage": "dont_know",
            },
            oil(0, 1),
        ),
        "accessibility resilience infrastructure standard_total",
        [
            (
                25.0,
                15 / 51 * 20,
                4.0,
                BASELINE_TOTAL_SCORE - 3 * ACCESS_SCORE_PER_POINT + 1,
            )
        ],
    ),
    "pooled_area_scores": Example(
        # The state-level answer is the mode across vendors, not across counties.
        interviews(
            *[{"rice_available": "limited"}] * 3,
            {"rice_available": "available", "county": None, HAZARDOUS_ROADS_COLUMN: 1},
            {
                "rice_available": "available",
                "county": "D",
                HAZARDOUS_ROADS_COLUMN: None,
            },
        ),
        "area_level state county n_rows accessibility availability",
        [
            ("county", "S", "C", 3, 25.0, 60 / 102),
            ("county", "S", None, 1, 13 * ACCESS_SCORE_PER_POINT, 90 / 102),
            ("county", "S", "D", 1, None, 90 / 102),
            ("state", "S", None, 5, 14 * ACCESS_SCORE_PER_POINT, 60 / 102),
            ("country", None, None, 5, 14 * ACCESS_SCORE_PER_POINT, 60 / 102),
        ],
    ),
    "rolling_quarter_scores": Example(
        interviews(
            {HAZARDOUS_ROADS_COLUMN: None}, *[rice(100, "M", 2)] * 13, rice(10, "B", 4)
        ),
        "end_round location n_interviews n_rounds total_score",
        [
            (1, "M", 1, 1, None),
            (2, "M", 14, 2, None),
            (4, "M", 13, 1, BASELINE_TOTAL_SCORE),
            (4, "B", 1, 1, BASELINE_TOTAL_SCORE + 2 * PRICE_SCORE_PER_POINT),
        ],
    ),
    "cleaned_market_score": Example(
        interviews(
            {HAZARDOUS_ROADS_COLUMN: None}, {"location": "B"}, {"location": "Gone"}
        )
        | {
            "cleaning_log": [
                entry(1, 0, "change", HAZARDOUS_ROADS_COLUMN, "0"),
                entry(2, 1, "blank", HAZARDOUS_ROADS_COLUMN),
                entry(3, 2, "remove"),
            ]
        },
        "location n_interviews total_score raw_total",
        [("M", 1, BASELINE_TOTAL_SCORE, None), ("B", 1, None, BASELINE_TOTAL_SCORE)],
    ),
    "publish_score_history": Example(
        interviews(
            *(rice(None, name, 2) for name in ("Harbour", "harbor", "Elsewhere")),
            rice(None, "Harbour", 3),
        )
        | {
            "cleaning_log": [entry(1, 3, "remove")],
            "market_locations": [make_market_location("Harbour")] * 2,
            "published_scores": [
                score("Old", nan, 1),
                score("Replaced", 40, 2),
                score("Harbour", 60, 3),
            ],
        },
        "survey_round location origin n_interviews n_moved total_score",
        [
            (1, "Old", "kept", None, None, None),
            (2, "Harbour", "scored", 2, 1, BASELINE_TOTAL_SCORE),
            (2, "Elsewhere", "scored", 1, 0, BASELINE_TOTAL_SCORE),
            (3, "Harbour", "kept", None, None, 60.0),
        ],
    ),
    "score_change_drivers": Example(
        # M skips a round, and its rice price is unchanged while the national median doubles. Tea has no previous price.
        interviews(
            rice(100),
            rice(100, "M", 3, tea_price_unit_ssp=16, accessibility_social_access=None)
            | {HAZARDOUS_ROADS_COLUMN: 1},
            *[rice(200, "B", 3, tea_price_unit_ssp=10)] * 2,
        ),
        "location indicator previous_round points_before points_after contribution benchmark_part",
        [
            ("M", "access_roads", 1, 4.0, 0.0, -4 * ACCESS_SCORE_PER_POINT, None),
            ("M", "access_social", 1, 2.0, None, None, None),
            ("M", "afford_price", 1, 6.0, 6.0, 0.0, 2 * PRICE_SCORE_PER_POINT),
        ],
        "NOT contribution <=> 0 OR benchmark_part IS NOT NULL",
    ),
    "interview_influence": Example(
        interviews(
            {"location": None},
            *(
                {"location": "Blank", HAZARDOUS_ROADS_COLUMN: answer}
                for answer in (None, 0)
            ),
            *(
                {"location": "Weak", HAZARDOUS_ROADS_COLUMN: answer}
                for answer in (1, 0)
            ),
            *(rice(price) for price in (10, 100, 100)),
        ),
        "interview_id total_without effect",
        [
            (0, None, "only"),
            (1, BASELINE_TOTAL_SCORE, "blocks"),
            (2, None, "unscored"),
            (3, BASELINE_TOTAL_SCORE, "tips"),
            (4, BASELINE_TOTAL_SCORE - 4 * ACCESS_SCORE_PER_POINT, "none"),
            (5, BASELINE_TOTAL_SCORE, "none"),
            (6, BASELINE_TOTAL_SCORE + 1.5 * PRICE_SCORE_PER_POINT, "moves"),
            (7, BASELINE_TOTAL_SCORE + 1.5 * PRICE_SCORE_PER_POINT, "moves"),
        ],
    ),
}
