"""Examples for the price and shortage jobs."""

from __future__ import annotations

from math import inf, nan

from tests.examples import Example, interviews, rice


def make_price_series(location: str | None, *prices: float | None) -> list[dict]:
    """Build a market's rice price rows for consecutive rounds starting at 1, skipping rounds whose price is None."""
    return [
        rice(price, location, survey_round)
        for survey_round, price in enumerate(prices, 1)
        if price is not None
    ]


def make_availability_series(location: str | None, answer_codes: str) -> list[dict]:
    answers_by_code = {
        "a": "available",
        "u": "unavailable",
        "?": "dont_know",
        "-": None,
    }
    return [
        rice(None, location, survey_round, rice_available=answers_by_code[code])
        for survey_round, code in enumerate(answer_codes, 1)
    ]


def lacking(location: int, *items: str) -> dict:
    return {
        "location": str(location),
        **{f"{item}_available": "unavailable" for item in items},
    }


EXAMPLES = {
    "chained_price_index": Example(
        interviews(
            *make_price_series("A", 10, 20, None, 99),
            *make_price_series(None, 10, 80),
            *make_price_series("New", 0, 1_000),
        ),
        "survey_round n_matched link price_index",
        [(1, 0, None, 100.0), (2, 2, 4.0, 400.0), (4, 0, None, 400.0)],
    ),
    "price_spike_alerts": Example(
        interviews(
            *make_price_series("Skips", 10, None, 30, 31),
            *make_price_series("On the limit", 10, 20, 30, 30),
            *make_price_series(None, 10, 1_000, 10, 16),
            *make_price_series("Too short", None, None, 10, 99),
        ),
        "survey_round location price baseline n_county_alerts",
        [
            (3, "On the limit", 30.0, 15.0, 1),
            (4, "Skips", 31.0, 20.0, 2),
            (4, None, 16.0, 10.0, 2),
        ],
    ),
    "price_integration": Example(
        interviews(
            *make_price_series("A", *[1, 2] * 10, 1),
            *make_price_series("B", *[6, 3] * 10, 6),
            *make_price_series("Flat", *[5] * 21),
            *make_price_series("One move short", *[1, 2] * 10),
            *make_price_series(None, *[1, 2] * 11),
        ),
        "location_a location_b n_moves correlation",
        [("A", "B", 20, -1.0), ("A", "Flat", 20, None), ("B", "Flat", 20, None)],
    ),
    "price_outliers": Example(
        # Q1 = 8 and Q3 = 16 give outlier fences of 2 and 64. Round 2 is one price below the minimum group size.
        interviews(
            *map(rice, (1.9, 2, 8, 9, 10, 11, 16, 64, 65, 0, inf)),
            *[rice(1, "M", 2)] * 6,
            rice(999, "M", 2),
        ),
        "interview_id price q1 q3 side",
        [(0, 1.9, 8.0, 16.0, "low"), (8, 65.0, 8.0, 16.0, "high")],
    ),
    "basket_cost": Example(
        interviews(
            rice(10, "Own", usd_price_ind=4),
            rice(0, "Same county"),
            rice(20, "Other county", county="D"),
            rice(None, "Same state", county=None),
            rice(90, "Other state", state="T"),
            rice(None, "No state", state=None),
            rice(None, "Next round", 2),
        )
        | {
            "item_catalog": [
                {"item": "rice", "basket_qty": 2},
                {"item": "tea", "basket_qty": nan},
            ]
        },
        "location cost cost_usd n_own n_filled",
        [
            ("Own", 20.0, 5.0, 1, 0),
            ("Same county", 20.0, 5.0, 0, 1),
            ("Other county", 40.0, 10.0, 1, 0),
            ("Same state", 30.0, 7.5, 0, 1),
            ("Other state", 180.0, 45.0, 1, 0),
            ("No state", 40.0, 10.0, 0, 1),
            ("Next round", None, None, 0, 0),
        ],
    ),
    "wholesale_retail_margin": Example(
        interviews(
            *(
                rice(retail, rice_wholesale_price_unit_ssp=wholesale)
                for retail, wholesale in [(9, 10), (5, 5), (4, 2), (90, 10), (7, 0)]
            )
        ),
        "item n_pairs median_ratio n_at_loss",
        [("rice", 4, 1.5, 1)],
    ),
    "shortage_spells": Example(
        interviews(
            *make_availability_series("A", "uuau-u"),
            *make_availability_series(None, "u?u"),
        ),
        "location first_round last_round n_rounds ending",
        [
            ("A", 1, 2, 2, "recovered"),
            ("A", 4, 4, 1, "unknown"),
            ("A", 6, 6, 1, "ongoing"),
            (None, 1, 1, 1, "unknown"),
            (None, 3, 3, 1, "unknown"),
        ],
    ),
    "joint_shortages": Example(
        # Two cases out of 100 exactly meet the minimum support threshold; one case does not.
        interviews(
            lacking(0, "rice", "tea", "oil", "salt"),
            lacking(1, "rice", "tea", "oil"),
            *(lacking(location, "rice") for location in (2, 3)),
            *map(lacking, range(4, 100)),
        ),
        "item_set n_items n_cases lift",
        [
            ("oil,rice", 2, 2, 25.0),
            ("rice,tea", 2, 2, 25.0),
            ("oil,tea", 2, 2, 50.0),
            ("oil,rice,tea", 3, 2, 1_250.0),
        ],
    ),
}
