"""Examples for the county, boundary and map jobs."""

from __future__ import annotations

from math import nan

from tests.builders import rectangle, ring
from tests.examples import Example, make_market_location, scheme, score
from tests.examples.reports import KM_PER_DEGREE


def county(
    feature_id: int, name: str | None, *rings: list, **overrides: object
) -> dict:
    attributes = {
        "feature_id": feature_id,
        "layer": "counties",
        "state": "S",
        "county": name,
    }
    return {**attributes, "geom": [list(rings)] if rings else None, **overrides}


def upload(upload_id: int, *lines: str) -> list[dict]:
    return [
        {"upload_id": upload_id, "line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(lines)
    ]


# Four adjacent squares in a row, the first with a hole, plus a county with null geometry.
COUNTIES = [
    county(1, "C", rectangle(0, 0, 1, 1), rectangle(0.25, 0.25, 0.75, 0.75)),
    county(2, "D", rectangle(1, 0, 2, 1)[::-1]),
    county(3, "E", rectangle(2, 0, 3, 1)),
    county(4, None, rectangle(3, 0, 4, 1)),
    county(5, "F"),
]
# Fuel is not in the standard questionnaire.
RICE_AND_FUEL_UPLOAD = upload(
    1,
    "adm1,adm2,adm3,rice_available,fuel_available,rice_price_unit_ssp,Fuel_Price_Unit_SSP,"
    "fuel_available_stock_current,fuel_restock_duration,usd_available,fuel_wholesale_price_unit_ssp",
    "S,C,M,available,unavailable,10,,9,1,available,1",
    "S,C,M,,,-4,,,,,",
    "S,C,M,,,1,cheap,,,,",
)

EXAMPLES = {
    "market_county_check": Example(
        {
            "boundaries": COUNTIES,
            "market_locations": [
                make_market_location("On a border", 1, 0.5, county="D"),
                make_market_location("On the shore", 0.25, 0.5),
                make_market_location("In the lake", 0.5, 0.5),
                make_market_location("Unnamed", 3.5, 0.5, county=None),
                make_market_location("Swapped", 0.5, 91),
            ],
        },
        "location feature_id status",
        [
            ("On a border", 1, "mismatch"),
            ("On the shore", 1, "match"),
            ("In the lake", None, "outside"),
            ("Unnamed", 4, "match"),
            ("Swapped", None, "no_position"),
        ],
    ),
    "county_score_map": Example(
        {
            "boundaries": COUNTIES,
            "market_locations": [
                make_market_location("A", 1, 1),
                make_market_location("A", 2.5, 0),
                make_market_location("B", 0, 0),
                make_market_location("C", 1.5, 0.5),
            ],
            "published_scores": [
                score("A", 20),
                score("B", 60),
                score("C", 101),
                score("Unlisted", 5),
            ],
        },
        "feature_id n_scored mean_total fill_pos",
        [
            (1, 2, 40.0, 0.4),
            (2, 1, 101.0, None),
            (3, 0, None, None),
            (4, 0, None, None),
            (5, 0, None, None),
        ],
    ),
    "nearest_functional_market": Example(
        {
            "market_locations": [
                make_market_location(*market, 0)
                for market in [("W", 0), ("B", 0), (None, 0), ("Y", 90), ("Z", -90)]
            ],
            "published_scores": [
                score("W", 49.9),
                score("B", 50),
                score(None, 70),
                score("Y", 60),
                score("Z", 60),
            ],
        },
        "location nearness to_location distance_km",
        [("W", 1, "B", 0.0), ("W", 2, None, 0.0), ("W", 3, "Y", 90 * KM_PER_DEGREE)],
    ),
    "score_surface": Example(
        # A market has weight 1,000,000 at a cell's centre and weight 100 one cell away.
        {
            "market_locations": [
                make_market_location("A", -0.05, 0.05),
                make_market_location("B", 0.05, 0.05),
            ],
            "published_scores": [score("A", 0), score("B", 100.01)],
        },
        "cell_x n_markets score",
        [(-2, 1, 0.0), (-1, 2, 0.01), (0, 2, 100.0), (1, 1, 100.01)],
        "cell_y = 0",
    ),
    "weak_county_regions": Example(
        {
            "boundaries": COUNTIES,
            "published_scores": [
                score("A", 90),
                score("A", 8, 2),
                score("B", nan, county="D"),
                score("C", 50, county="E"),
            ],
        },
        "feature_id region_id n_features n_unscored own_score",
        [
            (1, 1, 2, 1, 49.0),
            (2, 1, 2, 1, None),
            (4, 4, 1, 1, None),
            (5, 5, 1, 1, None),
        ],
    ),
    "dissolve_boundaries": Example(
        # The state layer omits the hole, and the null-named state touches state S at a single vertex.
        {
            "boundaries": [
                *COUNTIES[:2],
                county(3, "E", rectangle(2, 1, 3, 2), state=None),
                county(4, "F", state="Empty"),
                county(
                    5,
                    None,
                    ring((0, 0), (1, 0), (2, 0), (2, 1), (1, 1), (1, 1), (0, 1)),
                    layer="states",
                ),
            ]
        },
        "area_level state n_features n_segments outline_length n_pieces n_mismatched",
        [
            ("state", "S", 2, 10, 8.0, 2, 4),
            ("state", None, 1, 4, 4.0, 1, 4),
            ("state", "Empty", 1, 0, 0.0, 0, 0),
            ("country", None, 4, 14, 12.0, 2, 8),
        ],
    ),
    "map_legends": Example(
        {
            "weight_schemes": [
                scheme("lean", 40, 0, 10, 20, 10),
                scheme("broken", nan, 1, 1, 1, 1),
            ]
        },
        "scheme legend_title stop stop_value colour max_score",
        [
            ("lean", "Total Score", "low", 0.0, "#991C21", 80.0),
            ("lean", "Total Score", "mid", 40.0, "#FFFFBF", 80.0),
            ("lean", "Total Score", "high", 80.0, "#005F60", 80.0),
            ("lean", "Availability Pillar", "high", 0.0, "#005F60", 0.0),
            ("broken", "Total Score", "low", 0.0, "#991C21", None),
            ("broken", "Total Score", "mid", None, "#FFFFBF", None),
            ("broken", "Total Score", "high", None, "#005F60", None),
        ],
        "metric = 'total_score' OR max_score = 0 AND stop = 'high'",
    ),
    "score_survey_files": Example(
        {"survey_csv_lines": RICE_AND_FUEL_UPLOAD},
        "upload_id location n_rows availability",
        [(1, "M", 2, 15.0)],
    ),
    "adapted_country_maps": Example(
        {
            "survey_csv_lines": RICE_AND_FUEL_UPLOAD,
            "weight_schemes": [
                scheme("goods", 0, 60, 0, 0, 0),
                scheme("none", 1, 0, 1, 1, 1),
            ],
            "market_locations": [
                make_market_location("M", 3, 4),
                make_market_location("M", 2, 5),
                make_market_location("M", -200, 0),
            ],
            "label_rules": [
                {
                    "rule_no": 1,
                    "applies_to": "market",
                    "old_text": "M",
                    "new_text": "Mill",
                }
            ],
        },
        "scheme legend_title name x score max_score fill_pos",
        [
            ("goods", "Availability Pillar", "Mill", 2.0, 30.0, 60.0, 0.5),
            ("goods", "Total Score", "Mill", 2.0, None, 60.0, None),
            ("none", "Availability Pillar", "Mill", 2.0, 0.0, 0.0, None),
            ("none", "Total Score", "Mill", 2.0, None, 4.0, None),
        ],
        "metric IN ('availability', 'total_score')",
    ),
    "stream_item_register": Example(
        {
            "survey_csv_lines": [
                *RICE_AND_FUEL_UPLOAD,
                *upload(
                    2,
                    "state,county,location,cakes_available,cakes_price_unit_ssp,cakes_stock_current",
                ),
                *upload(
                    3, "state,county,rice_price_unit_ssp,rice_stock_current", "S,C,1,1"
                ),
            ],
            "item_catalog": [{"item": "rice"}],
        },
        "upload_id item in_catalog n_availability n_prices n_stock n_restock median_price",
        [
            (1, "rice", True, 1, 2, None, None, 3.0),
            (1, "fuel", False, 1, 0, 1, 1, None),
            (2, "cakes", False, 0, 0, 0, None, None),
        ],
    ),
}
