"""Examples for fill colours, polygon parts, scale bars, text wrapping, spherical measures and CSV schema inference."""

from __future__ import annotations

from math import atan, degrees, nan, pi, sqrt

from tests.builders import rectangle, ring
from tests.examples import Example, interviews, score
from tests.examples.geography import upload

EARTH_AREA_KM2 = 4 * pi * 6371.0088**2
# The equator is a geodesic, so distances along it convert to degrees using the equatorial radius.
DEGREES_PER_100_KM = degrees(100 / 6378.137)
LONG_NAME = "Free United Isles of  North Thaumaturgislands"
# Concave polygon that opens upwards, with a hole in its right arm.
U_SHAPE = [
    ring((0, -9), (9, -9), (9, 3), (5, 3), (5, -5), (2, -5), (2, 3), (0, 3)),
    rectangle(6, 1, 7, 2),
]


def make_feature(
    feature_id: int, layer: str, *polygons: list, **overrides: object
) -> dict:
    return {
        "feature_id": feature_id,
        "layer": layer,
        "geom": list(polygons),
        **overrides,
    }


EXAMPLES = {
    "score_fill_colours": Example(
        {"published_scores": [score(None, 50.0, pillars=(0.0, 30.0, -0.1, 20.1, nan))]},
        "location metric score fill",
        [
            (None, "total_score", 50.0, "#FFFFBF"),
            (None, "accessibility", 0.0, "#991C21"),
            (None, "availability", 30.0, "#005F60"),
            (None, "affordability", -0.1, None),
            (None, "resilience", 20.1, None),
            (None, "infrastructure", None, None),
        ],
    ),
    "spherical_feature_measures": Example(
        {
            "boundaries": [
                make_feature(1, "base", [ring((0, 0), (90, 0), (0, 90))]),
                make_feature(
                    2, "base", [ring((135, 0), (-135, 0), (-135, 0), (77, -90))]
                ),
                make_feature(3, "base", [ring((5, 1), (6, 3), (7, 2), (6, 3))]),
                make_feature(4, "base"),
            ]
        },
        "feature_id area_km2 y",
        [
            (1, EARTH_AREA_KM2 / 8, degrees(atan(1 / sqrt(2)))),
            (2, EARTH_AREA_KM2 / 8, -degrees(atan(1 / sqrt(2)))),
            (3, 0.0, None),
            (4, None, None),
        ],
    ),
    "cropped_polygon_parts": Example(
        {
            "boundaries": [
                make_feature(1, "states", [rectangle(0.5, 0.5, 9.5, 9.5)]),
                make_feature(2, "base", U_SHAPE),
                make_feature(
                    3,
                    "counties",
                    [rectangle(8, 6, 12, 9), rectangle(9, 7, 11, 8)],
                    [rectangle(10, 0, 11, 1)],
                ),
            ]
        },
        "sheet_id feature_id part_no n_holes area perimeter xmin ymin xmax ymax",
        [
            *[
                (sheet_id, 2, 1, 1, 11.0, 18.0, 5.0, 0.0, 9.0, 3.0)
                for sheet_id in (None, 1)
            ],
            *[
                (sheet_id, 2, 2, 0, 6.0, 10.0, 0.0, 0.0, 2.0, 3.0)
                for sheet_id in (None, 1)
            ],
            (1, 3, 1, 0, 5.0, 12.0, 8.0, 6.0, 10.0, 9.0),
        ],
    ),
    "map_scale_bars": Example(
        {
            "boundaries": [
                make_feature(1, "states", [rectangle(179, 0.1, 180, 2.1)]),
                make_feature(2, "states"),
                make_feature(3, "counties", [rectangle(30, 0.1, 31, 9)]),
            ]
        },
        "sheet_id distance_km x_offset x y y_top",
        [
            (
                sheet_id,
                100 * n,
                n * DEGREES_PER_100_KM,
                x + n * DEGREES_PER_100_KM,
                0.0,
                0.02,
            )
            for sheet_id, x in ((1, 179), (None, 30))
            for n in range(3)
        ],
    ),
    "balanced_text_wrap": Example(
        {
            "boundaries": [
                make_feature(1, "base", map_lab=LONG_NAME),
                make_feature(2, "base"),
                make_feature(3, "states", map_lab="Left out"),
            ],
            **interviews(
                {"remarks": " \r\n"},
                {"remarks": "withdrawn"},
                {"interview_id": 1, "revision": 2},
                {"remarks": f"a {'é' * 21}\tb"},
            ),
        },
        "text_kind text_id wrapped n_lines raggedness",
        [
            (
                "area",
                1,
                "Free United\nIsles of North\nThaumaturgislands",
                3,
                9**2 + 6**2,
            ),
            ("area", 2, "Unnamed", 1, 0),
            ("remark", 0, "", 0, 0),
            ("remark", 3, f"a\n{'é' * 21}\nb", 3, 19**2),
        ],
    ),
    "wraparound_base_map": Example(
        {
            "boundaries": [
                make_feature(
                    1,
                    "states",
                    [rectangle(178, 0, -179, 2), rectangle(-179.75, 0.5, -179.25, 1.5)],
                ),
                make_feature(
                    2, "base", [rectangle(170, -9, -170, 1)], [rectangle(0, 0, 1, 1)]
                ),
                make_feature(3, "counties", [rectangle(-1, 0, 2, 1)]),
            ]
        },
        "map_layer feature_id hemisphere area xmin ymin xmax ymax",
        [
            ("states", 1, "east", 4.0, 178.0, 0.0, 180.0, 2.0),
            ("states", 1, "west", 1.5, -180.0, 0.0, -179.0, 2.0),
            ("base", 2, "east", 3.75, 177.5, -0.5, 180.0, 1.0),
            ("base", 2, "west", 2.25, -180.0, -0.5, -178.5, 1.0),
            ("counties", 3, "east", 2.0, 0.0, 0.0, 2.0, 1.0),
            ("counties", 3, "west", 1.0, -1.0, 0.0, 0.0, 1.0),
            ("box", None, "east", 7.5, 177.5, -0.5, 180.0, 2.5),
            ("box", None, "west", 4.5, -180.0, -0.5, -178.5, 2.5),
        ],
    ),
    "globe_label_points": Example(
        {
            "boundaries": [
                make_feature(1, "states", [rectangle(135.5, 0.5, -135.5, 89.5)]),
                make_feature(
                    2, "base", [rectangle(120, -9, -120, 90)], map_lab=LONG_NAME
                ),
                make_feature(
                    3, "base", [rectangle(140, 1, 150, 9)], map_lab="Tavrenia"
                ),
                make_feature(4, "base", [rectangle(0, 1, 10, 9)], map_lab="Far side"),
            ],
            "label_rules": [
                {
                    "rule_no": 1,
                    "applies_to": "country",
                    "old_text": LONG_NAME,
                    "new_text": "FUI",
                }
            ],
        },
        "lab_wrap short_name area_km2 y",
        [
            (
                "Free United\nIsles of North\nThaumaturgislands",
                "FUI",
                EARTH_AREA_KM2 / 8,
                degrees(atan(1 / sqrt(2))),
            )
        ],
    ),
    "survey_csv_schemas": Example(
        {
            "survey_csv_lines": [
                *upload(
                    1,
                    '﻿"Open",n,huge,x,na,',
                    "T,+7,1,.5,1,",
                    "false,-2,9223372036854775808,1E2,NA,",
                    "a,b",
                ),
                *upload(2, "n", "1", "n"),
                *upload(3, '"open', "1"),
                *upload(4, "", "1"),
            ]
        },
        "upload_id column_no column_name inferred_type n_values min_number max_number",
        [
            (1, 1, "Open", "boolean", 2, None, None),
            (1, 2, "n", "bigint", 2, -2.0, 7.0),
            (1, 3, "huge", "double", 2, 1.0, 2.0**63),
            (1, 4, "x", "double", 2, 0.5, 100.0),
            (1, 5, "na", "string", 2, None, None),
            (1, 6, None, "boolean", 0, None, None),
            (2, 1, "n", "string", 2, None, None),
        ],
    ),
}
