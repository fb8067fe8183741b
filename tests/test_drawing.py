"""Tests for colour scales, text wrapping and atlas page rendering. All names are fictional."""

from __future__ import annotations

import random
from itertools import combinations, pairwise
from pathlib import Path
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from marketgauge.cli import main
from marketgauge.functions.antimeridian import wrap_longitude
from marketgauge.functions.colours import ColourScale, lab_of
from marketgauge.functions.wrapping import balanced_wrap
from marketgauge.plans.maps import pages, paper
from marketgauge.plans.maps.points import SCORE_COLOURS, score_fill_colours
from marketgauge.runtime.workspace import create_small_dataframe
from marketgauge.schemas import (
    MARKET_LOCATIONS_SCHEMA,
    MARKET_SCORES_SCHEMA,
    ROUND_SCORES_SCHEMA,
    SchemaError,
)
from tests.builders import (
    make_arrow_table,
    evaluate_expression,
    features,
    shift_east,
    rectangle,
    write_rows,
)
from tests.comparing import assert_same_rows
from tests.examples import make_market_location, score

LAYERS = [
    {"layer": "states", "geom": [[rectangle(0, -0.5, 1, 0.5)]]},
    {"layer": "states", "geom": [[rectangle(50, 59, 54, 61)]]},
    {"layer": "counties", "geom": [[rectangle(0, -0.5, 1, 0.5)]]},
    {"layer": "base", "map_lab": "Tavrenia", "geom": [[rectangle(0, -9, 9, 9)]]},
    {
        "layer": "base",
        "map_lab": "Salt & <Pepper>",
        "disp_area": "YES",
        "geom": [[rectangle(-9, -9, 0, 9)]],
    },
]
LISTINGS = [
    make_market_location('A "&" <b>\x01', 0.5, 0),
    make_market_location("Corner", 1.5, 1),
    make_market_location("Far", 30, 0),
    make_market_location("Lost"),
]
SCORES = [score(listing["location"], 50.0) for listing in LISTINGS] + [
    score("Unlisted", 1.0, survey_round=2)
]


def get_fill_colours(spark, scale: ColourScale, positions: list) -> list:
    return [
        row.fill
        for row in scale.paint(
            create_small_dataframe(spark, list(zip(positions)), "v double"), F.col("v")
        ).collect()
    ]


def test_lab_conversion_matches_reference_values_and_stops_round_trip(spark):
    assert lab_of("#FF0000") == pytest.approx((53.2408, 80.0925, 67.2032), abs=1e-3)
    assert get_fill_colours(
        spark, ColourScale(("#000000", "#ffffff")), [0.5, 0.02, None]
    ) == ["#777777", "#070707", None]
    stops = tuple(
        f"#{random.Random(n).randbytes(3).hex().upper()}" for n in range(8)
    ) + ("#010002",)
    assert get_fill_colours(
        spark, ColourScale(stops), [n / 8 for n in range(9)]
    ) == list(stops)
    with pytest.raises(ValueError, match="two or more colours"):
        ColourScale(("red", "#000000"))


def test_score_colours_are_linearly_interpolated_in_lab_space(spark):
    low, middle, high = map(lab_of, SCORE_COLOURS.stops)
    for step, colour in enumerate(
        get_fill_colours(spark, SCORE_COLOURS, [n / 100 for n in range(101)])
    ):
        fraction, endpoint = abs(step - 50) / 50, low if step < 50 else high
        assert lab_of(colour) == pytest.approx(
            [a + fraction * (b - a) for a, b in zip(middle, endpoint)], abs=0.6
        )


def test_score_fill_colours_uses_single_codegen_stage_without_shuffle(
    spark, sample_dir, capsys
):
    score_fill_colours(spark, sample_dir).explain()
    operators = [
        line
        for line in capsys.readouterr().out.splitlines()[1:]
        if line and "FileScan" not in line
    ]
    assert all("*(1)" in line for line in operators)


def find_optimal_wrap(words: list[str], width: int) -> tuple[str, int, int]:
    candidates = []
    for n_breaks in range(len(words)):
        for breaks in combinations(range(1, len(words)), n_breaks):
            lines = [
                " ".join(words[start:end])
                for start, end in pairwise((0, *breaks, len(words)))
            ]
            if all(len(line) <= width or " " not in line for line in lines):
                cost = sum(max(width - len(line), 0) ** 2 for line in lines[:-1])
                candidates.append((cost, [-len(line) for line in lines], lines))
    cost, _, lines = min(candidates, default=(0, [], []))
    return "\n".join(lines), len(lines), cost


@pytest.mark.parametrize("width", [7, 20])
def test_balanced_wrap_matches_brute_force_and_is_idempotent(spark, width):
    rng = random.Random(width)
    word_lengths = [1, 1, 2, 3, 3, 5, 8, width, width + 1]
    labels = [
        [rng.choice("aÉ🙂\xa0") * rng.choice(word_lengths) for _ in range(n % 11)]
        for n in range(400)
    ]
    texts = [
        rng.choice([" ", "  ", "\r\n", "\t"]).join(["", *words]) for words in labels
    ]
    expected = [find_optimal_wrap(words, width) for words in labels]
    wrapped = evaluate_expression(
        spark,
        balanced_wrap("v", width),
        [*texts, *(result[0] for result in expected), None],
        "string",
    )
    assert wrapped == [*expected, *expected, None]


def test_balanced_wrap_is_optimal_for_very_long_text(spark):
    # An overlong word forces a line break, so the segments between such words wrap independently.
    segment = "one fourteen a letters of nine three characteristics be".split() + [
        "x" * 21
    ]
    text, n_lines, cost = find_optimal_wrap(segment, 20)
    expected = "\n".join([text] * 10_000), n_lines * 10_000, cost * 10_000
    assert evaluate_expression(
        spark, balanced_wrap("v"), [" ".join(segment * 10_000)], "string"
    ) == [expected]


def drawing(folder: Path) -> tuple[Path, list[tuple[str, dict, list[str]]]]:
    """Return the path of the folder's only SVG and each top-level element's (tag, attributes, texts) in paint order."""
    (file,) = folder.glob("*.svg")
    root = ElementTree.parse(file).getroot()
    assert (root.get("width"), root.get("height")) == ("10.6in", "6.8in")
    return file, [
        (element.tag.partition("}")[2], element.attrib, list(element.itertext()))
        for element in root
    ]


def test_publish_atlas_writes_all_pages_and_overwrites_only_on_success(
    spark, folder, monkeypatch
):
    scores = spark.createDataFrame(make_arrow_table(SCORES, ROUND_SCORES_SCHEMA))
    atlas_args = (
        spark.createDataFrame(make_arrow_table(LISTINGS * 2, MARKET_LOCATIONS_SCHEMA)),
        features(spark, *LAYERS),
        folder,
    )
    markers = pages.publish_atlas(scores, *atlas_args).filter("metric = 'total_score'")
    atlas_dir = Path(str(folder)) / "atlas"
    assert_same_rows(
        markers.select("sheet_id", "page_x", "page_y"), [(0, 5.3, 3.4), (0, 8.7, 0.0)]
    )
    reasons = [
        ("Far", "outside every sheet"),
        ("Lost", "no valid position"),
        ("Unlisted", "not in the market list"),
    ]
    assert_same_rows(
        spark.read.parquet(str(atlas_dir / "off_page")).select("location", "reason"),
        reasons,
    )
    assert (
        len([drawing(page_dir) for page_dir in atlas_dir.glob("pages/*/*/*")])
        == 2 * 2 * 6
    )

    page_file, page_elements = drawing(
        atlas_dir / "pages/sheet_id=0/survey_round=1/metric=total_score"
    )
    assert [tag for tag, _, _ in page_elements[:5]] == [
        "image",
        "circle",
        "circle",
        "text",
        "text",
    ]
    assert page_elements[1][1] == {
        "cx": "381.60",
        "cy": "244.80",
        "r": "4",
        "fill": "#FFFFBF",
        "stroke": "#FFFFFF",
    }
    labels = [texts for tag, _, texts in page_elements if tag == "text"]
    assert all(
        label in labels
        for label in (['A "&" <b> ', "50"], ["Total Score"], ["0"], ["50"], ["100"])
    )
    hollow_marker = drawing(
        atlas_dir / "pages/sheet_id=0/survey_round=1/metric=resilience"
    )[1][1][1]
    assert (hollow_marker["fill"], hollow_marker["stroke"]) == ("none", "#505050")

    base_file, base_elements = drawing(atlas_dir / "bases/sheet_id=0")
    assert (
        page_file.parent / page_elements[0][1]["{http://www.w3.org/1999/xlink}href"]
    ).resolve() == base_file
    fills_and_labels = [
        attributes.get("fill") or texts[0] for _, attributes, texts in base_elements
    ]
    expected_layers, scale_bar = [
        "#E3E5E6",
        "#E3E5E6",
        "#F5F5F5",
        "Salt & <Pepper>",
        "#FFFFFF",
        *["none"] * 4,
    ], fills_and_labels[9:]
    assert fills_and_labels[:9] == expected_layers and sorted(scale_bar) == [
        "#000000",
        "#FFFFFF",
        "0 km",
        "100 km",
    ]

    def raise_interrupted(*_):
        raise InterruptedError

    files_before = set(atlas_dir.rglob("*"))
    with pytest.raises(SchemaError, match="resilience"):
        pages.publish_atlas(scores.drop("resilience"), *atlas_args)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(paper, "base_elements", raise_interrupted)
        pages.publish_atlas(scores, *atlas_args)
    assert set(atlas_dir.rglob("*")) == files_before
    assert pages.publish_atlas(scores, atlas_args[0], features(spark), folder).isEmpty()
    assert not list(atlas_dir.rglob("*.svg"))


def test_country_crossing_antimeridian_renders_as_single_polygon(spark, folder):
    scores = spark.createDataFrame(make_arrow_table(SCORES, ROUND_SCORES_SCHEMA))
    lon_offset = 179.75
    listings = spark.createDataFrame(
        make_arrow_table(LISTINGS, MARKET_LOCATIONS_SCHEMA)
    )
    layers = features(spark, *LAYERS)
    shifted_inputs = listings.withColumn(
        "x", wrap_longitude(F.col("x") + lon_offset)
    ), shift_east(layers, lon_offset)
    markers = pages.publish_atlas(
        scores, *shifted_inputs, folder, on_globe=True
    ).filter("metric = 'total_score'")
    assert_same_rows(
        markers.select("sheet_id", "page_x", "page_y"), [(0, 5.3, 3.4), (0, 8.7, 0.0)]
    )
    assert (
        spark.read.parquet(f"{folder}/atlas/off_page")
        .filter("location = 'Far'")
        .first()
        .x
        == -150.25
    )

    base_elements = drawing(Path(f"{folder}/atlas/bases/sheet_id=0"))[1]
    (state_outline,) = [
        attributes["d"]
        for _, attributes, _ in base_elements
        if attributes.get("stroke") == paper.STATE_BORDER
    ]
    assert sorted(state_outline[1:-1].split()) == [
        "259.20,122.40",
        "259.20,367.20",
        "504.00,122.40",
        "504.00,367.20",
    ]


def test_atlas_and_maps_commands_accept_scores_without_survey_round(
    spark, folder, tmp_path
):
    paths = [
        tmp_path / f"{name}.parquet" for name in ("scores", "markets", "boundaries")
    ]
    write_rows(
        paths[0],
        [{"state": "S", "county": "C", "location": "Corner", "total_score": 1.0}],
        MARKET_SCORES_SCHEMA,
    )
    write_rows(paths[1], LISTINGS, MARKET_LOCATIONS_SCHEMA)
    features(spark, LAYERS[0], LAYERS[-1]).write.parquet(str(paths[2]))
    main(["atlas", *map(str, paths), "--output", str(folder)])
    assert (
        len(
            list(
                Path(str(folder)).glob("atlas/pages/sheet_id=0/survey_round=1/*/*.svg")
            )
        )
        == 6
    )

    main(
        [
            "maps",
            *map(str, paths[:2]),
            "--boundaries",
            str(paths[2]),
            "--on-globe",
            "--output",
            str(folder),
        ]
    )
    labels = spark.read.json(str(folder / "geojson" / "neighbour_labels"))
    assert_same_rows(
        labels.select("properties.lab_wrap", "geometry.coordinates"),
        [("Salt & <Pepper>", [-0.25, 0])],
    )
    assert spark.read.parquet(str(folder / "overall_map")).first().fill == "#9C2324"
