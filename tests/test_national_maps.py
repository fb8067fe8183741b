"""Tests for national maps, SVG overlays and label collision avoidance. All place names are fictional."""

from __future__ import annotations

import random
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketgauge.cli import main
from marketgauge.functions import svg
from marketgauge.plans.maps import national, paper
from marketgauge.plans.maps.national import national_score_maps, publish_national_maps
from marketgauge.plans.maps.page_labels import with_placement
from marketgauge.plans.maps.sql import NATIONAL_MARKERS
from marketgauge.runtime.workspace import save_step, create_small_dataframe
from marketgauge.schemas import (
    MARKET_LOCATIONS_SCHEMA,
    ROUND_SCORES_SCHEMA,
    SchemaError,
)
from marketgauge.sources.drawings import write_overlays
from tests.builders import (
    make_arrow_table,
    evaluate_expression,
    features,
    shift_east,
    rectangle,
    write_rows,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.conftest import session_settings
from tests.event_log import recorded
from tests.examples import make_market_location, score
from tests.test_drawing import drawing

# Including the margin, the map extent is 4 degrees wide and 2 high, so one degree is 2.65 inches or 190.8 points.
LAYERS = [
    {"layer": "states", "geom": [[rectangle(0, -0.5, 1, 0.5)]]},
    {"layer": "states", "geom": [[rectangle(1, -0.5, 3, 0.5)]]},
    {"layer": "counties", "geom": [[rectangle(0, -0.5, 3, 0.5)]]},
    {"layer": "base", "map_lab": "Tavrenia", "geom": [[rectangle(0, -9, 9, 9)]]},
    {"layer": "base", "map_lab": "Westland", "geom": [[rectangle(-9, -9, 0, 9)]]},
]
LISTINGS = [
    make_market_location("Middle", 1.5, 0),
    make_market_location("Top right", 3.5, 1),
    make_market_location("Far", 30, 0),
]
SCORES = [score(listing["location"], 50.0) for listing in LISTINGS] + [
    score("Unlisted", 1.0, survey_round=2)
]
EXPECTED_PLACEMENTS = [("Middle", 5.3, 3.4, "NE"), ("Top right", 10.6, 0.75, "NW")]
XLINK_HREF = "{http://www.w3.org/1999/xlink}href"
CORNERS = ("NE", "NW", "SE", "SW")


def flatten_svg(page_dir: Path) -> list[tuple[str, dict, list[str]]]:
    """Return a page's SVG elements in paint order, with linked overlays inlined."""
    elements = []
    for element in drawing(page_dir)[1]:
        if element[0] == "image":
            overlay_path, overlay_elements = drawing(
                (page_dir / element[1][XLINK_HREF]).parent
            )
            assert overlay_path == page_dir / element[1][XLINK_HREF]
        elements += overlay_elements if element[0] == "image" else [element]
    return elements


def test_publish_renders_full_country_and_never_partially_overwrites_output(
    spark, folder, monkeypatch
):
    scores = spark.createDataFrame(make_arrow_table(SCORES, ROUND_SCORES_SCHEMA))
    inputs = (
        spark.createDataFrame(make_arrow_table(LISTINGS * 2, MARKET_LOCATIONS_SCHEMA)),
        features(spark, *LAYERS),
        folder,
    )
    markers = publish_national_maps(scores, *inputs)
    maps_dir = Path(f"{folder}/national_maps")
    assert_same_rows(
        markers.select("location", "page_x", "page_y", "placement"),
        EXPECTED_PLACEMENTS * 6,
    )
    assert {
        row.location for row in spark.read.parquet(str(maps_dir / "off_page")).collect()
    } == {"Far", "Unlisted"}
    assert (
        len([flatten_svg(page_dir) for page_dir in maps_dir.glob("pages/*/*")]) == 2 * 6
    )

    page = flatten_svg(maps_dir / "pages/survey_round=1/metric=total_score")
    rendered = [attributes.get("fill") or texts for _, attributes, texts in page]
    assert rendered[:9] == [
        "#E3E5E6",
        "#E3E5E6",
        ["Westland"],
        "#FFFFFF",
        *["none"] * 5,
    ]
    assert sorted(rendered[9:11]) + sorted(rendered[11:14]) == [
        "#000000",
        "#FFFFFF",
        ["0 km"],
        ["100 km"],
        ["200 km"],
    ]
    assert rendered[14:16] == ["#FFFFBF"] * 2 and ["Total Score"] in rendered[18:]
    labels = {
        texts[0]: (texts[1], attributes["y"], attributes["text-anchor"])
        for _, attributes, texts in page[16:18]
    }
    assert labels == {
        "Middle": ("50", "232.7", "start"),
        "Top right": ("50", "41.7", "end"),
    }

    # At the equator, 100 km is 0.8983 degrees.
    scale_bar_xs = [
        float(vertex.partition(",")[0]) for vertex in page[9][1]["d"][1:-1].split()
    ]
    assert max(scale_bar_xs) - min(scale_bar_xs) == pytest.approx(
        0.8983 * 190.8, abs=0.05
    )

    def raise_interrupted(*_):
        raise InterruptedError

    files_before = set(maps_dir.rglob("*"))
    with pytest.raises(SchemaError, match="resilience"):
        publish_national_maps(scores.drop("resilience"), *inputs)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(national, "with_placement", raise_interrupted)
        publish_national_maps(scores, *inputs)
    assert set(maps_dir.rglob("*")) == files_before
    assert publish_national_maps(scores, inputs[0], features(spark), folder).isEmpty()
    assert not list(maps_dir.rglob("*.svg"))


def test_markers_match_reference_sql(spark, rough_dir):
    assert_matches_sql(
        national_score_maps(spark, rough_dir).drop("placement"),
        NATIONAL_MARKERS,
        rough_dir,
    )


def test_atlas_command_renders_national_and_state_maps_across_antimeridian(
    spark, folder, tmp_path
):
    paths = [
        tmp_path / f"{name}.parquet" for name in ("scores", "markets", "boundaries")
    ]
    write_rows(paths[0], SCORES[:2], ROUND_SCORES_SCHEMA)
    write_rows(
        paths[1],
        [listing | {"x": listing["x"] - 181} for listing in LISTINGS],
        MARKET_LOCATIONS_SCHEMA,
    )
    shift_east(features(spark, *LAYERS), 179).write.parquet(str(paths[2]))
    command = ["atlas", *map(str, paths), "--on-globe", "--output", str(folder)]

    main([*command, "--national"])
    markers = spark.read.parquet(f"{folder}/national_maps/markers")
    assert_same_rows(
        markers.select("location", "page_x", "page_y", "placement"),
        EXPECTED_PLACEMENTS * 6,
    )

    main([*command, "--tidy-labels"])
    page = drawing(
        Path(f"{folder}/atlas/pages/sheet_id=1/survey_round=1/metric=total_score")
    )[1]
    labels = {
        texts[0]: (attributes["y"], attributes["text-anchor"])
        for _, attributes, texts in page[3:5]
    }
    assert labels == {"Middle": ("232.7", "start"), "Top right": ("9.7", "end")}


def test_write_overlays_limits_file_size_and_deduplicates_elements(
    spark, folder, tight_limits
):
    key_exprs = (
        "IF(id < 300, 'crowded', 'quiet') AS page",
        "IF(id % 100 = 0, 1, 12) AS depth",
    )
    elements = spark.range(305).select(
        *map(F.expr, key_exprs), svg.element("g", id=F.col("id")).alias("markup")
    )
    overlays = write_overlays(
        elements.union(elements), ["page"], folder, svg.start(10.6, 6.8)
    ).collect()
    contents = [
        (row, drawing(Path(str(folder), row.file).parent)[1]) for row in overlays
    ]
    assert max(len(content) for _, content in contents) <= 24
    actual = [
        (row.page, row.depth, f'<g id="{node[1]["id"]}"/>')
        for row, content in contents
        for node in content
    ]
    assert_same_rows(elements, actual)


def test_estimate_text_width_uses_widest_line(spark):
    texts = ["", "on", "ill", "Wm", "A", "e\u0301", "市場🙂", "on\n1234", None]
    widths = evaluate_expression(
        spark, svg.estimate_text_width(F.col("v"), 10), texts, "string"
    )
    assert widths == pytest.approx([0, 12.8, 12.6, 20, 7.9, 6.4, 30, 25.6, None])


def boxes_overlap(box_a: tuple, box_b: tuple) -> bool:
    return all(
        min(box_a[axis + 2], box_b[axis + 2]) - max(box_a[axis], box_b[axis]) > 1e-6
        for axis in (0, 1)
    )


def test_labels_avoid_collisions_and_are_hidden_only_when_no_placement_fits(spark):
    # Cluster markers around the legend and in the opposite corner of the page. A digit is 4.16 points wide.
    rng = random.Random(3)
    positions = [(rng.uniform(0, 3), rng.uniform(0, 1.5)) for _ in range(60)]
    positions += [(rng.uniform(9, 10.6), rng.uniform(6, 6.8)) for _ in range(30)] + [
        (5.0, 3.0)
    ] * 6
    names = [
        str(rng.randrange(10 ** rng.randint(1, 6)) * 100 + i)
        for i in range(len(positions))
    ]
    rows = [
        (None, None, name, *xy, f"{name}\n{text}")
        for name, xy in zip(names, positions)
        for text in ("7", "1000")
    ]
    schema = "state string, county string, location string, page_x double, page_y double, map_label string"
    markers = with_placement(
        create_small_dataframe(spark, rows, schema), [], save_step
    ).collect()
    labels = {
        (row.location, row.page_x * 72, row.page_y * 72, row.placement)
        for row in markers
    }
    assert (len(markers), len(labels)) == (len(rows), len(positions))
    assert {label[-1] for label in labels} == {*CORNERS, "hidden"}

    def get_bbox(name: str, x: float, y: float, corner: str) -> tuple:
        width = -(-4.16 * max(len(name), 4) // 1) + 9
        left = round(x) - width * ("W" in corner)
        top = round(y) - 22 * ("N" in corner)
        return left, top, left + width, top + 22

    def can_place(left: float, top: float, right: float, bottom: float) -> bool:
        within_page = left >= 0 and top >= 0 and right <= 763.2 and bottom <= 489.6
        covers_marker = any(
            left < round(x) < right and top < round(y) < bottom for _, x, y, _ in labels
        )
        return (
            within_page
            and not covers_marker
            and not boxes_overlap((left, top, right, bottom), (14, 12, 156, 65))
        )

    visible = [get_bbox(*label) for label in labels if label[-1] != "hidden"]
    assert all(can_place(*box) for box in visible) and not any(
        boxes_overlap(*pair) for pair in combinations(visible, 2)
    )
    text_boxes = [
        (x1 + 4.5, y1 + 4.5, x2 - 4.5, y2 - 4.5) for x1, y1, x2, y2 in visible
    ]
    r = paper.MARKER_RADIUS
    assert not any(
        boxes_overlap(box, (x - r, y - r, x + r, y + r))
        for box in text_boxes
        for _, x, y, _ in labels
    )
    for candidate in (
        get_bbox(*label[:-1], corner)
        for label in labels
        if label[-1] == "hidden"
        for corner in CORNERS
    ):
        assert not can_place(*candidate) or any(
            boxes_overlap(candidate, box) for box in visible
        )


def test_label_placement_avoids_shuffle_skew_for_clustered_markets(spark, tmp_path):
    xy_exprs = [
        f"3 + pmod(xxhash64(id, '{axis}'), 100000) / 1e6 AS page_{axis}"
        for axis in "xy"
    ]
    markers = spark.range(60_000).selectExpr(
        "'S' state", "'C' county", "string(id) location", *xy_exprs, "'M' map_label"
    )
    settings = {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False}
    with session_settings(spark, settings), recorded(
        spark, tmp_path / "log"
    ) as event_log:
        counts = dict(
            with_placement(markers, [], save_step)
            .groupBy("placement")
            .count()
            .collect()
        )
    assert event_log.most_rows_shuffled_to_a_task < 10_000
    assert sum(counts.values()) == 60_000 and 0 < 60_000 - counts["hidden"] < 10
