"""Invariant tests for map layers whose exact output is unspecified."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

from marketgauge.operators.placement import place_labels
from marketgauge.plans.geography.outlines import dissolve_boundaries
from marketgauge.plans.intake.publishing import publish_score_history
from marketgauge.plans.maps.label_layout import lay_out_labels, map_label_placement
from marketgauge.runtime.workspace import create_small_dataframe
from marketgauge.schemas import MARKET_LOCATIONS_SCHEMA
from marketgauge.sources.tables import read_published_scores
from tests.comparing import assert_same_rows
from tests.conftest import session_settings
from tests.event_log import recorded

CORNERS = ("NE", "NW", "SE", "SW")


def get_label_bbox(label, corner: str) -> tuple[float, float, float, float]:
    width = 0.01 * max(map(len, label.map_label.split("\n")))
    left = label.x - width * ("W" in corner)
    bottom = label.y - 0.04 * ("S" in corner)
    return left, bottom, left + width, bottom + 0.04


def is_placement_free(label, corner: str, labels) -> bool:
    left, bottom, right, top = get_label_bbox(label, corner)
    for other in labels:
        if other is label or other.survey_round != label.survey_round:
            continue
        if min(other.x - left, right - other.x, other.y - bottom, top - other.y) > 1e-9:
            return False
        other_left, other_bottom, other_right, other_top = get_label_bbox(
            other, other.placement
        )
        if (
            other.placement in CORNERS
            and min(
                min(right, other_right) - max(left, other_left),
                min(top, other_top) - max(bottom, other_bottom),
            )
            > 1e-9
        ):
            return False
    return True


def test_visible_labels_do_not_overlap_and_hidden_labels_have_no_free_placement(spark):
    # A dense cluster where four grid cells meet, nine co-located markets away from it, and a long label along its edge.
    rng = random.Random(12)
    points = [
        (rng.randint(-30, 30) / 100, rng.randint(-20, 20) / 100) for _ in range(120)
    ] + [(5.0, 5.0)] * 9
    rows = [
        ("S", None, "é" * rng.randint(0, 9) + str(i), None, *point)
        for i, point in enumerate(points)
    ]
    locations = create_small_dataframe(
        spark,
        [*rows, ("S", None, "wide" * 40, None, -0.9, 0.205)],
        MARKET_LOCATIONS_SCHEMA,
    )
    scores = locations.selectExpr(
        "state",
        "county",
        "location",
        "explode(array(1, 2)) survey_round",
        "5D total_score",
    )
    labels = lay_out_labels(scores, locations).collect()

    assert len(labels) == 2 * len(points) + 2 and {
        label.placement for label in labels
    } == {*CORNERS, "hidden"}
    for label in labels:
        free_corners = [
            corner for corner in CORNERS if is_placement_free(label, corner, labels)
        ]
        assert label.placement in (free_corners or ["hidden"])
    assert_same_rows(lay_out_labels(scores.repartition(5), locations), labels)


def test_dense_cluster_with_one_wide_label_avoids_shuffle_skew(spark, tmp_path):
    coordinate_exprs = [
        f"pmod(xxhash64(id, '{axis}'), 2000000) / 1e6 AS {axis}" for axis in "xy"
    ]
    labels = spark.range(20_000).selectExpr(
        "id", *coordinate_exprs, "IF(id = 0, 3D, 0.1D) AS width"
    )
    settings = {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False}
    with session_settings(spark, settings), recorded(
        spark, tmp_path / "log"
    ) as metrics:
        placed = place_labels(labels, [], ["id"], 0.04)
    assert metrics.most_rows_shuffled_to_a_task < 5_000
    assert (
        placed.count() == 20_000
        and 0 < placed.filter("placement <> 'hidden'").count() < 1_000
    )


def test_visible_labels_are_published_with_bounding_boxes(spark, sample_dir, folder):
    visible_labels = (
        map_label_placement(spark, sample_dir, str(folder))
        .filter("placement <> 'hidden'")
        .collect()
    )
    corners = [f"geom[0][0][{vertex}].{axis}" for vertex in (0, 2) for axis in "xy"]
    boxes = (
        spark.read.parquet(str(folder / "label_boxes"))
        .selectExpr("survey_round", "map_label", *corners)
        .collect()
    )
    assert_same_rows(
        boxes,
        [
            (
                label.survey_round,
                label.map_label,
                *get_label_bbox(label, label.placement),
            )
            for label in visible_labels
        ],
    )


def test_outlines_are_published_as_closed_rings_that_use_every_segment(
    spark, sample_dir, folder
):
    areas = dissolve_boundaries(spark, sample_dir, str(folder)).collect()
    segment_counts = Counter()
    for outline in spark.read.parquet(str(folder / "outlines")).collect():
        ring = outline.geom[0][0]
        assert ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1
        segment_counts.update(
            (outline.area_level, outline.state, frozenset(endpoints))
            for endpoints in pairwise(ring)
        )
    assert set(segment_counts.values()) == {1}
    assert Counter(key[:2] for key in segment_counts) == Counter(
        {area[:2]: area.n_segments for area in areas}
    )
    assert spark.read.parquet(str(folder / "mismatched_segments")).count() == sum(
        area.n_mismatched for area in areas
    )


def test_publish_score_history_round_trips_and_is_idempotent(spark, sample_dir, folder):
    first_run = publish_score_history(spark, sample_dir, str(folder)).toArrow()
    publish_score_history(spark, sample_dir, str(folder))
    assert_same_rows(
        read_published_scores(spark, str(folder)).select(first_run.column_names),
        first_run,
    )
