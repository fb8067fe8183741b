"""Tests for geometry operations on shapes with known results, and for the published map tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketgauge.functions.columns import record
from marketgauge.functions.geometry import BOX_SIDES, clipped_shape_bbox
from marketgauge.operators.spatial import covering_features, crop_to_bbox
from marketgauge.plans.geography.areas import measure_areas, shared_borders
from marketgauge.plans.maps.atlas import survey_to_map_tables
from marketgauge.plans.maps.base import BaseMap, crop_to_sheets
from marketgauge.plans.maps.points import ALL_SCALES, market_points, pillar_unpivot
from marketgauge.plans.maps.sql import SURVEY_TO_MAP_TABLES
from marketgauge.plans.maps.style import MapStyle
from marketgauge.runtime.workspace import create_small_dataframe
from marketgauge.schemas import SchemaError
from marketgauge.sources.tables import read_locations, read_published_scores
from tests.builders import features, rectangle, ring
from tests.comparing import assert_matches_sql, assert_same_rows

SQUARE_WITH_LAKE = [[rectangle(0, 0, 4, 4), rectangle(1, 1, 2, 2)]]
# Input shapes with their expected area, centroid and extent after cropping to the box from (0, 0) to (10, 10).
CROP_CASES = {
    "inside": ([[rectangle(1, 1, 3, 2)]], (2, 2, 1.5, 1, 1, 3, 2)),
    "around the box": ([[rectangle(-5, -5, 15, 15)]], (100, 5, 5, 0, 0, 10, 10)),
    "hook that runs outside along two sides": (
        [
            [
                ring(
                    (-2, 4),
                    (1, 4),
                    (1, 5),
                    (-1, 5),
                    (-1, 11),
                    (8, 11),
                    (8, 12),
                    (-2, 12),
                )
            ]
        ],
        (1, 0.5, 4.5, 0, 4, 1, 5),
    ),
    "split in two": (
        [[ring((1, 9), (2, 9), (2, 11), (5, 11), (5, 9), (6, 9), (6, 12), (1, 12))]],
        (2, 3.5, 9.5, 1, 9, 6, 10),
    ),
    "lake that covers a side": (
        [[rectangle(-5, -5, 15, 15), rectangle(-1, -1, 4, 11)]],
        (60, 7, 5, 4, 0, 10, 10),
    ),
    "exclave outside": (
        [[rectangle(20, 20, 21, 21)], [rectangle(9, 9, 11, 11)]],
        (1, 9.5, 9.5, 9, 9, 10, 10),
    ),
    "box in the lake": ([[rectangle(-5, -5, 15, 15), rectangle(-1, -1, 11, 11)]], None),
    "touching": ([[rectangle(10, 0, 12, 10)]], None),
    "empty": ([], None),
    "null": (None, None),
}


def reversed_with_repeats(shape):
    return shape and [
        [[*vertices[::-1], vertices[0]] for vertices in polygon] for polygon in shape
    ]


@pytest.fixture(scope="module")
def world(spark):
    return features(
        spark,
        {"layer": "states", "geom": [[rectangle(0, 0, 4, 4)]]},
        {"layer": "counties", "geom": [[rectangle(1, 2, 4, 4)]]},
        {"layer": "base", "map_lab": "Home", "geom": SQUARE_WITH_LAKE},
        {
            "layer": "base",
            "map_lab": "The  Great Eastern Union",
            "geom": [[rectangle(4, 0, 10, 4)]],
        },
        {"layer": "base", "disp_area": "YES", "geom": [[ring((0, 4), (4, 4), (0, 8))]]},
        {"layer": "base", "map_lab": "Far", "geom": [[rectangle(20, 20, 21, 21)]]},
    )


@pytest.mark.parametrize("variant", ["as drawn", "reversed", "cropped twice"])
def test_crop_to_bbox(spark, variant):
    transform = reversed_with_repeats if variant == "reversed" else lambda shape: shape
    bbox = record(xmin=F.lit(0.0), ymin=F.lit(0.0), xmax=F.lit(10.0), ymax=F.lit(10.0))
    shapes = features(
        spark,
        *[
            {"map_lab": name, "geom": transform(shape)}
            for name, (shape, _) in CROP_CASES.items()
        ],
    )
    if variant == "cropped twice":
        shapes = crop_to_bbox(shapes, bbox).drop("area", "x", "y")
    extent = F.inline(F.array(clipped_shape_bbox("geom", bbox)))
    actual = crop_to_bbox(shapes, bbox).select("map_lab", "area", "x", "y", extent)
    assert_same_rows(
        actual,
        [
            (name, *map(float, expected))
            for name, (_, expected) in CROP_CASES.items()
            if expected
        ],
    )


def test_base_map(world, folder):
    base_map = BaseMap(
        world, MapStyle("Home", country_short_names={"The  Great Eastern Union": "GEU"})
    )
    expected = [
        ("states", 0, 16.0, 0.0, 0.0, 4.0, 4.0),
        ("counties", 1, 6.0, 1.0, 2.0, 4.0, 4.0),
        ("base", 2, 15.0, 0.0, 0.0, 4.0, 4.0),
        ("base", 3, 2.0, 4.0, 0.0, 4.5, 4.0),
        ("base", 4, 1.875, 0.0, 4.0, 4.0, 4.5),
        ("disputed", 4, 1.875, 0.0, 4.0, 4.0, 4.5),
        ("frame", None, 20.25, 0.0, 0.0, 4.5, 4.5),
    ]
    layers = base_map.publish_layers(folder)
    assert_same_rows(
        layers.select("map_layer", "feature_id", "area", *BOX_SIDES), expected
    )
    recomputed = measure_areas(
        layers.selectExpr("feature_id", "map_layer AS layer", "geom")
    )
    assert_same_rows(
        recomputed.select("layer", "feature_id", "area", *BOX_SIDES), expected
    )
    assert_same_rows(
        folder.spark.read.parquet(str(folder / "scale_bar_anchor")), [(1.0, 1.9)]
    )

    labels = base_map.neighbour_labels().select("lab_wrap", "short_name", "x", "y")
    expected = [
        ("The Great Eastern\nUnion", "GEU", 4.25, 2.0),
        ("Unnamed", "Unnamed", 1.877778, 4.244444),
    ]
    assert_same_rows(labels, expected, tolerance=1e-6)


def test_base_map_without_states_omits_countries_and_frame(world):
    assert_same_rows(
        BaseMap(world.filter("layer <> 'states'")).layers().select("map_layer"),
        [("counties",)],
    )


def test_crop_to_sheets_reports_area_share_per_feature(world):
    expected = [(0, 1, 1.0), (0, 2, 1.0), (0, 3, 2 / 24), (0, 4, 1.875 / 8)]
    assert_same_rows(
        crop_to_sheets(world).select("sheet_id", "feature_id", "share"), expected
    )


def test_point_in_polygon_includes_boundaries_and_excludes_holes(spark):
    shapes = features(
        spark,
        {"geom": SQUARE_WITH_LAKE},
        {"geom": [[ring((4, 0), (8, 2), (4, 4))]]},
        {"geom": None},
    )
    expected = {
        (3, 3): 0,
        (0, 0): 0,
        (1, 1.5): 0,
        (0.5, 1): 0,
        (4, 2): 0,
        (5, 2): 1,
        (6, 1): 1,
        (8, 2): 1,
    }
    uncovered = [(1.5, 1.5), (-1, 0), (7, 0.5), (5, 4)]
    actual = covering_features(
        create_small_dataframe(spark, [*expected, *uncovered], "x double, y double"),
        shapes,
    )
    assert {(x, y): feature_id for x, y, feature_id in actual.collect()} == expected


def test_shared_borders_exclude_corner_only_contact(spark, either_limits):
    enclave = rectangle(1, 1, 2, 2)[::-1]
    adjacent = rectangle(4, 0, 5, 4)
    diagonal = rectangle(-1, -1, 0, 0)
    shapes = features(
        spark,
        *[
            {"geom": shape}
            for shape in (SQUARE_WITH_LAKE, [[enclave]], [[adjacent]], [[diagonal]])
        ],
    )
    assert_same_rows(
        shared_borders(shapes), [(0, 1, 4, 4.0, True), (0, 2, 1, 4.0, True)]
    )


def test_missing_pillar_column_raises_schema_error(spark, sample_dir):
    with pytest.raises(SchemaError, match="resilience"):
        pillar_unpivot(
            read_published_scores(spark, sample_dir).drop("resilience"), ALL_SCALES
        )


def test_every_listing_is_placed_or_quarantined(spark, rough_dir, folder):
    markets = market_points(spark, rough_dir, str(folder))
    layer, unplaced = (
        spark.read.parquet(str(folder / name))
        for name in ("market_points", "unplaced_listings")
    )
    assert_same_rows(
        layer.select("point.*", "srid"),
        markets.dropna(subset="x").selectExpr("x", "y", "4326"),
    )
    assert_same_rows(
        unplaced,
        read_locations(spark, rough_dir).filter(
            "(abs(x) <= 180 AND abs(y) <= 90) IS NOT TRUE"
        ),
    )


def test_interrupted_run_resumes_at_first_incomplete_stage(
    spark, sample_dir, folder, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BaseMap, "publish_labels", raise_interrupted)
        survey_to_map_tables(spark, sample_dir, str(folder))
    score_files = (folder / "scores").names()

    assert_matches_sql(
        survey_to_map_tables(spark, sample_dir, str(folder)),
        SURVEY_TO_MAP_TABLES,
        sample_dir,
    )
    assert (folder / "scores").names() == score_files
    assert (folder / "metric_points").names() == sorted(
        f"metric={name}" for name in ALL_SCALES
    )


def test_all_inputs_are_validated_before_any_write(spark, sample_dir, folder, tmp_path):
    for name in ("interviews", "market_locations", "label_rules"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")
    features(spark).drop("geom").write.parquet(str(tmp_path / "boundaries.parquet"))
    with pytest.raises(SchemaError, match="geom"):
        survey_to_map_tables(spark, str(tmp_path), str(folder))
    assert not folder.exists()
