"""Tests for sources and sinks: CSV, GeoJSON, output tables and the checkpoint directory."""

from __future__ import annotations

import json
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketgauge.runtime import workspace
from marketgauge.runtime.workspace import create_small_dataframe
from marketgauge.schemas import (
    INTERVIEWS_SCHEMA,
    MARKET_SCORES_SCHEMA,
    PILLARS,
    SchemaError,
)
from marketgauge.sources.csv_files import load_locations, load_scores, rename_admin_keys
from marketgauge.sources.geojson import read_boundary_layer, write_features
from marketgauge.sources.sinks import write_scores_csv, write_table
from marketgauge.sources.tables import read_boundaries_by_layer, read_interviews
from tests.builders import ring
from tests.comparing import assert_same_rows

SCORES = [
    ("B", "c", 'say "hi", then\nleave ', 1 / 3, 2.0, 3.0, 4.0, 5.0, 1e-7),
    ("B", None, " é", None, 2.0, 3.0, 4.0, 5.0, None),
    ("a", "c", "m", 1.0, 2.0, 3.0, 4.0, 5.0, 15.0),
    (None, "c", "m", 1.0, 2.0, 3.0, 4.0, 5.0, 15.0),
]


def read_part_files(folder) -> str:
    return "".join(
        part.read_text() for part in sorted(Path(str(folder)).glob("part-*"))
    )


def test_interviews_table_matches_declared_schema(spark, sample_dir):
    assert read_interviews(spark, sample_dir).schema == INTERVIEWS_SCHEMA


def test_rename_admin_keys_allows_swaps_and_rejects_duplicate_columns(spark):
    df = create_small_dataframe(
        spark, [], "Region string, state string, county string, other string"
    )
    assert rename_admin_keys(df, ["region", "state", "county"]).columns == [
        "state",
        "county",
        "location",
        "other",
    ]
    with pytest.raises(SchemaError, match="other columns named state"):
        rename_admin_keys(df, ["region", "county", "other"])


def test_scores_csv_sorts_nulls_last_and_round_trips(spark, folder):
    write_scores_csv(
        create_small_dataframe(spark, SCORES[::-1], MARKET_SCORES_SCHEMA),
        folder,
        "scores",
    )
    lines = read_part_files(folder / "scores").splitlines()
    assert lines[0] == ",".join(MARKET_SCORES_SCHEMA.names)
    assert [line[:5] for line in lines[1:]] == [
        'B,c,"',
        "leave",
        "B,NA,",
        "a,c,m",
        "NA,c,",
    ]
    assert_same_rows(load_scores(spark, str(folder / "scores")), SCORES)


def test_legacy_scores_and_locations_are_read_by_column_name(spark, tmp_path):
    header = [
        "adm1",
        "adm2",
        "adm3",
        "old_score",
        *(f"old_{pillar}_pillar_score" for pillar in reversed(PILLARS)),
    ]
    (tmp_path / "scores.csv").write_text(
        ",".join(header) + '\n"S","C","M",NA,5,4,3,2,1\n'
    )
    (tmp_path / "markets.csv").write_text("Y,X,state,county,location\n2.5,NA,S,C,M\n")
    assert_same_rows(
        load_scores(spark, str(tmp_path / "scores.csv")),
        [("S", "C", "M", 1.0, 2.0, 3.0, 4.0, 5.0, None)],
    )
    assert_same_rows(
        load_locations(spark, str(tmp_path / "markets.csv")),
        [("S", "C", "M", None, 2.5)],
    )


def test_write_table_overwrites_on_rerun_and_preserves_output_on_failure(spark, folder):
    write_table(spark.range(3), folder, "table")
    assert write_table(spark.range(2), folder, "table").count() == 2
    with pytest.raises(PySparkException):
        write_table(
            spark.range(1).select(F.raise_error("stopped").cast("long").alias("id")),
            folder,
            "table",
        )
    assert folder.names() == ["table"]
    assert spark.read.parquet(str(folder / "table")).count() == 2
    assert spark.read.parquet(str(folder / "_replaced" / "*")).count() == 3


def test_partitioned_scores_csv_is_sorted_within_partitions_and_fully_overwritten(
    spark, folder
):
    def write_partitioned_scores(*rows):
        scores_df = create_small_dataframe(
            spark, rows, "upload_id int, location string"
        )
        write_scores_csv(
            scores_df, folder, "scores", keys=["location"], split_by="upload_id"
        )

    write_partitioned_scores((1, "old"), (2, "stale"))
    write_partitioned_scores((1, None), (1, "b"), (1, "a"))
    assert [
        line
        for line in read_part_files(folder / "scores/upload_id=1").split()
        if line != "location"
    ] == ["a", "b", "NA"]
    assert (folder / "scores").names() == ["upload_id=1"]


def test_boundaries_round_trip_through_geojson(spark, sample_dir, folder):
    layer_df = read_boundaries_by_layer(spark, sample_dir, "base")
    write_features(layer_df, folder, "base")
    assert_same_rows(read_boundary_layer(spark, str(folder / "base"), "base"), layer_df)


def test_read_boundary_layer_accepts_polygons_without_ids(spark, tmp_path):
    polygon = {
        "type": "Polygon",
        "coordinates": [[[0, 0, 9], [1.5, 0, 9], [0, 1, 9], [0, 0, 9]]],
    }
    features = [
        {"type": "Feature", "properties": {"map_lab": name}, "geometry": polygon}
        for name in "AB"
    ]
    (tmp_path / "layer.geojsonl").write_text("\n".join(map(json.dumps, features)))
    layer_df = read_boundary_layer(spark, str(tmp_path / "layer.geojsonl"), "base")
    triangle = [[ring((0.0, 0.0), (1.5, 0.0), (0.0, 1.0))]]
    assert_same_rows(
        layer_df.select("map_lab", "geom"), [("A", triangle), ("B", triangle)]
    )
    assert layer_df.select("feature_id").dropna().distinct().count() == 2


def test_scratch_tables_deletes_only_its_own_files_on_exit(spark):
    checkpointed_df = workspace.save_step(spark.range(3))
    with workspace.scratch_tables(spark) as save:
        files = [
            Path(uri.removeprefix("file://"))
            for uri in save(checkpointed_df).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert checkpointed_df.count() == 3 and not any(file.exists() for file in files)


def test_loop_tables_retains_only_latest_table(spark):
    def exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    with workspace.loop_tables(spark) as save:
        first_df = save(spark.range(3))
        second_df = save(first_df.filter("id > 0"))
        assert second_df.count() == 2 and not exists(first_df)
    assert not exists(second_df)


def test_overlapping_writes_restore_shuffle_cleanup_config(spark):
    original_value = spark.conf.get(workspace.SHUFFLE_CLEANUP_KEY)
    cleanup_override = workspace._ShuffleCleanupOverride()
    with ExitStack() as second_write:
        with cleanup_override.during_write(spark):
            second_write.enter_context(cleanup_override.during_write(spark))
        assert spark.conf.get(workspace.SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(workspace.SHUFFLE_CLEANUP_KEY) == original_value == "false"


def test_checkpoint_folder_is_read_from_session_config():
    def make_mock_session(checkpoint_dir):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=configured_dirs.append,
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    configured_dirs = []
    assert (
        str(workspace.get_checkpoint_folder(make_mock_session("hdfs:///shared")))
        == "hdfs:///shared"
    )
    assert configured_dirs == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(make_mock_session(None))


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="small table"):
        workspace.collect_bounded(
            spark.range(workspace.MAX_COLLECTED_ROWS + 1), "the rules"
        )
