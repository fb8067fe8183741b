"""End-to-end CLI tests, from input files to map layers."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketgauge.catalog import JOBS
from marketgauge.cli import main
from marketgauge.method.standard import RESILIENCE_SUPPLIER_DIVERSITY
from marketgauge.schemas import MARKET_KEYS, MARKET_SCORES_SCHEMA
from marketgauge.sources.geojson import write_features
from marketgauge.sources.tables import read_boundaries_by_layer
from marketgauge.sources.uploads import UploadStore
from marketgauge.streaming.monitoring import DailyIntake
from tests.builders import make_interview, write_rows


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_exports_geojson_from_survey_and_boundary_files(
    spark, sample_dir, folder, tmp_path
):
    output_args = ["--output", str(folder)]
    (tmp_path / "method.json").write_text(
        json.dumps({"pillars": {"resilience": {"fixed_points": 21}}})
    )
    main(
        [
            "score",
            f"{sample_dir}/interviews.parquet",
            "--method",
            str(tmp_path / "method.json"),
            *output_args,
        ]
    )
    for layer in ("base", "states", "counties"):
        write_features(
            read_boundaries_by_layer(spark, sample_dir, layer), folder / "gis", layer
        )
        main(["boundaries", str(folder / "gis" / layer), layer, *output_args])
    input_args = [
        str(folder / "market_scores"),
        f"{sample_dir}/market_locations.parquet",
    ]
    optional_args = [
        "--boundaries",
        str(folder / "boundaries"),
        "--label-rules",
        f"{sample_dir}/label_rules.parquet",
    ]
    main(["maps", *input_args, *optional_args, *output_args])

    layers = [
        "base_map",
        "neighbour_labels",
        "overall_map",
        "pillar_maps",
        "scale_bar_boxes",
        "scale_bar_marks",
    ]
    assert (folder / "geojson").names() == layers
    part_files = Path(f"{folder}/geojson/pillar_maps").glob("part-*")
    points = [
        json.loads(line)
        for file in part_files
        for line in file.read_text().splitlines()
    ]
    assert {point["geometry"]["type"] for point in points if point["geometry"]} == {
        "Point"
    }
    resilience = [
        point["properties"]
        for point in points
        if point["properties"]["pillar"] == "resilience"
    ]
    assert resilience and all(
        props["score"] is None or props["fill_pos"] <= 1 for props in resilience
    )


def test_non_numeric_value_exits_with_clear_error(spark, folder, tmp_path):
    (tmp_path / "scores.csv").write_text(
        ",".join(MARKET_SCORES_SCHEMA.names) + "\nS,C,M,1,2,3,4,5,high\n"
    )
    (tmp_path / "markets.csv").write_text("state,county,location,x,y\n")
    with pytest.raises(
        SystemExit, match="scores.csv: total_score should be a number, but is high"
    ):
        main(
            [
                "maps",
                f"{tmp_path}/scores.csv",
                f"{tmp_path}/markets.csv",
                "--output",
                str(folder),
            ]
        )


def test_missing_survey_columns_exit_with_clear_error(spark, sample_dir, folder):
    with pytest.raises(SystemExit, match="lacks the columns: region"):
        main(
            [
                "score",
                f"{sample_dir}/interviews.parquet",
                "--keys",
                "region",
                *MARKET_KEYS[1:],
                "--output",
                str(folder),
            ]
        )


def test_uploads_loads_valid_files_and_reports_rejected_files(spark, folder, tmp_path):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "good.csv").write_text(
        "adm1,adm2,adm3,oil_price_unit_ssp,oil_stock_current\nS,C,M,5,1\n"
    )
    (input_dir / "bad.csv").write_text("name,age\nS,5\n")
    main(["uploads", str(input_dir), "--output", str(folder)])
    assert (
        UploadStore(folder / "uploads").read("survey").first().oil_price_unit_ssp == 5
    )
    rejected_df, files_df = (
        spark.read.parquet(str(folder / name))
        for name in ("rejected_files", "upload_files")
    )
    assert [
        Path(row.file).name for row in rejected_df.join(files_df, "upload_id").collect()
    ] == ["bad.csv"]


def test_run_writes_job_result(spark, sample_dir, folder):
    main(["run", "access_roads", sample_dir, "--output", str(folder)])
    assert spark.read.parquet(str(folder / "results/access_roads")).count() > 0


def test_stream_processes_all_available_files(spark, folder, tmp_path):
    for interview_id in range(2):
        write_rows(
            tmp_path / "inbox" / "interviews" / f"{interview_id}.parquet",
            [make_interview(interview_id)],
        )
    main(
        [
            "stream",
            "stream_daily_intake",
            str(tmp_path / "inbox"),
            "--max-files",
            "1",
            "--output",
            str(folder),
        ]
    )
    assert DailyIntake(folder).result().first().n_new == 2
