from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketgauge.functions import svg
from marketgauge.runtime.files import Folder
from marketgauge.sources.drawings import write_drawings
from tests.conftest import session_settings

SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}


def test_multiline_text_uses_whole_stage_codegen(spark, record):
    first_tspan = '<tspan x="1" dy="0">'
    next_tspan = '</tspan><tspan x="1" dy="1em">'
    cases = {"A&B\t<\n7": f"A&amp;B &lt;{next_tspan}7", "": "", "\n\n": next_tspan * 2}
    text = F.get(F.lit(list(cases)), F.col("id").cast("int"))
    rows, run = record(
        lambda: spark.range(len(cases) + 1).select(svg.multiline_text(text, 1, 2))
    )
    assert [row[0] for row in rows] == [
        *[
            f'<text y="2">{first_tspan}{markup}</tspan></text>'
            for markup in cases.values()
        ],
        None,
    ]
    assert "* Project" in run.plans[0]


def test_write_drawings_sorts_elements_using_requested_partition_count(
    spark, folder, record
):
    elements = spark.range(60).selectExpr(
        "id % 20 AS page", "-id AS depth", "string(id) AS markup"
    )
    _, run = record(
        lambda: write_drawings(elements, ["page"], folder, n_tasks=9) or spark.range(0)
    )
    assert run.partitions_by("page") == {9}
    assert [
        path.read_text().split() for path in Path(str(folder)).glob("page=3/*.svg")
    ] == [["43", "23", "3"]]


def read_svg_files(folder: Path) -> list[tuple[Path, bytes]]:
    return sorted(
        (file.parent.relative_to(folder), file.read_bytes())
        for file in folder.rglob("*.svg")
    )


def test_mounted_disk_write_creates_one_file_per_page_without_hadoop_commit(
    spark, folder, record
):
    elements = spark.range(60).selectExpr(
        "id % 20 AS page", "id AS depth", "string(id) AS markup"
    )
    _, run = record(
        lambda: write_drawings(elements, ["page"], folder) or spark.range(0)
    )
    assert [
        len(list(page_dir.iterdir()))
        for page_dir in Path(str(folder)).iterdir()
        if page_dir.is_dir()
    ] == [1] * 20
    assert not any("InsertIntoHadoopFsRelation" in plan for plan in run.plans)
    assert (folder / "_SUCCESS").exists()
    with pytest.raises(FileExistsError):
        write_drawings(elements, ["page"], folder)


def test_drawings_are_identical_on_mounted_and_hadoop_file_systems(spark, tmp_path):
    metric_names = F.lit(["total", "../a b%:=", "x{[1]}^\\", None])
    markup = F.when(
        F.col("id") % 11 > 0, F.format_string('<text x="%s">É &amp; 🙂</text>', "id")
    )
    elements = spark.range(300).selectExpr(
        "id", "id % 3 - 1 AS sheet", "id % 5 AS depth"
    )
    elements = elements.withColumns(
        {"metric": F.get(metric_names, (F.col("id") % 4).cast("int")), "markup": markup}
    )

    (tmp_path / "store").mkdir()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.drawings.link./store", (tmp_path / "store").as_uri()
    )
    mounted_dir = Folder(spark, f"file://{tmp_path}/my pages")
    viewfs_dir = Folder(spark, "viewfs://drawings/store/pages")
    assert (mounted_dir.mounted_path(), viewfs_dir.mounted_path()) == (
        f"{tmp_path}/my pages",
        None,
    )
    with session_settings(spark, SMALL_BATCH_CONF):
        for target in (mounted_dir, viewfs_dir):
            write_drawings(elements, ["sheet", "metric"], target)
    drawings = read_svg_files(tmp_path / "my pages")
    assert len(drawings) == 12 and drawings == read_svg_files(tmp_path / "store/pages")
