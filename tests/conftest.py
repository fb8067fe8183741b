from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from marketgauge.runtime import limits
from marketgauge.runtime.files import Folder
from marketgauge.runtime.session import build_session
from tests.builders import write_dirty_copy

TIGHT_LIMITS = {
    limits.MAX_GROUP_ROWS.setting: 12,
    limits.MAX_BROADCAST_BYTES.setting: 10,
    limits.MAX_TILE_ROWS.setting: 3,
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the sample tables, injecting nulls, NaNs, duplicates and key skew.

    One market and one enumerator account for a third of the interviews.
    """
    return write_dirty_copy(sample_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def folder(spark: SparkSession, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size limits so that small tables exercise the code paths for oversized groups."""
    with session_settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=["usual limits", "tight limits"])
def either_limits(request: pytest.FixtureRequest) -> None:
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")
