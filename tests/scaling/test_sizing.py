from __future__ import annotations

import pytest

from marketgauge.runtime.limits import MAX_TASK_ROWS
from marketgauge.runtime.sizing import (
    SCAN_PARTITIONS_KEY,
    SHUFFLE_PARTITIONS_KEY,
    sized_for,
)
from tests.conftest import session_settings


def get_task_settings(spark) -> list[str | None]:
    return [
        spark.conf.get(key, None)
        for key in (SCAN_PARTITIONS_KEY, SHUFFLE_PARTITIONS_KEY)
    ]


def test_partition_counts_scale_to_largest_input_and_are_restored_on_error(spark):
    with session_settings(spark, {MAX_TASK_ROWS.setting: 10}), pytest.raises(
        KeyError
    ), sized_for(spark.range(90)):
        with sized_for(spark.range(200)), sized_for(spark.range(1)):
            assert get_task_settings(spark) == ["20", "20"]
        assert get_task_settings(spark) == ["12", "12"]
        raise KeyError
    assert get_task_settings(spark) == [None, None]


def test_configured_partition_counts_are_never_lowered(spark):
    with session_settings(
        spark,
        {MAX_TASK_ROWS.setting: 10, SCAN_PARTITIONS_KEY: 5, SHUFFLE_PARTITIONS_KEY: 50},
    ):
        with sized_for(spark.range(90)):
            assert get_task_settings(spark) == ["12", "50"]
        assert get_task_settings(spark) == ["5", "50"]
