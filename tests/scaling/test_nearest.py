from __future__ import annotations

import random
from functools import partial

from marketgauge.operators.nearest import nearest_points
from marketgauge.runtime.limits import MAX_BROADCAST_BYTES
from marketgauge.runtime.workspace import create_small_dataframe
from tests.conftest import session_settings

POINTS_SCHEMA = "k int, x double, y double"


def test_distant_dense_cluster_adds_little_shuffle_overhead(spark, record):
    rng = random.Random(1)

    def make_random_points(n: int, offset: float, width: float) -> list[tuple]:
        return [
            (1, offset + rng.random() * width, offset + rng.random() * width)
            for _ in range(n)
        ]

    origins = create_small_dataframe(
        spark, make_random_points(3_000, 1, 7), POINTS_SCHEMA
    )
    sparse_targets = make_random_points(3_000, 1, 9)
    with session_settings(spark, {MAX_BROADCAST_BYTES.setting: 100_000}):
        (baseline_rows, baseline_run), (skewed_rows, skewed_run) = (
            record(
                partial(
                    nearest_points,
                    origins,
                    create_small_dataframe(spark, targets, POINTS_SCHEMA),
                    ["k"],
                    3,
                )
            )
            for targets in (
                sparse_targets,
                sparse_targets + make_random_points(100, 9.9, 1e-3),
            )
        )
    assert len(baseline_rows) == 9_000 and sorted(baseline_rows) == sorted(skewed_rows)
    assert skewed_run.shuffled("Records") < 1.3 * baseline_run.shuffled("Records")


def test_distinguishes_targets_below_finest_grid_resolution(spark, tight_limits):
    targets = create_small_dataframe(
        spark, [(1, step * 1e-11, 0.0) for step in range(1, 12)], POINTS_SCHEMA
    )
    nearest_df = nearest_points(
        create_small_dataframe(spark, [(1, 0.0, 0.0), (2, 0.0, 0.0)], POINTS_SCHEMA),
        targets,
        ["k"],
        2,
    )
    assert sorted((row.k, row.to_x) for row in nearest_df.collect()) == [
        (1, 1e-11),
        (1, 2e-11),
    ]
