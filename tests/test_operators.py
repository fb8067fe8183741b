"""Test each operator against a brute-force Python reference, using random rows with hot keys, ties and nulls."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import group_median, group_mode, group_mode_count
from marketgauge.operators import joins, kmeans
from marketgauge.operators.counting import exact_quantiles, value_band
from marketgauge.operators.fixed_effects import fit_unit_effects
from marketgauge.operators.fuzzy import edit_distance_join
from marketgauge.operators.graph import symmetrise_edges, connected_components
from marketgauge.operators.kmeans import fit_centroids
from marketgauge.operators.laplacian import impute_from_neighbours
from marketgauge.operators.nearest import nearest_points
from marketgauge.operators.running import (
    counts_below,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from marketgauge.operators.spatial import overlap_join
from marketgauge.operators.summaries import Measure, summarise
from marketgauge.runtime.workspace import create_small_dataframe
from tests.builders import evaluate_expression
from tests.comparing import assert_same_rows

EDGE_CASE_NUMBERS = [
    -1e300,
    -99.0,
    -1e-300,
    -0.0,
    0.0,
    5e-324,
    1.0,
    1.0000001,
    1.0000002,
    2.0,
    1e300,
]


@pytest.fixture
def draw() -> random.Random:
    return random.Random(3)


def generate_skewed_key(rng: random.Random) -> str | None:
    return rng.choice(["hot"] * 20 + [None] * 6 + [f"k{i}" for i in range(30)])


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return groups


def known(values) -> list:
    return [value for value in values if value is not None]


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def test_value_band_is_monotonic(spark, draw):
    values = sorted(
        [
            -math.inf,
            math.inf,
            *EDGE_CASE_NUMBERS,
            *(draw.uniform(-3, 3) for _ in range(2000)),
        ]
    )
    bands = evaluate_expression(spark, value_band("v"), values, "double")
    assert bands == sorted(bands)
    assert max(Counter(bands).values()) < 10


def test_exact_quantiles(spark, draw):
    rows = [
        (
            generate_skewed_key(draw),
            draw.choice([None, draw.random(), *EDGE_CASE_NUMBERS]),
        )
        for _ in range(500)
    ]
    quantiles = {"low": 0, "q1": 0.25, "median": 0.5, "p90": 0.9, "high": 1}
    groups = {
        key: known(value for value, in values)
        for key, values in group_by_key(rows).items()
    }
    expected = [
        (key, len(v), *np.quantile(v, list(quantiles.values())).tolist())
        for key, v in groups.items()
        if v
    ]
    assert_same_rows(
        exact_quantiles(
            create_small_dataframe(spark, rows, "k string, v double"),
            ["k"],
            "v",
            quantiles,
        ),
        expected,
    )


def test_summarise_computes_medians_modes_and_counts(spark, draw, either_limits):
    letters = [None, *"aBé"]
    rows = [
        (
            generate_skewed_key(draw),
            draw.choice([None, 1.0, draw.random()]),
            draw.choice(letters),
        )
        for _ in range(300)
    ]
    df = create_small_dataframe(spark, rows, "k string, number double, text string")
    null_col = F.lit(None).cast("double")
    measures = {
        "medians": Measure(group_median, ["number", null_col]),
        "empty": Measure(group_median, [null_col]),
        "mode": Measure(group_mode, "text"),
        "mode_count": Measure(group_mode_count, "text"),
        "n_numbers": Measure(F.count, "number"),
    }
    expected = []
    for key, values in group_by_key(rows).items():
        numbers, texts = map(known, zip(*values))
        mode = min(statistics.multimode(texts), default=None)
        median = statistics.median(numbers) if numbers else None
        expected.append(
            (
                key,
                len(values),
                [median, None],
                [None],
                mode,
                texts.count(mode) or None,
                len(numbers),
            )
        )
    assert_same_rows(summarise(df, ["k"], measures), expected)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_is_null_safe_and_returns_all_matches(
    spark, draw, either_limits, how
):
    facts = [(generate_skewed_key(draw), row_id) for row_id in range(200)]
    lookup = [("hot", "a"), ("hot", "b"), (None, "c"), ("k1", "d"), ("unused", "e")]
    unmatched = [[None]] if how == "left" else []
    expected = [
        (key, row_id, *match)
        for key, row_id in facts
        for match in group_by_key(lookup).get(key, unmatched)
    ]
    dfs = create_small_dataframe(
        spark, facts, "k string, id int"
    ), create_small_dataframe(spark, lookup, "k string, label string")
    assert_same_rows(
        joins.lookup_join(*dfs, ["k"], spread_by=["id"], how=how), expected
    )


def test_left_join_to_skewed_table_keeps_unmatched_rows_once(
    spark, draw, either_limits
):
    left = [("hot", "a"), ("hot", "b"), (None, "c"), ("k1", "d"), ("unmatched", "e")]
    right = [(generate_skewed_key(draw), i % 7) for i in range(200)]
    expected = [
        (*row, *match)
        for row in left
        for match in group_by_key(right).get(row[0], [[None]])
    ]
    dfs = create_small_dataframe(
        spark, left, "k string, label string"
    ), create_small_dataframe(spark, right, "k string, id int")
    assert_same_rows(joins.left_join_to_many(*dfs, ["k"], spread_by=["id"]), expected)


@pytest.mark.parametrize("n_large", [2, joins.MAX_LISTED_GROUPS + 1])
def test_split_by_group_size_handles_any_number_of_large_groups(spark, n_large):
    large_rows = [(key,) for key in range(n_large) for _ in range(3)]
    small_rows = [(-1,), (-1,), (None,)]
    small_df, large_df = joins.split_by_group_size(
        create_small_dataframe(spark, large_rows + small_rows, "k int"), ["k"], 2, ["k"]
    )
    assert_same_rows(small_df, small_rows)
    assert_same_rows(large_df, [(*row, 3) for row in large_rows])


def test_running_aggregates(spark, draw):
    rows = [
        (generate_skewed_key(draw), position, draw.choice([None, *range(50)]))
        for position in range(300)
    ]
    aggregates = {"sum": sum_before("v"), "max": max_before("v"), "min": min_after("v")}
    df = create_small_dataframe(spark, rows, "k string, place int, v int")
    expected = []
    for key, position, value in rows:
        before = known(v for k, p, v in rows if k == key and p < position)
        after = known(v for k, p, v in rows if k == key and p > position)
        expected.append(
            (
                key,
                position,
                value,
                sum(before),
                max(before, default=None),
                min(after, default=None),
            )
        )
    assert_same_rows(
        with_running_aggregates(
            df, ["k"], ["place"], F.floor(F.col("place") / 17), aggregates
        ),
        expected,
    )


@pytest.mark.parametrize("margin", [0.0, 0.5])
def test_counts_below(spark, draw, margin):
    rows = [(generate_skewed_key(draw), draw.randint(-8, 8) / 4) for _ in range(300)]
    expected = {
        (key, value, sum(k == key and v < value - margin for k, v in rows))
        for key, value in rows
    }
    df = create_small_dataframe(spark, rows, "k string, v double")
    assert_same_rows(counts_below(df, ["k"], "v", "below", margin), expected)


def test_edit_distance_join_finds_all_matches_at_any_string_length(spark, draw):
    def apply_random_edits(name: str) -> str:
        for _ in range(draw.randint(0, 3)):
            index = draw.randint(0, len(name))
            name = (
                name[:index]
                + draw.choice(["", "a", "😀"])
                + name[index + draw.randint(0, 1) :]
            )
        return name

    def levenshtein(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            prev_row, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(
                    min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y))
                )
        return row[-1]

    reference_names = {
        "".join(draw.choices("abé😀", k=length))
        for length in [0, 1, 2, 3, 6, 30, 31, 32, 33, 34, 35, 70] * 2
    }
    input_names = {apply_random_edits(name) for name in sorted(reference_names) * 5}
    expected = [
        (1, a, b, n)
        for a, b in product(input_names, reference_names)
        if (n := levenshtein(a, b)) <= 2
    ]
    join_inputs = [
        [(1, name) for name in [*names, None]]
        for names in (input_names, reference_names)
    ]
    dfs = [
        create_small_dataframe(spark, rows, "k int, name string")
        for rows in join_inputs
    ]
    assert_same_rows(edit_distance_join(*dfs, ["k"], 2), expected)


def test_nearest_points_handles_clusters_antimeridian_and_pole(
    spark, draw, either_limits
):
    def generate_point() -> tuple[float, float]:
        x, y, width = draw.choice(
            [(30, 5, 1e-4), (30, 5, 2), (180, -20, 1), (0, 89, 1), (0, 0, 90)]
        )
        return (
            x + draw.uniform(-width, width) * 2 + 180
        ) % 360 - 180, y + draw.uniform(-width, width)

    def haversine_km(a, b) -> float:
        x1, y1, x2, y2 = map(math.radians, (*a, *b))
        term = (
            math.sin((y2 - y1) / 2) ** 2
            + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
        )
        return 2 * 6371.0088 * math.asin(math.sqrt(term))

    origins = [(draw.choice([1, 1, 1, None, 3]), *generate_point()) for _ in range(120)]
    targets = [(1, *generate_point()) for _ in range(600)] + [
        (None, -170.0, -60.0),
        (None, 180.0, 90.0),
    ]
    expected = [
        (key, *origin, *target, haversine_km(origin, target))
        for key, *origin in origins
        for target in sorted(
            group_by_key(targets)[key], key=lambda target: haversine_km(origin, target)
        )[:3]
    ]
    dfs = [
        create_small_dataframe(spark, rows * 2, "k int, x double, y double")
        for rows in (origins, targets)
    ]
    assert_same_rows(nearest_points(*dfs, ["k"], 3), expected)


def test_overlap_join_returns_each_pair_once_for_any_box_size(spark, draw):
    def generate_boxes() -> list[tuple]:
        corners = [
            (draw.randint(-40, 40) / 4, draw.randint(-40, 40) / 4) for _ in range(80)
        ]
        sizes = [0, 0, 0.25, 1, 3, 30]
        return [
            (n, (x, y, x + draw.choice(sizes), y + draw.choice(sizes)))
            for n, (x, y) in enumerate(corners)
        ]

    left, right = generate_boxes(), generate_boxes()
    expected = [
        (i, j)
        for (i, a), (j, b) in product(left, right)
        if all(a[n] <= b[n + 2] and b[n] <= a[n + 2] for n in (0, 1))
    ]
    bbox_type = "struct<xmin: double, ymin: double, xmax: double, ymax: double>"
    dfs = create_small_dataframe(
        spark, left, f"i int, a {bbox_type}"
    ), create_small_dataframe(spark, right, f"j int, b {bbox_type}")
    assert_same_rows(overlap_join(*dfs, "a", "b").select("i", "j"), expected)


def test_connected_components_handles_chain_star_and_isolated_nodes(spark, draw):
    nodes = draw.sample(range(1000), 300)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[151], leaf) for leaf in nodes[151:220]),
    ]
    edges += [tuple(draw.sample(nodes[220:], 2)) for _ in range(30)]
    dfs = create_small_dataframe(
        spark, [(n,) for n in nodes], "node long"
    ), create_small_dataframe(spark, edges, "node long, other long")
    components = group_by_key(
        connected_components(*dfs).select("component", "node").collect()
    )
    assert {
        frozenset(node for node, in group) for group in components.values()
    } == find_connected_components(nodes, edges)


def test_missing_values_are_imputed_with_neighbour_mean(spark, either_limits):
    values = {0: 10.0, 5: 60.0, 30: 1.0, 32: 3.0}
    chain = zip(range(5), range(1, 6))
    star = product([2], range(10, 24))
    short_chain = [(30, 31), (31, 32)]
    isolated_edge = (40, 41)
    edges = [*chain, *star, *short_chain, isolated_edge]
    nodes = [
        (node, values.get(node))
        for node in {50, *(node for edge in edges for node in edge)}
    ]
    expected = [(node, min(node, 5 - node), 10.0 + 10 * node) for node in range(6)]
    expected += [(leaf, 3, 30.0) for leaf in range(10, 24)]
    expected += [
        (30, 0, 1.0),
        (31, 1, 2.0),
        (32, 0, 3.0),
        (40, None, None),
        (41, None, None),
        (50, None, None),
    ]
    edges_df = symmetrise_edges(
        create_small_dataframe(spark, edges, "node bigint, other bigint")
    )
    assert_same_rows(
        impute_from_neighbours(
            create_small_dataframe(spark, nodes, "node bigint, value double"), edges_df
        ),
        expected,
    )


def test_unit_effects_match_least_squares_centred_per_group(spark, draw):
    panel = {0: [0, 1], 1: [0, 1, 2], 2: [2], 3: [3, 4], 4: [3, 4], 5: [5]}
    groups = [[0, 1, 2], [3, 4], [5]]
    rows = [
        (unit, occasions, [draw.gauss(unit, 1) for _ in occasions])
        for unit, occasions in panel.items()
    ]
    design = [
        [float(n in (unit, 6 + t)) for n in range(12)]
        for unit, occasions in panel.items()
        for t in occasions
    ]
    coefs = np.linalg.lstsq(
        np.array(design), [value for *_, values in rows for value in values]
    )[0]
    expected = [
        (unit, len(panel[unit]), float(coefs[unit] - coefs[group].mean()))
        for group in groups
        for unit in group
    ]
    units = create_small_dataframe(
        spark, rows, "unit int, occasions array<int>, values array<double>"
    )
    assert_same_rows(fit_unit_effects(units, n_occasions=7), expected)


@pytest.mark.parametrize("n_distinct", [2, 5])
def test_kmeans_finds_one_centroid_per_distinct_point_despite_duplicates(
    spark, n_distinct
):
    distinct = [(i / 8, 1 - i / 8) for i in range(n_distinct)]
    points = create_small_dataframe(
        spark, distinct + distinct[:1] * 50, "a double, b double"
    )
    assert_same_rows(fit_centroids(points, ["a", "b"], k=5), distinct)


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="not settled"):
        fit_centroids(spark.range(40).selectExpr("pow(1.3, id) AS a"), ["a"], k=3)
