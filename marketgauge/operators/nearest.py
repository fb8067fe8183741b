"""Exact k-nearest-neighbour search on the sphere, at any distance, by branch and bound over a hierarchical grid.

Each search starts from the root cell, which holds all targets, and repeatedly expands dense cells into their
non-empty subcells. A cell is pruned once enough targets are guaranteed to be nearer than anything in it. Only a few
cells per search survive each level, regardless of point density. A cell with few targets is a *leaf* and is not
subdivided, so one dense area does not force every search down to its grid resolution.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import row_count
from marketgauge.functions.columns import bind, alias_columns, record, row_sum
from marketgauge.functions.sphere import great_circle_km, unit_vector
from marketgauge.operators.joins import lookup_join, salted_join
from marketgauge.runtime.limits import (
    MAX_BROADCAST_BYTES,
    MAX_TILE_ROWS,
    estimate_sort_partitions,
)
from marketgauge.runtime.workspace import loop_tables, materialize, save_step

AXES = ("u", "v", "w")
# The finest grid has 2 ** 36 cells along each axis; each level splits a cell into at most 4 by 4 subcells.
GRID_BITS = 36
STEP_BITS = 2
# Allows for rounding error in the bounds, which are chord distances on the unit sphere; this is about 6 mm.
DISTANCE_TOLERANCE = 1e-9
CELL_ROW_BYTES = 256
# The candidate cells of one search at one level take about as much space as this many interview rows.
SEARCH_WEIGHT = 16


def nearest_points(
    origins: DataFrame, targets: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Find the ``k`` nearest distinct targets with matching keys for each distinct origin, including ties.

    Both DataFrames must contain the keys and valid coordinates ``x``, ``y``. Returns the keys, ``x``, ``y``,
    ``to_x``, ``to_y`` and ``distance_km``.
    """
    targets = _with_unit_vectors(targets, keys).withColumns(
        {"column": _grid_index("x", 180), "row": _grid_index("y", 90)}
    )
    targets = materialize(targets)
    # Spark cannot reuse a partitioning by doubles, so partition by a hash of the origin to co-locate each search.
    search_keys = ["origin", "group", "x", "y"]
    origins = materialize(
        _with_unit_vectors(origins, keys).withColumn(
            "origin", F.xxhash64(*search_keys[1:])
        )
    )
    n_partitions = estimate_sort_partitions(origins, SEARCH_WEIGHT)
    infinity = F.lit(float("inf"))
    root = {
        "cell": _cell(0),
        "n": F.lit(0),
        "nearest": F.lit(0.0),
        "furthest": infinity,
        "reach": infinity,
    }
    frontier = origins.withColumns(root).repartition(n_partitions, "origin")

    levels, leaves = _build_grid_hierarchy(targets)
    with loop_tables(origins.sparkSession) as save:
        for cells, n_cells in levels:
            parents = frontier.withColumnRenamed("cell", "parent")
            if n_cells * CELL_ROW_BYTES <= MAX_BROADCAST_BYTES.of(cells):
                candidates = _subcells_within_radius(
                    parents.join(F.broadcast(cells), ["group", "parent"], "left"),
                    search_keys,
                )
            else:
                subcells = salted_join(
                    save(parents), cells, ["group", "parent"], ["origin"], merge=True
                )
                candidates = _subcells_within_radius(subcells, search_keys).repartition(
                    n_partitions, "origin"
                )
            frontier = _prune_candidates(candidates, search_keys, k)
        frontier = save_step(frontier.select(*search_keys, "cell"))

    neighbours = lookup_join(frontier, leaves, ["group", "cell"], ["origin"], "inner")
    neighbours = neighbours.select(*search_keys, F.inline(_nearest_in_leaf(k)))
    neighbours = neighbours.withColumn(
        "rank", F.rank().over(Window.partitionBy(*search_keys).orderBy("distance_km"))
    )
    return neighbours.filter(F.col("rank") <= k).select(
        "group.*", "x", "y", "to_x", "to_y", "distance_km"
    )


def _with_unit_vectors(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    distinct_points = points.select(F.struct(*keys).alias("group"), "x", "y").distinct()
    return distinct_points.withColumns(dict(zip(AXES, unit_vector())))


def _grid_index(coordinate: str, offset: float) -> Column:
    return F.least(
        F.floor((F.col(coordinate) + offset) / 360 * 2.0**GRID_BITS),
        F.lit(2**GRID_BITS - 1),
    )


def _cell(bits: int) -> Column:
    """Return a target's cell in the grid with 2 ** bits cells along each axis."""
    column, row = (
        f"shiftright({axis}, {GRID_BITS - bits})" if bits else "0L"
        for axis in ("column", "row")
    )
    return F.expr(f"struct({bits} AS bits, {column} AS column, {row} AS row)")


def _build_grid_hierarchy(
    targets: DataFrame,
) -> tuple[list[tuple[DataFrame, int]], DataFrame]:
    """Return the cells and cell count of each level, and the leaves with their targets in ``points`` arrays.

    Starts at a resolution where no group spans more than a few cells, and subdivides only dense cells.
    """
    spans = targets.groupBy("group").agg(
        F.expr("greatest(max(column) - min(column), max(row) - min(row)) AS span")
    )
    max_span = spans.agg(F.max("span")).first()[0] or 0
    bits = min(GRID_BITS - max_span.bit_length() + STEP_BITS, GRID_BITS)
    parent_bits = 0
    leaf_size = MAX_TILE_ROWS.of(targets)
    levels = []
    leaf_targets = []
    while True:
        cells = materialize(_summarise_cells(targets, bits, parent_bits))
        n_cells, max_cell_size = cells.agg(
            row_count(), F.zeroifnull(F.max("size"))
        ).first()
        levels.append((cells, n_cells))
        binned_targets = targets.withColumn("cell", _cell(bits))
        if max_cell_size <= leaf_size:
            leaf_targets.append(binned_targets.withColumn("size", F.lit(None)))
            break
        dense_cells = cells.filter(F.col("size") > leaf_size).select(
            "group", "cell", "size"
        )
        binned_targets = save_step(
            lookup_join(binned_targets, dense_cells, ["group", "cell"], ["x", "y"])
        )
        if bits == GRID_BITS:
            leaf_targets.append(binned_targets)
            break
        leaf_targets.append(binned_targets.filter("size IS NULL"))
        targets = binned_targets.filter("size IS NOT NULL").drop("cell", "size")
        bits, parent_bits = min(bits + STEP_BITS, GRID_BITS), bits

    # Salt cells that are still dense at the finest resolution, splitting their targets across several arrays.
    salt = F.pmod(F.xxhash64("x", "y"), F.ceil(F.col("size") / leaf_size)).alias("part")
    leaves = reduce(DataFrame.unionByName, leaf_targets).groupBy("group", "cell", salt)
    return levels, save_step(
        leaves.agg(F.collect_list(F.struct("x", "y")).alias("points")).drop("part")
    )


def _summarise_cells(targets: DataFrame, bits: int, parent_bits: int) -> DataFrame:
    """Return each non-empty cell with its parent, target count and the bounding box of its targets' unit vectors."""
    bbox = {
        f"{axis}_{agg_fn.__name__}": agg_fn(axis)
        for axis in AXES
        for agg_fn in (F.min, F.max)
    }
    cells = targets.groupBy(
        "group", _cell(parent_bits).alias("parent"), _cell(bits).alias("cell")
    )
    return cells.agg(row_count().alias("size"), *alias_columns(bbox))


def _subcells_within_radius(
    subcells: DataFrame, search_keys: Sequence[str]
) -> DataFrame:
    """Return subcells within the search radius ``reach``, with distance bounds. Leaves pass through unchanged."""
    min_sq_distance = row_sum(
        F.expr(f"pow(greatest({a}_min - {a}, {a} - {a}_max, 0D), 2)") for a in AXES
    )
    max_sq_distance = row_sum(
        F.expr(f"pow(greatest({a} - {a}_min, {a}_max - {a}), 2)") for a in AXES
    )
    subcell_bounds = {
        "n": F.col("size"),
        "nearest": F.sqrt(min_sq_distance),
        "furthest": F.sqrt(max_sq_distance),
    }
    bounds = {
        name: F.when(F.isnull("size"), F.col(name)).otherwise(value)
        for name, value in subcell_bounds.items()
    }
    candidates = subcells.select(
        *search_keys,
        *AXES,
        "reach",
        F.coalesce("cell", "parent").alias("cell"),
        *alias_columns(bounds),
    )
    return candidates.filter(f"nearest <= reach + {DISTANCE_TOLERANCE}").drop("reach")


def _prune_candidates(
    candidates: DataFrame, search_keys: Sequence[str], k: int
) -> DataFrame:
    window = Window.partitionBy(*search_keys).orderBy("furthest")
    has_k_targets = (
        F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, 0)) >= k
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    radius = F.min(
        F.when(has_k_targets, F.col("furthest")).otherwise(float("inf"))
    ).over(full_window)
    return candidates.withColumn("reach", radius).filter(
        f"nearest <= reach + {DISTANCE_TOLERANCE}"
    )


def _nearest_in_leaf(k: int) -> Column:
    """Return the ``k`` entries of a leaf's ``points`` nearest to the row's origin, including ties."""

    def with_distance(point: Column) -> Column:
        return record(
            to_x=point["x"],
            to_y=point["y"],
            distance_km=great_circle_km("x", "y", point["x"], point["y"]),
        )

    def keep_k_nearest(candidates: Column) -> Column:
        kth_distance = F.array_max(
            F.slice(F.sort_array(candidates["distance_km"]), 1, k)
        )
        return bind(
            kth_distance,
            lambda limit: F.filter(
                candidates, lambda candidate: candidate["distance_km"] <= limit
            ),
        )

    return bind(F.transform("points", with_distance), keep_k_nearest)
