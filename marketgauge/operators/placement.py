"""Place labels next to their points without overlapping other labels or points.

The map is partitioned into grid cells a few labels wide and high, and the grid is four-coloured so that cells of the
same colour are never adjacent. Labels in those cells cannot collide, so all cells of a colour are filled greedily in
parallel, avoiding the labels placed for earlier colours. Unusually wide labels are placed first, on a separate
coarser grid, so that they do not increase the cell size for all other labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketgauge.operators.joins import null_safe_join, lookup_join
from marketgauge.operators.revisions import first_per_key
from marketgauge.runtime.limits import get_compute_partition_count
from marketgauge.runtime.session import register_pickle_by_value
from marketgauge.runtime.workspace import loop_tables, save_step

register_pickle_by_value(__name__)

# Candidate positions in order of preference, as offsets from the point: (widths to the left, heights below).
DIRECTIONS = {"NE": (0, 0), "NW": (1, 0), "SE": (0, 1), "SW": (1, 1)}
HIDDEN = "hidden"
# Boxes that overlap by no more than this are treated as touching, not colliding.
OVERLAP_TOLERANCE = 1e-9
# Cell size in label widths and heights; must be at least two on each axis.
CELL_SIZE_IN_LABELS = {"x": 2, "y": 6}
# The typical width is this quantile of the label widths, rounded up to a power of two.
TYPICAL_WIDTH_QUANTILE = 0.9
# In dense areas one of the first few nearby points almost always collides, so check those first to exit early.
INITIAL_SCAN_SIZE = 64

Box = tuple[float, float, float, float]


class PlacementArea(NamedTuple):
    """The area available for labels on every map: within ``bounds``, excluding the few boxes in ``taken``."""

    bounds: Box = (-np.inf, -np.inf, np.inf, np.inf)
    taken: Sequence[Box] = ()


def label_box(height: float) -> dict[str, Column]:
    """Return the bounding box of a visible label from its ``x``, ``y``, ``width`` and ``placement``."""
    left = F.col("x") - F.when(
        F.col("placement").endswith("W"), F.col("width")
    ).otherwise(0)
    bottom = F.col("y") - F.when(F.col("placement").startswith("S"), height).otherwise(
        0
    )
    return {
        "xmin": left,
        "ymin": bottom,
        "xmax": left + F.col("width"),
        "ymax": bottom + height,
    }


def place_labels(
    labels: DataFrame,
    map_keys: Sequence[str],
    id_cols: Sequence[str],
    height: float,
    area: PlacementArea = PlacementArea(),
) -> DataFrame:
    """Add a ``placement`` to labels with ``x``, ``y`` and ``width``. A label is hidden only if no position is free.

    Each distinct combination of ``map_keys`` is laid out as a separate map. ``labels`` is read twice.
    """
    # A point fits at most four labels, and a narrower label fits wherever a wider one does, so keep the four narrowest.
    candidates = first_per_key(
        labels, [*map_keys, "x", "y"], "width", *id_cols, n=len(DIRECTIONS)
    )
    with loop_tables(labels.sparkSession) as save:
        state = save(
            candidates.select(
                *map_keys, *id_cols, "x", "y", "width", F.lit(HIDDEN).alias("placement")
            )
        )
        width_classes = _width_classes(state)
        cell_keys = [*map_keys, "cell_x", "cell_y"]
        for width_range, colour in product(width_classes, product(range(2), repeat=2)):
            nearby, inactive = _assign_to_cells(state, width_range, height, colour)
            if width_range != width_classes[-1]:
                nearby = lookup_join(
                    nearby,
                    nearby.filter("own").select(*cell_keys).distinct(),
                    cell_keys,
                    id_cols,
                    "inner",
                )
            cells = nearby.repartition(
                get_compute_partition_count(state), *cell_keys
            ).groupBy(*cell_keys)
            placed = cells.applyInArrow(
                lambda cell_rows: _place_labels_in_cell(
                    cell_rows, id_cols, height, area
                ),
                state.schema,
            )
            state = save(placed.union(inactive))
        visible = save_step(
            state.filter(F.col("placement") != HIDDEN).drop("x", "y", "width")
        )
    return null_safe_join(labels, visible, [*map_keys, *id_cols], "left").fillna(
        {"placement": HIDDEN}
    )


def _width_classes(labels: DataFrame) -> list[tuple[float, float]]:
    """Return the minimum and maximum width of each width class, widest first.

    One class covers up to twice the typical width; each further class spans a factor of four.
    """
    level = F.ceil(F.log2(F.greatest("width", F.lit(OVERLAP_TOLERANCE)))).alias("level")
    levels = sorted(
        labels.groupBy(level)
        .agg(F.count("*").alias("n"), F.min("width"), F.max("width"))
        .collect()
    )
    cumulative_counts = list(accumulate(row.n for row in levels))
    typical_level = next(
        (
            row.level
            for row, count in zip(levels, cumulative_counts)
            if count >= TYPICAL_WIDTH_QUANTILE * cumulative_counts[-1]
        ),
        0,
    )
    classes = {}
    for level, _, min_width, max_width in levels:
        class_index = max(0, (level - typical_level) // 2)
        classes[class_index] = classes.get(class_index, (min_width,))[0], max_width
    return list(reversed(classes.values()))


def _assign_to_cells(
    state: DataFrame,
    width_range: tuple[float, float],
    height: float,
    colour: tuple[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Return the labels assigned to cells of ``colour``, and the labels that are not placed in this pass.

    Each cell gets its labels in ``width_range``, flagged as ``own``, plus every label they could collide with.
    """
    margin = {"x": max(width_range[1], height), "y": height}
    is_hidden = F.col("placement") == HIDDEN
    bbox = {
        side: F.when(is_hidden, F.col(side[0])).otherwise(bound)
        for side, bound in label_box(height).items()
    }

    def cell_index(axis: str, coordinate: Column) -> Column:
        return F.floor(coordinate / (CELL_SIZE_IN_LABELS[axis] * margin[axis]))

    nearby = state
    is_active = F.col("width").between(*width_range)
    for axis, parity in zip("xy", colour):
        first = cell_index(axis, bbox[f"{axis}min"] - margin[axis])
        last = cell_index(axis, bbox[f"{axis}max"] + margin[axis])
        nearby = nearby.withColumn(f"cell_{axis}", F.explode(F.sequence(first, last)))
        nearby = nearby.filter(F.pmod(f"cell_{axis}", 2) == parity)
        is_active &= F.pmod(cell_index(axis, F.col(axis)), 2) == parity
    is_owned = (
        is_active
        & (F.col("cell_x") == cell_index("x", F.col("x")))
        & (F.col("cell_y") == cell_index("y", F.col("y")))
    )
    return nearby.withColumn("own", is_owned), state.filter(~is_active)


def _place_labels_in_cell(
    cell_rows: pa.Table, id_cols: Sequence[str], height: float, area: PlacementArea
) -> pa.Table:
    """Greedily assign each label owned by the cell to its first free position, narrowest label first.

    Visible boxes do not overlap, so a cell has few to check. Only points within a label's x range are checked.
    """
    owned = cell_rows.filter(cell_rows["own"]).drop_columns(["cell_x", "cell_y", "own"])
    if not len(owned):
        return owned
    owned = owned.sort_by([(name, "ascending") for name in ("width", *id_cols)])
    sorted_by_x = cell_rows.sort_by("x")
    xs = sorted_by_x["x"].to_numpy()
    ys = sorted_by_x["y"].to_numpy()
    xmin, ymin, xmax, ymax = area.bounds

    def get_label_bbox(x: float, y: float, width: float, direction: str) -> Box:
        left = x - width * DIRECTIONS[direction][0]
        bottom = y - height * DIRECTIONS[direction][1]
        return left, bottom, left + width, bottom + height

    def is_placement_free(left: float, bottom: float, right: float, top: float) -> bool:
        if left < xmin or bottom < ymin or right > xmax or top > ymax:
            return False
        nearby_ys = ys[
            xs.searchsorted(left + OVERLAP_TOLERANCE, "right") : xs.searchsorted(
                right - OVERLAP_TOLERANCE
            )
        ]
        if any(
            (np.minimum(chunk - bottom, top - chunk) > OVERLAP_TOLERANCE).any()
            for chunk in np.split(nearby_ys, [INITIAL_SCAN_SIZE])
        ):
            return False
        return all(
            min(min(right, x1) - max(left, x0), min(top, y1) - max(bottom, y0))
            <= OVERLAP_TOLERANCE
            for x0, y0, x1, y1 in occupied
        )

    def iter_labels(table: pa.Table) -> zip:
        return zip(*table.select(["x", "y", "width", "placement"]).to_pydict().values())

    occupied = [
        *area.taken,
        *(
            get_label_bbox(*label)
            for label in iter_labels(cell_rows)
            if label[-1] != HIDDEN
        ),
    ]
    placements = []
    for *label, _ in iter_labels(owned):
        placements.append(
            next(
                (
                    direction
                    for direction in DIRECTIONS
                    if is_placement_free(*get_label_bbox(*label, direction))
                ),
                HIDDEN,
            )
        )
        if placements[-1] != HIDDEN:
            occupied.append(get_label_bbox(*label, placements[-1]))
    return owned.set_column(
        owned.column_names.index("placement"), "placement", pa.array(placements)
    )
