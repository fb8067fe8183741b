"""Two-way fixed effects least-squares fit (``value = unit effect + occasion effect``): many units, few occasions."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.functions.columns import array_sum, constant_array, int_array
from marketgauge.operators.joins import lookup_join
from marketgauge.runtime.session import register_pickle_by_value
from marketgauge.runtime.workspace import materialize

register_pickle_by_value(__name__)

UNITS_PER_BLOCK = 1024
# The linear system has one row and column per occasion, regardless of the number of units. This caps it at 0.5 GB.
MAX_OCCASIONS = 8_000


def fit_unit_effects(units: DataFrame, n_occasions: int) -> DataFrame:
    """Fit the model and return each ``unit`` with its ``n_cells`` and ``effect``.

    Each row of ``units`` holds an array of distinct zero-based ``occasions`` and an array of their ``values``.
    Units that share occasions form a connected component, and effects are centred to zero mean per component.
    """
    if n_occasions > MAX_OCCASIONS:
        raise ValueError(
            f"{n_occasions} occasions are more than the {MAX_OCCASIONS} that can be fitted together"
        )
    effects = materialize(_eliminate_units(units, n_occasions))
    means = effects.groupBy("component").agg(F.avg("effect").alias("mean"))
    effects_with_means = lookup_join(effects, means, ["component"], spread_by=["unit"])
    return effects_with_means.selectExpr("unit", "n_cells", "effect - mean AS effect")


def _eliminate_units(units: DataFrame, n_occasions: int) -> DataFrame:
    """Solve the small reduced system for the occasion effects, then compute each unit's effect as its mean residual."""
    partial_sums = units.select("occasions", "values").mapInArrow(
        partial(_normal_equations, n_occasions), "entry bigint, amount double"
    )
    entries = (
        partial_sums.groupBy("entry").agg(F.sum("amount").alias("amount")).toArrow()
    )
    system = np.zeros((n_occasions, n_occasions + 1))
    system.flat[entries["entry"].to_numpy()] = entries["amount"].to_numpy()
    matrix, rhs = system[:, :-1], system[:, -1]

    labels = _label_components(matrix != 0)
    # Effects are only identified up to a constant per component, so add a sum-to-zero constraint to each component.
    solution = np.linalg.solve(matrix + (labels[:, None] == labels), rhs)
    occasion_effects = constant_array(solution.tolist(), "double")
    components = int_array(labels.tolist())

    residuals = F.zip_with(
        "occasions",
        "values",
        lambda occasion, value: value - occasion_effects[occasion],
    )
    return units.select(
        "unit",
        F.size("occasions").cast("bigint").alias("n_cells"),
        (array_sum(residuals) / F.size("occasions")).alias("effect"),
        components[F.col("occasions")[0]].alias("component"),
    )


def _normal_equations(
    n_occasions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's contribution to the augmented matrix, whose last column is the right-hand side."""
    system = np.zeros((n_occasions, n_occasions + 1))
    for batch in batches:
        for start in range(0, len(batch), UNITS_PER_BLOCK):
            occasions, values = batch.slice(start, UNITS_PER_BLOCK).columns
            sizes = occasions.value_lengths().to_numpy()
            unit = np.repeat(np.arange(len(sizes)), sizes)
            occasion = occasions.flatten().to_numpy()
            value = values.flatten().to_numpy()
            incidence = np.zeros((len(sizes), n_occasions))
            incidence[unit, occasion] = 1
            system[:, :-1] += np.diag(incidence.sum(axis=0)) - incidence.T @ (
                incidence / sizes[:, None]
            )
            system[:, -1] += np.bincount(
                occasion, value - (np.bincount(unit, value) / sizes)[unit], n_occasions
            )
    nonzero_indices = np.flatnonzero(system)
    yield pa.record_batch(
        {"entry": nonzero_indices, "amount": system.flat[nonzero_indices]}
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=len(labels)
        )
        min_labels = np.minimum(min_labels, labels)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
