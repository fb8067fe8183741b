"""Impute missing node values in a graph so that each is the mean of its neighbours (harmonic interpolation).

Each unknown node has the equation ``degree * value - (sum of its unknown neighbours) = rhs``, where ``rhs`` is
the sum of its known neighbours. The unknown nodes form connected components, and a component too large for one
task is split into blocks. The system is solved by conjugate gradients with a block Jacobi preconditioner, so
single-block components are solved in one iteration. The Chronopoulos and Gear (1989) variant needs only one
Spark action per iteration.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketgauge.functions.aggregates import row_count
from marketgauge.operators.graph import connected_components
from marketgauge.operators.joins import lookup_join
from marketgauge.runtime.limits import MAX_GROUP_ROWS, get_compute_partition_count
from marketgauge.runtime.session import register_pickle_by_value
from marketgauge.runtime.workspace import (
    TableWriter,
    loop_tables,
    materialize,
    save_step,
)

register_pickle_by_value(__name__)

# Relative convergence tolerances on the squared residual; block solves use a tighter one than the global solve.
TOLERANCE, BLOCK_TOLERANCE = 1e-23, 1e-28
UNREACHED = 2**30


def impute_from_neighbours(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Impute each null ``value`` with the mean of the neighbouring values, whether known or imputed.

    ``edges`` must contain both directions. Returns ``node``, ``hops`` to the nearest known value, and ``value``;
    the last two are null where no known value is reachable.
    """
    unknown_nodes = nodes.filter("value IS NULL").select("node")
    neighbours = edges.join(unknown_nodes, "node").join(
        nodes.selectExpr("node AS other", "value"), "other"
    )
    neighbours = materialize(neighbours)
    equations = neighbours.groupBy("node").agg(
        row_count().alias("degree"),
        F.zeroifnull(F.sum("value")).alias("residual"),
        F.when(F.count("value") > 0, 1).otherwise(UNREACHED).alias("hops"),
        F.sort_array(F.collect_list(F.when(F.isnull("value"), F.col("other")))).alias(
            "links"
        ),
    )
    component_nodes = materialize(
        connected_components(
            equations, neighbours.filter("value IS NULL").select("node", "other")
        )
    )
    component_stats = component_nodes.groupBy("component").agg(
        row_count().alias("size"), F.min("hops").alias("nearest")
    )
    component_nodes = lookup_join(
        component_nodes,
        component_stats.filter("nearest = 1"),
        ["component"],
        ["node"],
        "inner",
    )

    # Neighbours tend to have close ids, so id ranges make good blocks.
    block_size = MAX_GROUP_ROWS.of(nodes)
    blocks = component_nodes.selectExpr(
        *equations.columns,
        "component",
        f"IF(size > {block_size}, node DIV {block_size}, 0) AS block",
    )
    known_nodes = nodes.filter("value IS NOT NULL").selectExpr(
        "node", "0 AS hops", "value"
    )
    with loop_tables(nodes.sparkSession) as save:
        return known_nodes.unionByName(
            unknown_nodes.join(save_step(_solve(blocks, save)), "node", "left")
        )


def _solve(blocks: DataFrame, save: TableWriter) -> DataFrame:
    """Run preconditioned conjugate gradients.

    Every component has a known neighbour, so the system is positive definite and the iteration converges.
    """
    state = blocks.withColumns(
        dict.fromkeys(["value", "direction", "pull", "correction"], F.lit(0.0))
    )
    columns = state.columns
    threshold = None
    error = np.inf
    alpha = 1.0
    while True:
        metrics = Observation()
        grouped = state.repartition(
            get_compute_partition_count(state), "component", "block"
        ).groupBy("component", "block")
        state = _propagate_corrections(
            grouped.applyInArrow(_solve_block, state.schema)
        ).observe(
            metrics,
            F.expr("zeroifnull(sum(residual * correction)) AS error"),
            F.expr("sum(effect * correction) AS curvature"),
            F.expr("count_if(hops < hops_before) AS n_nearer"),
        )
        state = save(state)
        previous_error = error
        error = metrics.get["error"]
        threshold = threshold or TOLERANCE * max(error, 1.0)
        if error > threshold:
            beta = error / previous_error
            alpha = error / (metrics.get["curvature"] - beta * error / alpha)
            direction = F.col("correction") + beta * F.col("direction")
            matvec = F.col("effect") + beta * F.col("pull")
            updates = {
                "value": F.col("value") + alpha * direction,
                "residual": F.col("residual") - alpha * matvec,
            }
            state = state.withColumns(
                {"direction": direction, "pull": matvec, **updates}
            )
        elif not metrics.get["n_nearer"]:
            return state.select("node", "hops", "value")
        state = state.select(columns)


def _propagate_corrections(state: DataFrame) -> DataFrame:
    """Message each node's neighbours to compute the matrix-vector product and propagate ``hops`` by one edge."""
    self_message = f"struct(node, degree * correction AS share, hops, struct({', '.join(state.columns)}) AS row)"
    neighbour_messages = "transform(links, other -> struct(other AS node, -correction AS share, hops + 1 AS hops, NULL AS row))"
    received = state.selectExpr(
        f"inline(concat(array({self_message}), {neighbour_messages})) AS (node, share, hops, row)"
    ).groupBy("node")
    received = received.agg(
        F.first("row", True).alias("row"), F.sum("share").alias("effect"), F.min("hops")
    )
    hop_updates = {"hops_before": F.col("hops"), "hops": F.col("min(hops)")}
    return (
        received.select("row.*", "effect", "min(hops)")
        .withColumns(hop_updates)
        .drop("min(hops)")
    )


def _solve_block(block: pa.Table) -> pa.Table:
    """Compute the minimum ``hops`` and the ``correction`` that zeroes the residual with other blocks held fixed."""
    block = block.sort_by("node")
    node, degree, rhs, hops = (
        block[name].to_numpy() for name in ("node", "degree", "residual", "hops")
    )
    links = block["links"].combine_chunks()
    neighbours = links.flatten().to_numpy()
    in_block = np.isin(neighbours, node)
    src = links.value_parent_indices().to_numpy()[in_block]
    dst = np.searchsorted(node, neighbours[in_block])

    hops = hops.copy()
    while (hops[dst] + 1 < hops[src]).any():
        np.minimum.at(hops, src, hops[dst] + 1)

    solution = np.zeros(len(node))
    residual = rhs
    direction = rhs
    while (error := residual @ residual) > BLOCK_TOLERANCE * (rhs @ rhs):
        matvec = degree * direction - np.bincount(
            src, weights=direction[dst], minlength=len(node)
        )
        alpha = error / (direction @ matvec)
        solution = solution + alpha * direction
        residual = residual - alpha * matvec
        direction = residual + (residual @ residual) / error * direction
    return pa.table(
        {name: block[name] for name in block.column_names}
        | {"hops": hops, "correction": solution}
    )
