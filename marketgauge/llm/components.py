"""Compute connected components, labeling each with its smallest node id."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.operators.joins import salted_join
from marketgauge.runtime.batches import Batches
from marketgauge.runtime.workspace import TableWriter

EDGES_PER_TASK = 1_000_000


def connected_components(
    input_df: DataFrame, save: TableWriter, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component_id`` for each node connected to a smaller one by (``node``, ``other``) edges.

    Edges are directed from the larger id to the smaller. Each iteration contracts every partition's edges into stars,
    then repoints each edge to its grandparent (pointer jumping), which halves path lengths. Edges are partitioned by
    their larger endpoint, so the root of a huge component never becomes a hot key. ``input_df`` is read twice.
    """
    edges_df = input_df.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS parent"
    )
    n_tasks = edges_df.count() // edges_per_task + 1
    while True:
        partitioned_df = edges_df.repartition(n_tasks, "node").sortWithinPartitions(
            "node"
        )
        edges_df = save(
            partitioned_df.mapInArrow(
                partial(_contract_edges, max_links=edges_per_task),
                "node long, parent long",
            )
        )
        endpoints_df = edges_df.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (id, up)"
        )
        nodes_df = (
            endpoints_df.groupBy("id")
            .agg(F.min("up").alias("up"), F.count("*").alias("n_links"))
            .filter("up IS NOT NULL")
        )
        inner_nodes_df = save(
            nodes_df.filter("n_links > 1").selectExpr("id AS parent", "up")
        )
        if inner_nodes_df.isEmpty():
            return edges_df.withColumnRenamed("parent", "component_id")
        edges_df = salted_join(edges_df, inner_nodes_df, ["parent"], ["node"])
        edges_df = edges_df.selectExpr("node", "coalesce(up, parent) AS parent")


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given zero-based edge endpoints ``left`` and ``right``."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _contract_edges(batches: Batches, max_links: int) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars using a bounded buffer. The last node may have more edges, so its edge is carried over."""
    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        if sum(edges.shape[1] for edges in buffer) > max_links:
            star_edges = to_star_edges(np.hstack(buffer))
            buffer = [star_edges[:, -1:]]
            yield pa.record_batch(list(star_edges[:, :-1]), ["node", "parent"])
    if buffer:
        yield pa.record_batch(
            list(to_star_edges(np.hstack(buffer))), ["node", "parent"]
        )


def to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce edges (one per column) to a minimal set connecting each node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    roots = nodes[local_connected_components(len(nodes), *endpoints.reshape(2, -1))]
    return np.stack([nodes, roots])[:, nodes != roots]
