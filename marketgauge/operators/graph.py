"""Connected components of an undirected graph, given as an edge list with ``node`` and ``other`` columns."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketgauge.operators.joins import salted_join
from marketgauge.runtime.workspace import save_step, scratch_tables


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr(
        "inline(array(struct(node, other), struct(other AS node, node AS other)))"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes``, holding a representative node of each connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with the
    lowest hash. The graph shrinks by a constant factor per iteration, so even long chains converge quickly.
    """
    mappings = []
    labels = nodes.withColumn("component", F.col("node"))
    with scratch_tables(nodes.sparkSession) as save:
        for seed in count():
            edges = save(symmetrise_edges(edges).filter("node <> other").distinct())
            if edges.isEmpty():
                break
            hash_exprs = [
                f"struct(xxhash64({column}, {seed}) AS draw, {column} AS id)"
                for column in ("node", "other")
            ]
            mapping = edges.groupBy("node").agg(
                F.expr(f"min(least({', '.join(hash_exprs)})).id AS merged")
            )
            mappings.append(mapping)
            edges = _relabel(_relabel(edges, "node", mapping), "other", mapping)
        # Compose the mappings in reverse, smallest first, to keep the total work linear in the graph size.
        return (
            _relabel(
                labels,
                "component",
                save_step(reduce(_compose_mappings, reversed(mappings))),
            )
            if mappings
            else labels
        )


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two node mappings. The join is salted because many nodes can merge into one, skewing the join key."""
    joined = salted_join(earlier, later.toDF("merged", "final"), ["merged"], ["node"])
    return joined.selectExpr("node", "coalesce(final, merged) AS merged")


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.selectExpr(f"node AS {column}", "merged AS _new")
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("_new", column))
        .drop("_new")
    )
