"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, xxhash64

from chubasco.runtime import materialize_counted


def _min_neighbour_labels(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum hash among itself and its neighbours.

    `xxhash64` is a permutation of the 64-bit integers, so nodes share a label only if they select the same node.
    """
    directed_edges = edges.selectExpr(
        "inline(array((a AS node, b AS other), (b AS node, a AS other)))"
    )
    return directed_edges.groupBy("node").agg(
        expr("min(least(xxhash64(node), xxhash64(other))) AS leader")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` of each `node` in an undirected edge list with bigint columns `a` and `b`.

    Component labels are arbitrary. Each iteration contracts nodes into a neighbour and removes a roughly constant
    fraction of them, so even a long path converges in a logarithmic number of iterations over a shrinking graph.
    """
    canonical_edge = ("least(a, b) AS a", "greatest(a, b) AS b")
    edges, _ = materialize_counted(edges.selectExpr(*canonical_edge).distinct())
    leader_history = []
    while True:
        leaders = _min_neighbour_labels(edges)
        leader_history.append(leaders)
        for end in ("a", "b"):
            edges = (
                edges.join(leaders.withColumnRenamed("node", end), end)
                .drop(end)
                .withColumnRenamed("leader", end)
            )
        edges, edge_count = materialize_counted(
            edges.filter("a != b").selectExpr(*canonical_edge).distinct()
        )
        if not edge_count:
            break

    labels = leader_history.pop().withColumnRenamed("leader", "component")
    # A component that converged early is rehashed once per skipped iteration, as an isolated node would be.
    rehashed_label = col("leader")
    for leaders in reversed(leader_history):
        rehashed_label = xxhash64(rehashed_label)
        labels = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = labels.select(
            "node", coalesce("component", rehashed_label).alias("component")
        )
    return labels
