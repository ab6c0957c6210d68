"""Iterative graph algorithms implemented with joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from clickweir.operators.hot_keys import Total, with_group_totals, salted_join
from clickweir.sources.scratch import checkpoint_eagerly, materialize

_HOPS_PER_PASS = 2
_STEPS_PER_CHECKPOINT = 5
# Broadcast matrices with up to this many entries; larger ones use a shuffle join.
_MAX_BROADCAST_WEIGHTS = 250_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its component, given a two-column edge list.

    Returns ``node`` and ``component``, omitting the smallest node of each component. Implements the
    alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, long chains need only a logarithmic
    number of iterations, and a node's neighbours never have to be collected in one task.
    """
    node_pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = materialize(
        node_pairs.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS other"
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(checkpoint_eagerly(_large_star(edges))))
    return edges.withColumnRenamed("other", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional = edges.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    edges_with_min = with_group_totals(
        bidirectional, ["node"], ["other"], lowest=Total.min("other")
    )
    new_edges = edges_with_min.filter("other > node").selectExpr(
        "other AS node", "least(node, lowest) AS other"
    )
    return new_edges.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    edges_with_min = with_group_totals(
        edges, ["node"], ["other"], lowest=Total.min("other")
    )
    return edges_with_min.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, has_lesser)"
    )
    degrees = endpoints.groupBy("node").agg(
        expr("count(*) > 1 AND any(has_lesser) AS is_inner")
    )
    return degrees.filter("is_inner").isEmpty()


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` by following ``parent`` pointers.

    Roots have a null parent, and every non-null parent must exist as a node. Nodes that lead into a
    cycle are omitted. Pointer jumping multiplies the distance covered on each iteration. As long as
    an unresolved node can reach a root, each iteration resolves at least one, so an iteration with
    no progress means that all remaining nodes lead into cycles.
    """
    pointers = materialize(
        parents.selectExpr(
            "node",
            "coalesce(parent, node) AS root",
            "bigint(parent IS NOT NULL) AS depth",
            "parent IS NULL AS arrived",
        )
    )
    unresolved_count = pointers.filter("NOT arrived").count()
    previous_count = None
    while unresolved_count not in (0, previous_count):
        targets = pointers.selectExpr(
            "node AS root", "struct(root, depth, arrived) AS next"
        )
        unresolved = pointers.filter("NOT arrived")
        for _ in range(_HOPS_PER_PASS):
            unresolved = salted_join(
                unresolved, targets, "root", salt_by="node"
            ).selectExpr(
                "node", "next.root", "depth + next.depth AS depth", "next.arrived"
            )
        pointers = materialize(
            pointers.filter("arrived").unionByName(unresolved).hint("rebalance")
        )
        unresolved_count, previous_count = (
            pointers.filter("NOT arrived").count(),
            unresolved_count,
        )
    return pointers.filter("arrived").drop("arrived")


def propagate(values: DataFrame, weights: DataFrame, steps: int) -> DataFrame:
    """Multiply a vector ``(node, value)`` by a matrix ``(node, receiver, weight)``, ``steps`` times.

    Nodes with no incoming contributions are omitted from the result.
    """
    weights = materialize(weights)
    if weights.count() <= _MAX_BROADCAST_WEIGHTS:
        weights = broadcast(weights)
    for step in range(1, steps + 1):
        values = (
            weights.join(values, "node")
            .groupBy(col("receiver").alias("node"))
            .agg(expr("sum(value * weight) AS value"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            values = checkpoint_eagerly(values)
    return values
