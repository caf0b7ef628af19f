"""Connected components of nodes linked, directly or transitively, by shared values."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.operators.joins import join_summary
from tierpay.sources.scratch import materialize

_JOINS_PER_PLAN = 8


def cluster_by_shared_links(links: DataFrame) -> DataFrame:
    """Label each ``node`` that shares a ``link`` with a representative node of its ``cluster``.

    Isolated nodes are omitted. Each node is connected only to the minimum node of each of its
    links, so the edge count is linear rather than quadratic in the nodes sharing a value.
    """
    hubs = (
        links.groupBy("link")
        .agg(F.min("node").alias("other"), F.max("node").alias("last"))
        .filter("other <> last")
    )
    return connected_components(
        join_summary(links, hubs, ["link"]).select("node", "other")
    )


def connected_components(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Return ``node`` and ``cluster`` for both endpoints of the (``node``, ``other``) edges.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into a neighbour, shrinking the graph by a
    constant factor regardless of topology, and fully contracted components drop out. The iteration
    count is therefore logarithmic in the longest path, and each iteration processes less data than
    the last. ``checkpoint`` materializes intermediate results between iterations.
    """
    edges = checkpoint(_to_undirected_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mappings.append(checkpoint(_choose_merge_targets(edges, seed=len(mappings))))
        edges = checkpoint(_to_undirected_edges(_contract_edges(edges, mappings[-1])))
    labels = mappings.pop() if mappings else edges.withColumnRenamed("other", "cluster")
    for depth, mapping in enumerate(reversed(mappings), start=1):
        labels = _compose_mappings(mapping, labels)
        if depth % _JOINS_PER_PLAN == 0:
            labels = checkpoint(labels)
    return labels


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    )
    return ordered.filter("node <> other").distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Follow the minimum-hash neighbour for two hops, and map each node to the lower-hash hop.

    Using two hops contracts a star graph in one iteration, regardless of its centre's hash.
    """
    first_hop = (
        edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .groupBy("node")
        .agg(
            F.expr(
                f"min(struct(xxhash64({seed}, other) AS lot, other AS node)) AS first"
            )
        )
    )
    second_hop = first_hop.selectExpr("node AS via", "first AS second")
    hops = join_summary(
        first_hop.withColumn("via", F.col("first.node")), second_hop, ["via"], "left"
    )
    return hops.selectExpr("node", "least(first, second).node AS cluster")


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    lookup = second.selectExpr("node AS cluster", "cluster AS onward")
    return first.join(lookup, "cluster", "left").selectExpr(
        "node", "coalesce(onward, cluster) AS cluster"
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    other_mapping = mapping.selectExpr("node AS other", "cluster AS other_cluster")
    mapped_edges = edges.join(mapping, "node").join(other_mapping, "other")
    return mapped_edges.selectExpr("cluster AS node", "other_cluster AS other")
