"""Group near-duplicate pairs into connected components, identified by their smallest member id."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.operators.joins import join_summary


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's component, given edges between ``src`` and ``dst``.

    Emitting roots instead of edges lets a task output one row per node rather than one per pair.
    """
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def assign_component_ids(nodes_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Add each node's ``cluster`` and ``component_id``, the minimum ``first_id`` in that cluster.

    A node with no match in ``clusters_df`` forms a singleton component.
    """
    component_ids_df = (
        clusters_df.join(nodes_df, "node")
        .groupBy("cluster")
        .agg(F.min("first_id").alias("component_id"))
    )
    return (
        nodes_df.join(
            join_summary(clusters_df, component_ids_df, ["cluster"]), "node", "left"
        )
        .withColumn("cluster", F.coalesce("cluster", "node"))
        .withColumn("component_id", F.coalesce("component_id", "first_id"))
    )
