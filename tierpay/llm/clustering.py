"""Exact k-means over integer vectors, using an n-simplex projection to prune candidate centroids.

A few vectors are selected as *pivots*. Their pairwise distances define a simplex, and a vector's
distances to them define an *apex* above it (Connor, Vadicamo and Rabitti, "High-dimensional
simplexes for supermetric search", 2017). The distance between two apexes is a lower bound on the
distance between their vectors; reflecting one apex across the base gives an upper bound. Apexes are
materialized once. Each iteration then computes a vector's exact distance only to the centroids
whose lower bound doesn't exceed its smallest upper bound.

Each iteration is a single scan. Tasks emit partial sums per centroid, so vectors are never shuffled
and cluster size is unbounded. The result depends only on integer arithmetic, so it is deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierpay.llm.frames import settle, workspace
from tierpay.llm.text import matrix, matrix_to_lists

# Up to this norm, squared distances between vectors and their centroids fit in 64 bits.
MAX_VECTOR_NORM = 1.5e9
# Minimum altitude of a new pivot above the existing base, as a fraction of the first edge's length.
_MIN_ALTITUDE = 0.01
# Bounds are widened by this fraction of the squared distances to the first pivot. Given the minimum
# pivot altitude, this is well above their rounding error.
_TOLERANCE = 1e-4
_CANDIDATES_PER_PIVOT = 8
_MAX_BATCH_ELEMENTS = 1 << 21


class ClusteringResult(NamedTuple):
    assignments: DataFrame
    centroids: DataFrame
    inertia: Decimal


def cluster_vectors(
    vectors_df: DataFrame,
    dimensions: int,
    clusters: int,
    rounds: int,
    *,
    pivots: int = 32,
    seed: int = 1,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> ClusteringResult:
    """Run k-means on integer vectors of size ``dimensions``, with at most ``clusters`` centroids.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<id>`` and
    numbered in that order. Each iteration assigns every vector to its nearest centroid, breaking
    ties by lowest cluster id, and updates each non-empty cluster's centroid to the floor of its
    mean. A final assignment pass follows the last iteration.

    ``assignments`` has one row per input row: its id, ``cluster``, squared ``distance``, and
    ``compared``, the number of exact distance computations. ``centroids`` has one row per
    ``cluster``, with its ``centroid``, ``size`` and ``inertia`` (sum of squared distances).
    ``pivots`` affects only ``compared``.

    Vectors that are null, contain nulls, have the wrong dimension, or have a norm above
    ``MAX_VECTOR_NORM`` are excluded and get null assignments. Duplicate rows are each counted, and
    rows with a null id are chosen last as initial centroids. With fewer vectors than ``clusters``
    there is one centroid per vector, and empty input gives none. Other columns are ignored.
    """
    if min(dimensions, clusters, pivots) < 1 or rounds < 0:
        raise ValueError(
            "dimensions, clusters and pivots must be positive, and rounds at least 0"
        )
    spark = vectors_df.sparkSession
    df = vectors_df.select(
        F.col(id_column).alias("id"),
        F.col(vector_column).cast("array<long>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    is_valid = (
        (F.size("vector") == dimensions) & (squared_norm <= MAX_VECTOR_NORM**2)
    ).eqNullSafe(True)
    sample = _sample_vectors(
        df.filter(is_valid), max(clusters, pivots * _CANDIDATES_PER_PIVOT), seed
    )
    sample = sample.reshape(-1, dimensions)
    projector = SimplexProjector.spanning(sample, pivots, preferred=clusters)
    centroids = sample[:clusters]
    id_schema = f"id {df.schema['id'].dataType.simpleString()}"
    with workspace(spark) as materialize:
        projected_df = materialize(
            df.filter(is_valid).mapInArrow(
                projector.project,
                f"{id_schema}, vector array<long>, apex array<double>",
            )
        )
        for _ in range(rounds):
            centroids, previous_centroids = (
                _update_centroids(projected_df, Centroids.of(centroids, projector)),
                centroids,
            )
            if np.array_equal(centroids, previous_centroids):
                break
        assignments_df = projected_df.mapInArrow(
            Centroids.of(centroids, projector).assign,
            f"{id_schema}, cluster int, distance long, compared int",
        )
        invalid_df = df.filter(~is_valid).select("id")
        assignments_df = settle(
            assignments_df.unionByName(invalid_df, allowMissingColumns=True)
        )
    return _build_clustering_result(
        centroids, assignments_df.withColumnRenamed("id", id_column)
    )


@dataclass(frozen=True)
class SimplexProjector:
    pivots: np.ndarray
    base: np.ndarray  # coordinates of every pivot except the first, which is the origin

    @classmethod
    def spanning(
        cls, candidates: np.ndarray, max_pivots: int, preferred: int = 0
    ) -> SimplexProjector:
        """Greedily select up to ``max_pivots`` pivots by highest altitude above the current base.

        The first ``preferred`` candidates take priority. Fewer pivots are selected if there are too
        few candidates or the simplex would be nearly degenerate.
        """
        projector = cls(candidates[:1], np.zeros((0, 0)))
        while 0 < len(projector.pivots) < max_pivots:
            apexes = projector.apexes(candidates)
            eligible_indices = np.flatnonzero(
                apexes[:, -1] > _MIN_ALTITUDE * projector.base.max(initial=0)
            )
            if not len(eligible_indices):
                break
            best_index = max(
                eligible_indices, key=lambda i: (i < preferred, apexes[i, -1])
            )
            base = np.vstack(
                [np.pad(projector.base, [(0, 0), (0, 1)]), apexes[best_index]]
            )
            if np.linalg.cond(base) > len(base) / _MIN_ALTITUDE:
                break
            projector = cls(np.vstack([projector.pivots, candidates[best_index]]), base)
        return projector

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors to apexes whose distances to the base vertices match their pivot distances."""
        squared_distances = _squared_distances(vectors, self.pivots)
        dot_products = (
            squared_distances[:, :1]
            - squared_distances[:, 1:]
            + (self.base**2).sum(axis=1)
        ) / 2
        projections = np.linalg.solve(self.base, dot_products.T).T
        altitudes = np.sqrt(
            (
                squared_distances[:, :1] - (projections**2).sum(axis=1, keepdims=True)
            ).clip(0)
        )
        return np.hstack([projections, altitudes])

    def project(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield batch.append_column(
                "apex", matrix_to_lists(self.apexes(matrix(batch["vector"])))
            )


def distance_bounds(
    apexes: np.ndarray, other_apexes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise lower and upper bounds on the squared distances between the original vectors."""
    squared_norm_sums = (apexes**2).sum(axis=1)[:, None] + (other_apexes**2).sum(axis=1)
    lower = squared_norm_sums - 2 * apexes @ other_apexes.T
    upper = lower + 4 * np.outer(apexes[:, -1], other_apexes[:, -1])
    return (
        lower - _TOLERANCE * squared_norm_sums,
        upper + _TOLERANCE * squared_norm_sums,
    )


class Centroids(NamedTuple):
    vectors: np.ndarray
    apexes: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, projector: SimplexProjector) -> Centroids:
        return cls(vectors, projector.apexes(vectors))

    def nearest(
        self, vectors: np.ndarray, apexes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid, squared distance and exact comparison count."""
        lower, upper = distance_bounds(apexes, self.apexes)
        exact_distances = np.full(lower.shape, np.iinfo(np.int64).max)

        def compute_distances(
            row_indices: np.ndarray, clusters: np.ndarray
        ) -> np.ndarray:
            diffs = vectors[row_indices] - self.vectors[clusters]
            exact_distances[row_indices, clusters] = distances = np.einsum(
                "ij,ij->i", diffs, diffs
            )
            return distances

        # Check the centroid with the smallest upper bound first: its exact distance tightens the bound.
        initial_pairs = np.arange(len(vectors)), upper.argmin(axis=1)
        candidate_mask = lower <= compute_distances(*initial_pairs)[:, None]
        candidate_mask[initial_pairs] = False
        compute_distances(*candidate_mask.nonzero())
        return (
            exact_distances.argmin(axis=1),
            exact_distances.min(axis=1),
            candidate_mask.sum(axis=1) + 1,
        )

    def sums(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the vector count and partial sum of each non-empty cluster in this partition."""
        sums = np.zeros_like(self.vectors)
        counts = np.zeros(len(self.vectors), np.int64)
        for batch in self._portions(batches):
            vectors = matrix(batch["vector"])
            clusters = self.nearest(vectors, matrix(batch["apex"]))[0]
            np.add.at(sums, clusters, vectors)
            np.add.at(counts, clusters, 1)
        nonempty_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "cluster": nonempty_ids,
                "size": counts[nonempty_ids],
                "sums": matrix_to_lists(sums[nonempty_ids]),
            }
        )

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = ["id", "cluster", "distance", "compared"]
        for batch in self._portions(batches):
            assignments = self.nearest(matrix(batch["vector"]), matrix(batch["apex"]))
            columns = map(pa.array, assignments, (pa.int32(), pa.int64(), pa.int32()))
            yield pa.record_batch([batch["id"], *columns], column_names)

    def _portions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slice batches so that comparing a slice against every centroid fits in memory."""
        max_rows = math.ceil(_MAX_BATCH_ELEMENTS / max(1, self.vectors.size))
        return (
            batch[start : start + max_rows]
            for batch in batches
            for start in range(0, len(batch), max_rows)
        )


def _sample_vectors(df: DataFrame, sample_size: int, seed: int) -> np.ndarray:
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    sampled_rows = (
        df.orderBy(id_hash.asc_nulls_last(), "vector").limit(sample_size).collect()
    )
    return np.array([row.vector for row in sampled_rows], np.int64)


def _update_centroids(projected_df: DataFrame, centroids: Centroids) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    sums_df = (
        projected_df.select("vector", "apex")
        .mapInArrow(centroids.sums, "cluster long, size long, sums array<long>")
        .select("cluster", "size", F.posexplode("sums").alias("axis", "total"))
        .groupBy("cluster", "axis")
        .agg(F.sum("size"), F.sum(F.col("total").cast("decimal(28,0)")))
    )
    updated_centroids = centroids.vectors.copy()
    for cluster, axis, size, total in sums_df.collect():
        updated_centroids[cluster, axis] = int(total) // size
    return updated_centroids


def _build_clustering_result(
    centroids: np.ndarray, assignments_df: DataFrame
) -> ClusteringResult:
    stats_df = assignments_df.groupBy("cluster").agg(
        F.count("*"), F.sum(F.col("distance").cast("decimal(28,0)"))
    )
    stats_by_cluster = {cluster: stats for cluster, *stats in stats_df.collect()}
    rows = [
        (cluster, centroid, *stats_by_cluster.get(cluster, (0, Decimal(0))))
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    schema = "cluster int, centroid array<long>, size long, inertia decimal(38,0)"
    inertia = Decimal(sum(int(row[-1]) for row in rows))
    return ClusteringResult(
        assignments_df,
        assignments_df.sparkSession.createDataFrame(rows, schema),
        inertia,
    )


def _squared_distances(vectors: np.ndarray, other_vectors: np.ndarray) -> np.ndarray:
    return (
        (vectors**2).sum(axis=1)[:, None]
        + (other_vectors**2).sum(axis=1)
        - 2 * (vectors @ other_vectors.T)
    )
