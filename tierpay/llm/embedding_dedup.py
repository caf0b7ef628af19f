"""Near-duplicate detection for embeddings using binary quantisation with error bounds.

Each unit vector is randomly rotated and quantised to its sign bits. The code is stored with a
correction factor: the cosine similarity between the vector and its code. Another vector's inner
product with the code, divided by that factor, is an unbiased estimate of their cosine similarity
with a known error bound (Gao and Long, "RaBitQ", 2024). Only pairs whose confidence bound reaches
the threshold are recomputed in double precision, and only the recomputed value decides a match.

Identical vectors are deduplicated first. The distinct vectors are then compared in *tiles* (pairs
of blocks) of bounded size, in two passes. The first reads only the codes and one byte per
component, and finds the vectors that belong to a candidate pair. The second fetches only those
vectors, and returns link counts and a spanning forest. Neither pass emits pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierpay.llm.components import find_local_roots, assign_component_ids
from tierpay.llm.frames import (
    Materializer,
    required_block_count,
    explode_block_ids,
    skew_join_groups,
    settle,
    workspace,
)
from tierpay.llm.text import matrix, matrix_to_lists
from tierpay.operators.clusters import connected_components
from tierpay.operators.joins import broadcast_if_small, join_null_safe

_ENCODED_SCHEMA = "code array<tinyint>, factor float, levels array<tinyint>, step float, cells array<int>"
_TILE_KEYS = ["cut", "cell", "low", "high"]
_TILE_ASSIGNMENT_SCHEMA = "cut int, cell long, low int, high int, block int, node long"
_QUANTISATION_LEVELS = 126
_MAX_BATCH_PAIRS = 1 << 22


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    *,
    miss_probability: float = 1e-9,
    block_rows: int = 32_768,
    planes: int = 0,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` and find connected components.

    Returns one row per input row, with its id, ``n_links`` (number of directly linked rows),
    ``component_id`` (minimum id in its component) and ``kept`` (whether it has that id). There are
    no false positives, and a true link is missed with probability at most ``miss_probability``.
    Each task holds up to twice ``block_rows`` vectors.

    By default, all pairs within a label are screened using the codes, regardless of input size.
    Setting ``planes`` enables locality-sensitive hashing (LSH): each of several hash tables splits
    a label into buckets using that many random hyperplanes, and only vectors that share a bucket
    are compared. This is much cheaper for millions of vectors, but doubles the miss probability.

    Vectors are compared only if they have the same dimension and, when ``label_column`` is set, the
    same label. A row has no links if its label is null, or if its vector is null, empty, zero or
    has a null or non-finite component. Duplicate rows link to each other. A row with a null id is
    linked as usual, but never supplies the component id and is not kept. Other columns are ignored,
    and empty input produces empty output.
    """
    if not (0 < threshold < 1 and 0 < miss_probability < 1 and 0 <= planes < 32):
        raise ValueError(
            "threshold and miss_probability must be in (0, 1), and planes in [0, 32)"
        )
    label = F.col(label_column) if label_column else F.lit(0)
    rows = _with_dedup_key(vectors, F.col(id_column), F.col(vector_column), label)
    valid_rows = rows.dropna(subset="key")
    matcher = _VectorMatcher(threshold, miss_probability, planes, seed)
    with workspace(vectors.sparkSession) as materialize:
        nodes = materialize(_encode_distinct_vectors(valid_rows, matcher))
        tiles = _replicate_to_tiles(
            nodes.select("node", "label", "coded.*"), block_rows, materialize
        )
        candidates = materialize(
            tiles.groupBy(_TILE_KEYS).applyInArrow(
                lambda tile: matcher.doubtful(tile), _TILE_ASSIGNMENT_SCHEMA
            )
        )
        tiles = _whole_vectors(valid_rows, nodes, candidates, materialize).join(
            broadcast_if_small(candidates), "node"
        )
        matches = materialize(
            tiles.groupBy(_TILE_KEYS).applyInArrow(
                lambda tile: matcher.links(tile), "node long, linked long, other long"
            )
        )
        clusters = connected_components(matches.select("node", "other"), materialize)
        link_counts = matches.groupBy("node").agg(F.sum("linked").alias("linked"))
        groups = settle(
            assign_component_ids(nodes, materialize(clusters))
            .join(link_counts, "node", "left")
            .withColumn("n_links", F.expr("copies - 1 + coalesce(linked, 0)"))
            .select("key", "copies", "n_links", "component_id")
        )
    grouped = skew_join_groups(
        valid_rows.select("id", "key"), groups, "key", "copies", vectors.count()
    )
    invalid_rows = rows.filter("key IS NULL").selectExpr(
        "id", "0L AS n_links", "id AS component_id"
    )
    return (
        invalid_rows.union(grouped.select(invalid_rows.columns))
        .withColumn("kept", F.expr("coalesce(id = component_id, false)"))
        .withColumnRenamed("id", id_column)
    )


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random rotation matrix determined by ``seed``."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=[dimensions] * 2))
    return q * np.sign(r.diagonal())


def quantise(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and correction factor of each rotated unit vector."""
    return (
        np.packbits(rotated > 0, axis=1),
        np.abs(rotated).mean(axis=1) * rotated.shape[1] ** 0.5,
    )


def estimate_cosines(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Return unbiased cosine estimates: one row per code, one column per rotated unit vector."""
    dimensions = rotated.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimensions) * 2.0 - 1
    return (signs / (factors[:, None] * dimensions**0.5)).astype(
        rotated.dtype
    ) @ rotated.T


def error_bounds(
    factors: np.ndarray, dimensions: int, cosine: float, miss_probability: float
) -> np.ndarray:
    """Bound each code's underestimate of ``cosine``, with confidence ``1 - miss_probability``."""
    error_scale = np.sqrt(
        (1 - cosine**2) * (1 / factors**2 - 1).clip(0) / max(dimensions - 1, 1)
    )
    return (
        error_scale * math.sqrt(-2 * math.log(miss_probability))
        + dimensions * np.finfo(np.float32).eps
    )


@dataclass(frozen=True)
class _VectorMatcher:
    """Executor-side encoding and matching. Every task caches the same rotation per vector size."""

    threshold: float
    risk: float
    planes: int
    seed: int
    _draws: dict[int, tuple[np.ndarray, ...]] = field(default_factory=dict)

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``vector`` column with its encoded form, ``coded``."""
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy()
            for rows in (
                batch.filter(lengths == length) for length in np.unique(lengths)
            ):
                encoded = self._coded(
                    _rescale_vectors(rows["vector"])
                ).to_struct_array()
                yield rows.drop_columns(["vector"]).append_column("coded", encoded)

    def doubtful(self, tile: pa.Table) -> pa.Table:
        """Return the tile assignments of nodes that belong to a candidate pair in this tile."""
        is_candidate = np.zeros(len(tile), bool)
        for left, right, _ in self._doubtful_pairs(tile, tile):
            is_candidate[left] = is_candidate[right] = True
        return tile.select([*_TILE_KEYS, "block", "node"]).filter(is_candidate)

    def links(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidates and return each matched node's link count and local root."""
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        vectors = _rescale_vectors(tile["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right, is_candidate in self._doubtful_pairs(
            tile, self._coded(vectors)
        ):
            cosines = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            is_match = is_candidate & (cosines >= self.threshold)
            link_counts[left] += np.einsum("ij,j->i", is_match, copies[right])
            link_counts[right] += np.einsum("ij,i->j", is_match, copies[left])
            left_idx, right_idx = (
                is_match & (roots[left, None] != roots[right])
            ).nonzero()
            roots = find_local_roots(
                len(tile), roots[left[left_idx]], roots[right[right_idx]]
            )[roots]
        return pa.table(
            {"node": nodes, "linked": link_counts, "other": nodes[roots]}
        ).filter(link_counts > 0)

    def _coded(self, vectors: np.ndarray) -> pa.RecordBatch:
        rotation, dither, normals = self._drawn(vectors.shape[1])
        rotated = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation
        codes, factors = quantise(rotated)
        # Stochastic rounding keeps the estimates unbiased.
        steps = (np.abs(rotated).max(axis=1) / _QUANTISATION_LEVELS).astype(np.float32)
        buckets = (np.tensordot(rotated, normals, 1) > 0) @ (
            1 << np.arange(self.planes)
        )
        return pa.record_batch(
            {
                "code": matrix_to_lists(codes.view(np.int8)),
                "factor": factors.astype(np.float32),
                "levels": matrix_to_lists(
                    np.floor(rotated / steps[:, None] + dither).astype(np.int8)
                ),
                "step": steps,
                "cells": matrix_to_lists(buckets.astype(np.int32)),
            }
        )

    def _drawn(self, dimensions: int) -> tuple[np.ndarray, ...]:
        """Return the cached rotation, dither offsets and hyperplanes of each LSH table."""
        if dimensions not in self._draws:
            table_miss_probability = (
                1 - (1 - math.acos(self.threshold) / math.pi) ** self.planes
            )
            num_tables = (
                math.ceil(math.log(self.risk, table_miss_probability))
                if self.planes
                else 1
            )
            rng = np.random.default_rng([self.seed, 1])
            self._draws[dimensions] = (
                random_rotation(dimensions, self.seed),
                rng.random(dimensions),
                rng.normal(size=(dimensions, num_tables, self.planes)),
            )
        return self._draws[dimensions]

    def _doubtful_pairs(
        self, tile: pa.Table, encoded: pa.Table | pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidate pairs as (rows, columns, mask), skipping those in earlier LSH tables."""
        table_idx, low, high = (
            tile[name][0].as_py() for name in ("cut", "low", "high")
        )
        left_rows, right_rows = (
            np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
        )
        codes = matrix(encoded["code"]).view(np.uint8)
        levels = matrix(encoded["levels"])
        factors = encoded["factor"].to_numpy()
        steps = encoded["step"].to_numpy()
        dimensions = levels.shape[1]
        bounds = error_bounds(factors, dimensions, self.threshold, self.risk)
        cutoffs = self.threshold - bounds - steps.max() * dimensions**0.5 / factors
        targets = levels[right_rows] * steps[right_rows, None]
        previous_buckets = matrix(tile["cells"]).T[:table_idx]
        batch_size = max(1, _MAX_BATCH_PAIRS // max(1, len(right_rows)))
        for start in range(0, len(left_rows), batch_size):
            left = left_rows[start : start + batch_size]
            right_offset = start if low == high else 0
            estimates = estimate_cosines(
                codes[left], factors[left], targets[right_offset:]
            )
            is_candidate = estimates >= cutoffs[left, None]
            right = right_rows[right_offset:]
            if low == high:
                is_candidate[:, : len(left)] &= left[:, None] < left
            left, right, is_candidate = _trim_to_mask(left, right, is_candidate)
            for buckets in previous_buckets:
                is_candidate &= buckets[left, None] != buckets[right]
            yield _trim_to_mask(left, right, is_candidate)


def _with_dedup_key(
    vectors: DataFrame, row_id: Column, vector: Column, label: Column
) -> DataFrame:
    """Add a 128-bit hash of the label and vector as ``key``, which is null for invalid rows."""
    rows = vectors.select(
        row_id.alias("id"), vector.alias("vector"), label.alias("label")
    )
    return rows.selectExpr(
        "id",
        "vector",
        "xxhash64(label, size(vector)) AS label",
        """CASE WHEN label IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))
                 AND exists(vector, x -> x <> 0)
           THEN struct(xxhash64(label, vector) AS a, xxhash64(1, vector, label) AS b) END AS key""",
    )


def _encode_distinct_vectors(rows: DataFrame, matcher: _VectorMatcher) -> DataFrame:
    """Return an encoded ``node`` per distinct label and vector, with its number of ``copies``."""
    schema = f"{rows.drop('vector').schema.toDDL()}, coded struct<{_ENCODED_SCHEMA}>"
    return (
        rows.mapInArrow(matcher.encode, schema)
        .groupBy("key", "label")
        .agg(
            F.count("*").alias("copies"),
            F.min("id").alias("first_id"),
            F.first("coded").alias("coded"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _replicate_to_tiles(
    codes: DataFrame, block_rows: int, keep: Materializer
) -> DataFrame:
    """Hash-partition buckets into blocks and replicate each vector to all tiles with its block."""
    bucketed = codes.select("*", F.posexplode("cells").alias("cut", "cell"))
    bucketed = bucketed.withColumn("cell", F.xxhash64("label", "cut", "cell"))
    bucket_sizes = bucketed.groupBy("cell").count().filter("count > 1")
    bucket_sizes = keep(
        bucket_sizes.select(
            "cell", required_block_count(F.col("count"), block_rows).alias("blocks")
        )
    )
    return (
        bucketed.join(broadcast_if_small(bucket_sizes), "cell")
        .withColumn("block", F.pmod(F.hash("node"), "blocks"))
        .withColumn("partner", explode_block_ids(F.col("blocks")))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("label", "blocks", "partner")
    )


def _whole_vectors(
    rows: DataFrame, nodes: DataFrame, seats: DataFrame, keep: Materializer
) -> DataFrame:
    """Fetch the ``vector`` of each candidate node in ``seats`` from its row with the minimum id."""
    candidate_nodes = nodes.join(
        broadcast_if_small(seats.select("node")), "node", "left_semi"
    )
    lookup = keep(
        candidate_nodes.selectExpr(
            "key", "first_id AS id", "node", "copies", "coded.cells"
        )
    )
    joined = join_null_safe(rows, broadcast_if_small(lookup), ["key", "id"])
    return joined.select("node", "copies", "cells", "vector").dropDuplicates(["node"])


def _rescale_vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Cast vectors to doubles and scale by powers of two so their norms are finite and nonzero."""
    vectors = matrix(column).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _trim_to_mask(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_mask = mask.any(axis=1)
    column_mask = mask.any(axis=0)
    return (
        left[row_mask],
        right[column_mask],
        mask[row_mask].compress(column_mask, axis=1),
    )
