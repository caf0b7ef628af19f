"""Exact top-k inner product search over sparse vectors, using term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks of bounded size. For each *tile* (one query
block and one candidate block), a task builds an inverted index of the candidates, accumulates each
query term's weighted postings into a dense score array, and selects the local top k. Spark then
merges the per-tile results. Nothing is pruned, and terms are never shuffle keys, so a term that
appears in every row causes no skew.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tierpay.llm.frames import explode_block_ids
from tierpay.llm.text import flatten_lists

_TILE_KEYS = ["query_block", "candidate_block"]


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = False,
    block_postings: int = 1_000_000,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank``, ``candidate_id`` and ``score``.

    A vector is a map from integer terms to weights, and ids are integers. Ties go to the smaller
    id. A candidate that shares no term with a query scores 0 and can still be ranked. Integer
    weights give exact 64-bit scores, which wrap around on overflow; other weights give doubles.

    Rows with a null id, a null vector, or a null or non-finite weight are dropped. Duplicate
    candidates each get a rank. Identical queries are deduplicated, while different queries with the
    same id are ranked separately. Other columns are ignored. If either table is empty, so is the
    result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    weight_types = [
        df.schema[vector_column].dataType.valueType for df in (queries, candidates)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in weight_types)
        else "double"
    )
    query_df = _to_sparse_rows(queries, id_column, vector_column, numeric_type)
    candidate_df = _to_sparse_rows(candidates, id_column, vector_column, numeric_type)

    num_query_blocks = _count_blocks(query_df, k, block_postings)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_candidate_blocks = max(
        _count_blocks(candidate_df, 1, block_postings), parallelism // num_query_blocks
    )
    query_df = query_df.distinct().withColumn("variant", F.xxhash64("terms", "weights"))
    query_df = _replicate_to_tiles(
        query_df, num_query_blocks, num_candidate_blocks, *_TILE_KEYS
    )
    candidate_df = _replicate_to_tiles(
        candidate_df, num_candidate_blocks, num_query_blocks, *reversed(_TILE_KEYS)
    )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(query_rows, candidate_rows.sort_by("id"), k, exclude_own_id)

    num_tiles = num_query_blocks * num_candidate_blocks
    left, right = (
        df.repartition(num_tiles, *_TILE_KEYS).groupBy(_TILE_KEYS)
        for df in (query_df, candidate_df)
    )
    tile_results = left.cogroup(right).applyInArrow(
        search, f"query_id long, variant long, candidate_id long, score {numeric_type}"
    )
    rank_window = Window.partitionBy("query_id", "variant").orderBy(
        F.desc("score"), "candidate_id"
    )
    ranked = tile_results.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "candidate_id", "score"
    )


def _to_sparse_rows(
    df: DataFrame, id_column: str, vector_column: str, numeric_type: str
) -> DataFrame:
    sparse_df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.map_keys(vector_column).cast("array<long>").alias("terms"),
        F.map_values(vector_column).cast(f"array<{numeric_type}>").alias("weights"),
    )
    all_finite = F.forall(
        "weights", lambda weight: F.abs(weight.cast("double")) < math.inf
    )
    return sparse_df.filter(F.col("id").isNotNull() & all_finite)


def _count_blocks(df: DataFrame, row_cost: int, capacity: int) -> int:
    total_cost = df.agg(F.sum(F.size("terms") + row_cost)).first()[0]
    return math.ceil((total_cost or 1) / capacity)


def _replicate_to_tiles(
    df: DataFrame, num_blocks: int, num_other_blocks: int, key: str, other_key: str
) -> DataFrame:
    """Hash each row to one block of its side and replicate it for every block of the other side."""
    block_id = F.pmod(F.hash("id", "terms", "weights"), F.lit(num_blocks))
    return df.select(
        "*", block_id.alias(key), explode_block_ids(num_other_blocks).alias(other_key)
    )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    ids = candidates["id"].to_numpy()
    terms, candidate_indices = flatten_lists(candidates["terms"])
    order = np.argsort(terms, kind="stable")
    terms, candidate_indices, weights = (
        x[order]
        for x in (terms, candidate_indices, flatten_lists(candidates["weights"])[0])
    )

    query_terms, query_indices = flatten_lists(queries["terms"])
    query_weights = flatten_lists(queries["weights"])[0]
    starts, ends = (
        np.searchsorted(terms, query_terms, side) for side in ("left", "right")
    )
    query_offsets = np.searchsorted(query_indices, np.arange(len(queries) + 1))

    result_ids = [ids[:0]]
    result_scores = [weights[:0]]
    counts = []
    for query_index, query_id in enumerate(queries["id"].to_numpy()):
        scores = np.zeros(len(ids), weights.dtype)
        for term_index in range(
            query_offsets[query_index], query_offsets[query_index + 1]
        ):
            postings = slice(starts[term_index], ends[term_index])
            np.add.at(
                scores,
                candidate_indices[postings],
                query_weights[term_index] * weights[postings],
            )
        eligible = (
            np.flatnonzero(ids != query_id) if exclude_own_id else np.arange(len(ids))
        )
        top_indices = eligible[_top_k_indices(scores[eligible], k)]
        result_ids.append(ids[top_indices])
        result_scores.append(scores[top_indices])
        counts.append(len(top_indices))
    result_query_indices = np.repeat(np.arange(len(queries)), counts)
    return pa.table(
        {
            "query_id": queries["id"].take(result_query_indices),
            "variant": queries["variant"].take(result_query_indices),
            "candidate_id": np.concatenate(result_ids),
            "score": np.concatenate(result_scores),
        }
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, unsorted. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    return np.append(np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff))[
        :k
    ]
