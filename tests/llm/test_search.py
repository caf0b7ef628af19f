"""Top-k search matches brute-force scoring of every query-candidate pair."""

import math
import random

import pytest

from tests.compare import to_multiset
from tests.llm.corpus import with_conflicting_columns
from tierpay.llm.search import top_k


def vectors(spark, rows, weight_type="long"):
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id long, vector map<int, {weight_type}>")
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.parametrize("block_postings", [150, 1_000_000])
def test_ranking_is_exact_for_any_block_size_and_breaks_ties_by_lowest_id(
    spark, block_postings
):
    rng = random.Random(1)
    rows = [
        (
            vec_id,
            {
                term: rng.randint(-2, 2)
                for term in [0, *rng.sample(range(40), vec_id % 6)]
            },
        )
        for vec_id in rng.sample(range(-50, 250), 300)
    ]
    result_df = top_k(
        vectors(spark, rows[:40]),
        vectors(spark, rows),
        7,
        exclude_own_id=True,
        block_postings=block_postings,
    )
    assert to_multiset(result_df) == to_multiset(brute_force_top_k(rows[:40], rows, 7))


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (None, {1: 9.0}),
        (5, None),
        (6, {1: None}),
        (7, {1: math.nan}),
        (8, {2: math.inf}),
    ]
    candidates = [(1, {1: 0.5}), (1, {1: 0.5}), (2, {}), (3, {1: -1.0}), *invalid_rows]
    queries = [(1, {1: 2.0}), (1, {1: 2.0}), *invalid_rows]
    result_df = top_k(
        vectors(spark, queries, "double"), vectors(spark, candidates, "float"), 9
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 1, 1),
        (1, 2, 1, 1),
        (1, 3, 2, 0),
        (1, 4, 3, -2),
    ]


def test_long_vector_integer_scores_are_exact_beyond_double_precision(spark):
    df = vectors(spark, [(1, dict.fromkeys(range(100_001), 2**21 + 1))])
    assert top_k(df, df, 1).collect() == [(1, 1, 1, 100_001 * (2**21 + 1) ** 2)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    single_row_df = vectors(spark, [(1, {1: 1})])
    empty_df = vectors(spark, [])
    assert (
        top_k(single_row_df, empty_df, 3).collect()
        == top_k(empty_df, single_row_df, 3).collect()
        == []
    )
    assert top_k(single_row_df, single_row_df, 3, exclude_own_id=True).collect() == []
