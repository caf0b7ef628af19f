"""Test that quantised cosine estimates are unbiased and near-duplicate links match brute force."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.compare import to_multiset
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tierpay.llm import embedding_dedup
from tierpay.llm.embedding_dedup import (
    error_bounds,
    estimate_cosines,
    near_duplicate_vectors,
    quantise,
    random_rotation,
)


def embeddings(spark, rows):
    schema = "vec_id long, embedding array<double>, label int"
    return with_conflicting_columns(spark.createDataFrame(rows, schema))


def brute_force_dedup(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu(
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels), 1
    )
    edges = np.argwhere(adjacency).tolist()
    degrees = Counter(node for edge in edges for node in edge)
    components = find_connected_components(range(len(vectors)), edges)
    return [
        (i, degrees[i], min(members), i == min(members))
        for i, members in components.items()
    ]


def test_cosine_estimates_are_unbiased_and_underestimate_rate_is_bounded():
    pair = np.zeros((2, 64))
    pair[0, 0], pair[1, :2] = 1, (0.6, 0.8)
    estimates, n_below_bound = [], 0
    for seed in range(600):
        rotated = pair @ random_rotation(64, seed)
        codes, factors = quantise(rotated[:1])
        estimates.append(estimate_cosines(codes, factors, rotated[1:]).item())
        n_below_bound += (
            estimates[-1] < 0.6 - error_bounds(factors, 64, 0.6, 0.05).item()
        )
    assert codes.shape == (1, 8)
    assert (
        np.mean(estimates) == pytest.approx(0.6, abs=0.01) and np.std(estimates) < 0.1
    )
    assert 0 < n_below_bound <= 0.05 * 600


@pytest.mark.parametrize(
    "options",
    [{}, {"block_rows": 100}, {"block_rows": 10, "planes": 6}],
    ids=["one tile", "tiles", "cells, then tiles"],
)
def test_links_match_brute_force_near_threshold_and_with_skew(spark, options):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(200, 32))[[*range(200), *range(200), *[0] * 30]]
    angles = np.linspace(0, 3, 20)[:, None]
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = np.vstack(
        [centres + rng.normal(size=centres.shape) * 0.14, chain, chain[[3] * 50]]
    )
    labels = (np.arange(len(vectors)) % 200 > 180).astype(int)
    df = embeddings(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    )
    result_df = near_duplicate_vectors(df, label_column="label", **options)
    expected = brute_force_dedup(vectors, labels)
    assert to_multiset(result_df) == to_multiset(expected)
    assert 100 < sum(row[1] > 0 for row in expected) < 400


def test_fetches_only_candidate_vectors_without_materialising_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    fetch = embedding_dedup._whole_vectors
    row_counts = []
    near_duplicates = rng.normal(size=64) + rng.normal(size=(3_000, 64)) * 0.02
    vectors = np.vstack([near_duplicates, rng.normal(size=(6_000, 64))])

    def fetch_spy(df, nodes, candidates, keep):
        row_counts.extend(
            [candidates.count(), fetch(df, nodes, candidates, keep).count()]
        )
        return fetch(df, nodes, candidates, keep)

    monkeypatch.setattr(embedding_dedup, "_whole_vectors", fetch_spy)
    input_df = embeddings(
        spark, [(i, vector, 1) for i, vector in enumerate(vectors.tolist())]
    )
    result_df = near_duplicate_vectors(input_df, block_rows=5_000)
    assert row_counts == [2 * 3_000, 3_000]
    assert to_multiset(result_df.select("n_links", "kept")) == {
        (2_999, True): 1,
        (2_999, False): 2_999,
        (0, True): 6_000,
    }


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0], 1),
        (33, [1.0, 0.0], 2),
    ]
    near_duplicates = [
        (2, [1e300, 0.0], 1),
        (3, [1e-300, 0.0], 1),
        (3, [1e-300, 0.0], 1),
    ]
    near_duplicates.append((None, [1.0, 0.1], 1))
    result_df = near_duplicate_vectors(
        embeddings(spark, rows + near_duplicates), label_column="label"
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    assert to_multiset(result_df) == to_multiset(
        [*singletons, *((row[0], 3, 2, row[0] == 2) for row in near_duplicates)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).collect() == []
