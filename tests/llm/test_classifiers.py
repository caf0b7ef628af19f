"""Test that the quality and toxicity classifiers generalise to unseen text and handle edge cases."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import BLANK_TEXTS, documents, prose, words
from tierpay.llm.quality import FEATURE_NAMES, fit_discriminant, fit_quality_model
from tierpay.llm.text import hash_strings
from tierpay.llm.toxicity import (
    SparseFeatureMatrix,
    build_feature_matrix,
    fit_toxicity,
    minimise_risk,
    compute_risk_gradient,
)

# Made-up words used as placeholders for insults.
INSULTS = ["zorgax", "zorgul", "zorgiz", "quuxw", "wyvvy"]
VERY_LONG_TEXT = prose(30_000, seed=1)


def junk(seed):
    """Generate synthetic low-quality text using one of four corruption patterns."""
    tokens = words(60 + seed % 50, seed)
    variants = [
        " | ".join(tokens),
        "$$$ ".join(tokens),
        "!! ".join(tokens).upper(),
        f"{tokens[0]} " * 80,
    ]
    return variants[seed // 5 % 4]


def insulting(seed):
    rng = random.Random(seed)
    tokens = prose(12, seed).split()
    for insult in rng.choices(INSULTS, k=3):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def score_texts(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return np.array([score for _, score in sorted(scored_df.collect())])


@pytest.fixture(scope="module")
def quality(spark):
    rows = [
        (seed, prose(3 + seed % 40, seed) if seed % 5 else junk(seed))
        for seed in range(300)
    ]
    labels = [(seed, int(seed % 5 > 0)) for seed in range(280)]
    labels += [labels[1], (None, 0), (281, None), (282, 7), (999, 0)]
    docs = documents(spark, [*rows, rows[0], (None, "no id"), (283, None)])
    return fit_quality_model(
        docs, spark.createDataFrame(labels, "doc_id long, quality int")
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [
        (seed, prose(12, seed) if seed % 5 else insulting(seed)) for seed in range(600)
    ]
    positive_ids = [(seed,) for seed in [*range(0, 600, 15), 0, None, 9999]]
    docs = documents(spark, [*rows, rows[0], (None, "no id"), (600, None), (601, "")])
    return fit_toxicity(
        docs, spark.createDataFrame(positive_ids, "doc_id long"), prior=0.2
    )


def test_quality_model_separates_unseen_prose_from_junk(spark, quality):
    seeds = range(1000, 1040)
    assert (
        score_texts(spark, quality, [prose(5 + seed % 30, seed) for seed in seeds])
        > 0.9
    ).all()
    assert (score_texts(spark, quality, map(junk, seeds)) < 0.1).all()


def test_quality_model_detects_junk_after_clean_prefix(spark, quality):
    clean, corrupted = score_texts(
        spark, quality, [prose(40, 5), f"{prose(40, 5)} {junk(0) * 5}"]
    )
    assert clean > 0.9 and corrupted < 0.1


def test_posterior_matches_gaussians_with_covariance_shrinkage():
    rng = np.random.default_rng(0)
    n_features = len(FEATURE_NAMES)
    classes = [rng.normal(0, 2, (5, n_features)), rng.normal(0.5, 1, (40, n_features))]
    with_intercept = [np.column_stack([np.ones(len(rows)), rows]) for rows in classes]
    model = fit_discriminant(
        np.array([rows.T @ rows for rows in with_intercept]), 0.25, 0.5
    )
    points = rng.normal(size=(20, n_features))
    densities = []
    pooled_cov = sum(len(rows) * np.cov(rows.T, bias=True) for rows in classes) / 45
    for rows in classes:
        blended_cov = 0.75 * np.cov(rows.T, bias=True) + 0.25 * pooled_cov
        covariance = (blended_cov + np.diag(np.vstack(classes).var(axis=0))) / 2
        centred = points - rows.mean(axis=0)
        sq_distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        sqrt_det = np.sqrt(np.linalg.det(covariance))
        densities.append((len(rows) + 1) * np.exp(-sq_distances / 2) / sqrt_det)
    assert model.posterior(points) == pytest.approx(densities[1] / sum(densities))


def reference_statistics(text):
    tokens = text.split()
    chars = "".join(tokens)
    bigrams = list(pairwise(tokens))
    n_words = len(tokens) + 20
    n_characters = len(chars) + 120
    ratios = [
        sum(map(str.isupper, chars)) / n_characters,
        sum(map(str.isdigit, chars)) / n_characters,
        sum(not (c.isalnum() or c in ".,;:?'\"()-«»") for c in chars) / n_characters,
        sum(not any(map(str.isalpha, word)) for word in tokens) / n_words,
        sum(first == second for first, second in bigrams) / n_words,
        (len(bigrams) - len(set(bigrams))) / n_words,
    ]
    length_features = [math.log(n_words), math.log(n_characters / n_words)]
    return [*length_features, *(math.asin(math.sqrt(ratio)) for ratio in ratios)]


def test_quality_scores_match_model_fitted_on_reference_features(spark):
    texts = [
        f"{prose(1 + n % 9, n)} «Été» {n} {junk(n)[: n % 7 * 20]}" for n in range(80)
    ]
    is_good = np.arange(80) % 3 > 0
    docs = documents(spark, enumerate(texts))
    model = fit_quality_model(
        docs, docs.selectExpr("doc_id", "int(doc_id % 3 > 0) AS quality")
    )
    features = np.array([[1, *reference_statistics(text)] for text in texts])
    moments = np.array(
        [features[mask].T @ features[mask] for mask in (~is_good, is_good)]
    )
    expected = fit_discriminant(moments, 0.01, 0.02).posterior(features[:, 1:])
    assert (
        score_texts(spark, model, texts) == pytest.approx(expected)
        and 0.05 < expected.std() < 0.4
    )


def test_blank_text_has_zero_quality_score(spark, quality):
    assert not score_texts(spark, quality, BLANK_TEXTS).any()


def test_feature_matrix_matches_per_window_counts():
    # The whole-word feature "zorgax" takes precedence, so it does not count towards the prefix "zorg".
    word_hash, prefix_hash = hash_strings(pa.array(["zorgax", "zorg"]))
    rng = random.Random(0)
    texts = [
        rng.choices([*INSULTS, *words(9, 0)], k=n)
        for n in (0, 1, 64, 128, 129, 192, 700)
    ]
    matrix = build_feature_matrix(
        pa.array(map(" ".join, texts)),
        np.array([~word_hash, prefix_hash]).view(np.int64),
    )
    windows = [
        text[i : i + 128]
        for text in texts
        for i in range(0, max(len(text) - 64, 1), 64)
    ]
    occurrences = [(row, word) for row, window in enumerate(windows) for word in window]
    expected = Counter(
        (row, word != "zorgax") for row, word in occurrences if word.startswith("zorg")
    )
    assert dict(zip(zip(matrix.rows, matrix.columns), matrix.values)) == expected
    assert matrix.windows.tolist() == [1, 1, 1, 1, 2, 2, 10]


@pytest.mark.parametrize(("scale", "is_negative"), [(0.1, False), (3, True)])
def test_corrected_risk_gradient_matches_finite_differences(scale, is_negative):
    rng, prior = np.random.default_rng(0), 0.4
    toxic = np.arange(30) < 8
    unlabelled = np.arange(30) >= 5
    doc_features = [
        rng.random((1 + i % 3, 4)) * (1 if toxic[i] else 0.1) for i in range(30)
    ]

    def compute_risks(params):
        """Return the estimated losses on toxic and clean texts."""
        logits = np.array(
            [max(doc @ params[:-1]) - math.log(len(doc)) / 4 for doc in doc_features]
        )
        toxic_loss, clean_loss = (
            np.log1p(np.exp(sign * (logits + params[-1]))) for sign in (-1, 1)
        )
        clean_risk = clean_loss[unlabelled].mean() - prior * clean_loss[toxic].mean()
        return np.array([prior * toxic_loss[toxic].mean(), clean_risk])

    theta = np.append(rng.random(4) * scale, -1)
    dense = np.vstack(doc_features)
    gradients = (
        np.array(
            [
                compute_risks(theta + step) - compute_risks(theta - step)
                for step in np.eye(5) * 1e-6
            ]
        )
        / 2e-6
    )
    weight_gradient = -gradients[:-1, 1] if is_negative else gradients[:-1].sum(axis=1)
    matrix = SparseFeatureMatrix(
        *dense.nonzero(), dense.ravel(), np.array(list(map(len, doc_features)))
    )
    actual = compute_risk_gradient(matrix, theta, toxic, unlabelled, prior)
    assert (compute_risks(theta)[1] < 0) == is_negative
    assert actual == pytest.approx([*weight_gradient, gradients[-1].sum()], abs=1e-7)


def test_detects_toxic_passage_anywhere_in_long_text(spark, toxicity):
    clean = prose(2_500, seed=3).split()
    texts = [
        " ".join([*clean[:i], insulting(i), *clean[i:]])
        for i in range(0, 20_001, 1_250)
    ]
    assert (score_texts(spark, toxicity, texts) >= 0.5).all()
    assert score_texts(spark, toxicity, [" ".join(clean)]) < 0.5


def test_learns_toxicity_when_most_positives_are_unlabelled(spark, toxicity):
    seeds = range(1000, 1100)
    assert (score_texts(spark, toxicity, map(insulting, seeds)) >= 0.5).all()
    assert (
        score_texts(spark, toxicity, [prose(12, seed) for seed in seeds]) < 0.5
    ).all()


def test_trailing_mixed_case_insults_and_unseen_variants_raise_toxicity_score(
    spark, toxicity
):
    endings = "", "“ZORGAX”, Zorgul! quuxw—wyvvy", "zorgesque zorgish"
    clean, toxic, unseen = score_texts(
        spark, toxicity, [f"{prose(60, 7)} {end}" for end in endings]
    )
    assert clean < 0.5 <= toxic and unseen > 5 * clean


def test_risk_correction_prevents_overfitting():
    # Each of the 20 toxic examples has a unique feature that is absent from the 200 unlabelled texts.
    indices = np.arange(20)
    matrix = SparseFeatureMatrix(indices, indices, np.ones(20), np.ones(220, int))
    toxic = np.arange(220) < 20
    weights, bias = minimise_risk(matrix, 20, toxic, ~toxic, prior=0.3, penalty=0)
    losses = np.logaddexp(0, matrix.worst(weights)[0] + bias)
    assert losses[~toxic].mean() - 0.3 * losses[toxic].mean() > -0.05


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_scoring_handles_edge_case_texts_and_empty_input(spark, request, name):
    model = request.getfixturevalue(name)
    texts = [*BLANK_TEXTS, VERY_LONG_TEXT, VERY_LONG_TEXT, "x" * 10**6, "🙂\0 字", "."]
    scores = score_texts(spark, model, texts)
    assert ((scores >= 0) & (scores <= 1)).all()
    assert scores[[0, 1, 3]] == pytest.approx(scores[[1, 2, 4]])
    assert len(score_texts(spark, model, [])) == 0


@pytest.mark.parametrize(
    "rows", [[], [(1, "One good text."), (2, None)]], ids=["empty", "tiny"]
)
def test_scores_fall_back_to_prior_with_insufficient_training_data(spark, rows):
    docs = documents(spark, rows)
    single_class_model = fit_quality_model(
        docs, docs.selectExpr("doc_id", "1 AS quality")
    )
    no_positives_model = fit_toxicity(docs, docs.limit(0), prior=0.1)
    no_features_model = fit_toxicity(docs, docs, prior=0.5)
    assert score_texts(spark, single_class_model, ["a", "$"]) == pytest.approx(
        (len(rows) + 1) / (len(rows) + 2)
    )
    assert score_texts(spark, no_positives_model, ["a", None]) == pytest.approx(0.1)
    assert score_texts(spark, no_features_model, ["a", None]) == pytest.approx(
        0.5, abs=0.01
    )
