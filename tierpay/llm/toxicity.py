"""Train a toxicity classifier with positive-unlabelled (PU) learning.

Moderation labels toxic texts but rarely clean ones. Given the class prior, the loss on clean texts
can still be estimated as the loss on unlabelled texts minus the contribution of the toxic texts
among them. A flexible model can overfit and drive that estimate below zero, so training applies a
corrective gradient step whenever that happens (Kiryo et al., "Positive-unlabeled learning with
non-negative risk estimator", 2017).

The model is linear in word and word-prefix features (``cues``). Both training and scoring max-pool
over overlapping windows, so surrounding clean text barely dilutes a toxic passage. Spark draws the
training sample, counts its features and selects all those associated with the toxic examples. Only
the selected features' values are collected into NumPy.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierpay.llm.frames import workspace
from tierpay.llm.text import (
    mark_group_starts,
    clean_text,
    flatten_lists,
    limit_arrow_batch_size,
    to_list_array,
    map_texts,
    tokenize_alphanumeric,
    concat_ranges,
    chunk_by_bytes,
    hash_strings,
)

_STEM_LENGTHS = (3, 4, 5, 6, 7)
# Window stride in words. Each window is two strides long.
_STRIDE_WORDS = 64
# Penalize texts with more windows, since one of them is more likely to score high by chance.
_CHANCE_DISCOUNT = 0.25
# Cap on occurrences counted per text in feature selection, so repetition can't pass for evidence.
_MIN_FEATURE_SUPPORT = 4
# Minimum G statistic and estimated precision required to select a feature.
_LEAST_EVIDENCE, _LEAST_PRECISION = 8.0, 0.5
_STEPS = 300
_STEP_SIZE = 0.1
_MOMENTUM = 0.9
_SCALE_MEMORY = 0.999


class SparseFeatureMatrix(NamedTuple):
    """A sparse COO matrix with one row per window and one column per feature, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    windows: np.ndarray  # number of rows per text, at least one

    def owners(self) -> np.ndarray:
        """Return the text index of each row."""
        return np.arange(len(self.windows)).repeat(self.windows)

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum window score minus the discount, and its first argmax row."""
        n_rows = self.windows.sum()
        row_offsets = np.cumsum(self.windows) - self.windows
        scores = np.bincount(self.rows, self.values * weights[self.columns], n_rows)
        max_scores = np.maximum.reduceat(scores, row_offsets)
        argmax_candidates = np.where(
            scores == max_scores.repeat(self.windows), np.arange(n_rows), n_rows
        )
        discount = _CHANCE_DISCOUNT * np.log(self.windows)
        return max_scores - discount, np.minimum.reduceat(
            argmax_candidates, row_offsets
        )


@dataclass(frozen=True)
class ToxicityModel:
    cues: np.ndarray  # feature hashes, by descending G statistic
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that any part of a text is toxic.

        Null and empty texts score as clean. Each text is processed whole, so it must fit in task
        memory. No other column affects the score.
        """
        return map_texts(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _sigmoid(
                build_feature_matrix(texts, self.cues).worst(self.weights)[0]
                + self.bias
            )
        )


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    *,
    max_toxic: int = 5_000,
    max_unlabelled: int = 50_000,
    penalty: float = 0.03,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model using the ids in ``confirmed`` as positives and all ``docs`` as unlabelled data.

    ``prior`` is the fraction of toxic documents in ``docs``. Training uses a deterministic
    pseudo-random sample of at most ``max_toxic`` confirmed ids and ``max_unlabelled`` of all ids.
    ``penalty`` is the L2 regularization strength relative to the loss on one toxic example.

    Null ids and other columns are ignored. Duplicate ids count once, using the lexicographically
    greatest text. Without confirmed examples, as with empty tables, no text scores above the prior.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie between 0 and 1")
    limit_arrow_batch_size(docs.sparkSession)
    sampled_ids = (
        _sample_ids(confirmed, id_column, max_toxic)
        .selectExpr("id", "true AS toxic", "false AS unlabelled")
        .union(
            _sample_ids(docs, id_column, max_unlabelled).selectExpr(
                "id", "false", "true"
            )
        )
    )
    texts = docs.select(
        F.col(id_column).alias("id"), clean_text(text_column).alias("text")
    )
    with workspace(docs.sparkSession) as materialize:
        sample = materialize(
            texts.join(F.broadcast(sampled_ids), "id")
            .groupBy("id")
            .agg(*(F.max(name).alias(name) for name in ("text", "toxic", "unlabelled")))
        )
        n_toxic, n_unlabelled = sample.agg(
            F.count_if("toxic"), F.count_if("unlabelled")
        ).first()
        if not (n_toxic and n_unlabelled):
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), _logit(prior))
        features = _select_features(sample, n_toxic, n_unlabelled, prior)
        examples = _build_training_examples(sample, features).toArrow().sort_by("id")
    (columns, text_indices), window_counts = (
        flatten_lists(examples["columns"]),
        examples["windows"].to_numpy(),
    )
    rows = (np.cumsum(window_counts) - window_counts)[text_indices] + flatten_lists(
        examples["rows"]
    )[0]
    matrix = SparseFeatureMatrix(
        rows, columns, flatten_lists(examples["values"])[0], window_counts
    )
    label_masks = (examples[label].to_numpy() for label in ("toxic", "unlabelled"))
    weights, bias = minimise_risk(matrix, len(features), *label_masks, prior, penalty)
    return ToxicityModel(features, weights, bias)


def minimise_risk(
    matrix: SparseFeatureMatrix,
    n_features: int,
    toxic: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative logistic PU risk with Adam and return the weights and bias.

    Weights are clipped at zero so that no word can offset a toxic one.
    """
    parameters = np.append(np.zeros(n_features), _logit(prior))
    weights = parameters[:-1]
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _STEPS + 1):
        gradient = compute_risk_gradient(matrix, parameters, toxic, unlabelled, prior)
        gradient[:-1] += penalty * prior / toxic.sum() * weights
        first_moment = _MOMENTUM * first_moment + (1 - _MOMENTUM) * gradient
        second_moment = (
            _SCALE_MEMORY * second_moment + (1 - _SCALE_MEMORY) * gradient**2
        )
        denominator = np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-9
        parameters -= _STEP_SIZE * first_moment / (1 - _MOMENTUM**step) / denominator
        weights.clip(0, out=weights)
    return weights, parameters[-1]


def compute_risk_gradient(
    matrix: SparseFeatureMatrix,
    parameters: np.ndarray,
    toxic: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the gradient of the estimated risk with respect to the weights, then the bias.

    When the estimated loss on clean texts is negative, the weights instead get the gradient that
    increases that loss. The bias is exempt, since it cannot memorise examples.
    """
    positive_weights = prior * toxic / toxic.sum()
    negative_weights = unlabelled / unlabelled.sum() - positive_weights
    max_scores, argmax_rows = matrix.worst(parameters[:-1])
    logits = max_scores + parameters[-1]
    probs = _sigmoid(logits)
    logit_grads = positive_weights * (probs - 1) + negative_weights * probs
    window_grads = np.zeros(matrix.windows.sum())
    window_grads[argmax_rows] = (
        logit_grads
        if negative_weights @ np.logaddexp(0, logits) >= 0
        else -negative_weights * probs
    )
    weight_grads = np.bincount(
        matrix.columns, matrix.values * window_grads[matrix.rows], len(parameters) - 1
    )
    return np.append(weight_grads, logit_grads.sum())


def build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseFeatureMatrix:
    """Count features per window, assigning each word to its first match in ``features``."""
    tokens = tokenize_alphanumeric(texts)
    hashes, is_valid = _hash_word_features(tokens.vocabulary)
    feature_indices = (
        pc.index_in(hashes.ravel(), pa.array(features))
        .fill_null(len(features))
        .to_numpy()
    )
    columns = np.where(
        is_valid, feature_indices.reshape(hashes.shape), len(features)
    ).min(axis=1)[tokens.codes]
    has_feature = columns < len(features)
    text_indices = tokens.owners[has_feature]
    window_counts = np.maximum((tokens.counts - 1) // _STRIDE_WORDS, 1)
    # Each word belongs to the window starting at its stride and to the previous window.
    window_indices = concat_ranges(0, tokens.counts)[
        has_feature
    ] // _STRIDE_WORDS - np.array([[0], [1]])
    in_bounds = (window_indices >= 0) & (window_indices < window_counts[text_indices])
    rows = (window_indices + (np.cumsum(window_counts) - window_counts)[text_indices])[
        in_bounds
    ]
    return SparseFeatureMatrix(
        *_count_sparse_entries(
            rows, columns[has_feature][in_bounds.nonzero()[1], None]
        ),
        window_counts,
    )


def _sample_ids(df: DataFrame, id_column: str, max_ids: int) -> DataFrame:
    ids = df.select(F.col(id_column).alias("id")).dropna().distinct()
    return ids.orderBy(F.xxhash64("id"), "id").limit(max_ids)


def _select_features(
    sample: DataFrame, n_toxic: int, n_unlabelled: int, prior: float
) -> np.ndarray:
    """Select predictive features found in multiple toxic examples, by descending G statistic."""
    toxic = F.col("toxic")
    unlabelled = F.col("unlabelled")
    expected = (toxic + unlabelled) * (n_toxic / (n_toxic + n_unlabelled))
    g_statistic = 2 * (toxic * F.log(toxic / expected) - toxic + expected)
    meets_precision = toxic * (prior / n_toxic) >= unlabelled * (
        _LEAST_PRECISION / n_unlabelled
    )
    selected = (
        sample.mapInArrow(
            _count_feature_occurrences,
            "cue long, toxic long, unlabelled long, examples long",
        )
        .groupBy("cue")
        .agg(*(F.sum(name).alias(name) for name in ("toxic", "unlabelled", "examples")))
        .filter(meets_precision & (toxic > expected) & (g_statistic >= _LEAST_EVIDENCE))
        .filter("examples > 1")
        .select("cue", g_statistic.alias("evidence"))
        .toArrow()
    )
    return selected.sort_by([("evidence", "descending"), ("cue", "ascending")])[
        "cue"
    ].to_numpy()


def _count_feature_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch[chunk] for chunk in chunk_by_bytes(batch["text"])):
            tokens = tokenize_alphanumeric(rows["text"])
            hashes, is_valid = _hash_word_features(tokens.vocabulary)
            features, feature_indices = np.unique(hashes, return_inverse=True)
            text_indices, columns, term_counts = _count_sparse_entries(
                tokens.owners, np.where(is_valid, feature_indices, -1)[tokens.codes]
            )
            toxic, unlabelled = (
                np.asarray(rows[label])[text_indices]
                for label in ("toxic", "unlabelled")
            )
            term_counts = term_counts.clip(max=_MIN_FEATURE_SUPPORT)
            entry_counts = {
                "toxic": term_counts * toxic,
                "unlabelled": term_counts * unlabelled,
                "examples": toxic,
            }
            totals = {
                name: np.bincount(columns, counts, len(features)).astype(np.int64)
                for name, counts in entry_counts.items()
            }
            yield pa.record_batch({"cue": features, **totals}).filter(
                sum(totals.values()) > 0
            )


def _build_training_examples(sample: DataFrame, features: np.ndarray) -> DataFrame:
    def featurize(texts: pa.Array) -> pa.Array:
        matrix = build_feature_matrix(texts, features)
        counts = np.bincount(matrix.owners()[matrix.rows], minlength=len(texts))
        entries = (
            concat_ranges(0, matrix.windows)[matrix.rows],
            matrix.columns,
            matrix.values,
        )
        fields = [*(to_list_array(field, counts) for field in entries), matrix.windows]
        return pa.StructArray.from_arrays(fields, SparseFeatureMatrix._fields)

    schema = "rows array<long>, columns array<long>, values array<double>, windows long"
    featurized = sample.withColumn("matrix", map_texts(featurize, schema, "text"))
    return featurized.select("id", "toxic", "unlabelled", "matrix.*")


def _hash_word_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of each word and its prefixes, and a mask of those it is long enough for."""
    prefix_hashes = [
        hash_strings(pc.utf8_slice_codeunits(vocabulary, 0, n)) for n in _STEM_LENGTHS
    ]
    # Invert the whole-word hash to distinguish it from a prefix with the same letters.
    hashes = np.column_stack([~hash_strings(vocabulary), *prefix_hashes]).view(np.int64)
    return hashes, pc.utf8_length(vocabulary).to_numpy()[:, None] >= (1, *_STEM_LENGTHS)


def _count_sparse_entries(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate each word's row and ``columns`` into (row, column, count) arrays, skipping -1."""
    packed_keys = np.sort((rows[:, None] << 32 | columns)[columns >= 0])
    starts = np.flatnonzero(mark_group_starts(packed_keys))
    return (
        packed_keys[starts] >> 32,
        packed_keys[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(packed_keys)),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
