"""Text quality classification (prose vs. junk) with regularised quadratic discriminant analysis.

Each text is reduced to a few features that need no dictionary, so they work in any language with
whitespace-delimited words. Each class is modelled as a Gaussian over these features. Prose clusters
tightly while junk deviates in many directions, which per-class covariances capture and a linear
model does not. The covariances are shrunk as in Friedman, "Regularized discriminant analysis"
(1989), so that a few dozen labels suffice.

Fitting aggregates moments over all labelled rows in Spark. Scoring is map-only, with no shuffle.
"""

import unicodedata
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierpay.llm.text import (
    TokenizedTexts,
    mark_group_starts,
    has_words,
    to_list_array,
    map_texts,
    tokenize_whitespace,
)

FEATURE_NAMES = (
    "words",
    "word_length",
    "capitals",
    "digits",
    "symbols",
    "letterless_words",
    "stutters",
    "repeated_pairs",
)
_LETTER, _CAPITAL, _DIGIT, _STOP, _SYMBOL = range(5)
_PUNCTUATION_CHARS = ".,;:?'\"()-"

# Smooth the ratios as if each text had this many additional typical words, since ratios computed
# from very short texts are noisy.
_PRIOR_WORDS = 20
_PRIOR_WORD_LENGTH = 6
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: its prior, its mean, and the Cholesky factor of its covariance."""

    prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)``, up to an additive constant."""
        mahalanobis = np.square(
            np.linalg.solve(self.factor, (features - self.mean).T)
        ).sum(axis=0)
        return (
            np.log(self.prior) - np.log(self.factor.diagonal()).sum() - mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    junk: Gaussian
    prose: Gaussian

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or has no words.

        Each text is scored whole and must fit in a task's memory. No other column is used.
        """
        probability = map_texts(
            lambda texts: pa.array(self.posterior(extract_features(texts))),
            "double",
            text,
        )
        return F.when(has_words(text), probability).otherwise(0.0)

    def posterior(self, features: np.ndarray) -> np.ndarray:
        log_odds = self.prose.log_density(features) - self.junk.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.01,
    shrinkage: float = 0.02,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the classifier on every document that ``labels`` marks as good (1) or junk (0).

    Each class covariance is shrunk by ``pooling`` towards the pooled covariance, and by
    ``shrinkage`` towards the diagonal of the overall covariance.

    Null ids, other label values and extra columns are ignored. Duplicate documents or labels count
    once per occurrence. If either class has no examples, as with empty tables, every text with
    words gets the same score: the smoothed fraction of good documents.
    """
    features = map_texts(_extract_feature_lists, "array<double>", text_column)
    features_df = docs.select(F.col(id_column).alias("id"), features.alias("x"))
    targets_df = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("y")
    )
    moments = _compute_class_moments(
        features_df.join(targets_df.filter("y IN (0, 1)"), "id")
    )
    return fit_discriminant(moments, pooling, shrinkage)


def fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Fit the model from each class's summed outer products of ``(1, features)``."""
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must be in [0, 1] and shrinkage in (0, 1]")
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        identity = np.eye(len(FEATURE_NAMES))
        return QualityModel(
            *(Gaussian(prior, identity[0] * 0, identity) for prior in priors)
        )
    means, covariances = map(np.array, zip(*map(_mean_and_covariance, moments)))
    pooled = np.average(covariances, axis=0, weights=counts)
    variances = (
        _mean_and_covariance(moments.sum(axis=0))[1].diagonal().clip(_MIN_VARIANCE)
    )
    blended = (1 - pooling) * covariances + pooling * pooled
    factors = np.linalg.cholesky(
        (1 - shrinkage) * blended + shrinkage * np.diag(variances)
    )
    return QualityModel(*map(Gaussian, priors, means, factors))


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in ``FEATURE_NAMES`` order.

    Sizes get a log transform and ratios an arcsine square root, to bring both closer to normal.
    """
    words = tokenize_whitespace(texts)
    vocab_char_counts = _count_character_classes(words.vocabulary)
    char_counts = np.column_stack(
        [words.per_text(counts[words.codes]) for counts in vocab_char_counts.T]
    )
    letterless = words.per_text(
        (vocab_char_counts[:, _LETTER] + vocab_char_counts[:, _CAPITAL] == 0)[
            words.codes
        ]
    )
    total_words = words.counts + _PRIOR_WORDS
    total_chars = char_counts.sum(axis=1) + _PRIOR_WORDS * _PRIOR_WORD_LENGTH
    ratios = [
        *(
            char_counts[:, char_class] / total_chars
            for char_class in (_CAPITAL, _DIGIT, _SYMBOL)
        ),
        *(count / total_words for count in (letterless, *_count_repetitions(words))),
    ]
    sizes = [total_words, total_chars / total_words]
    return np.column_stack([*np.log(sizes), *np.arcsin(np.sqrt(ratios))])


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        extract_features(texts).ravel(), np.full(len(texts), len(FEATURE_NAMES))
    )


def _count_character_classes(vocabulary: pa.Array) -> np.ndarray:
    """Count each vocabulary word's characters by character class."""
    concatenated = "".join(vocabulary.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(concatenated.encode("utf-32-le"), np.uint32)
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.int8)
    class_lookup[distinct_code_points] = [
        _classify_character(chr(code_point)) for code_point in distinct_code_points
    ]
    shape = len(vocabulary), _SYMBOL + 1
    flat_indices = (
        np.repeat(np.arange(shape[0]) * shape[1], pc.utf8_length(vocabulary))
        + class_lookup[code_points]
    )
    return np.bincount(flat_indices, minlength=shape[0] * shape[1]).reshape(shape)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    is_punctuation = character in _PUNCTUATION_CHARS or (
        category[0] == "P" and not character.isascii()
    )
    return _STOP if is_punctuation else _SYMBOL


def _count_repetitions(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Count the consecutive duplicate words and the repeated bigrams in each text."""
    same_text = ~mark_group_starts(words.owners)[1:]
    previous = words.codes[:-1][same_text]
    current = words.codes[1:][same_text]
    text_indices = words.owners[1:][same_text]
    vocab_size = len(words.vocabulary)
    bigrams = np.sort((text_indices * vocab_size + previous) * vocab_size + current)
    repeat_masks = previous == current, ~mark_group_starts(bigrams)
    return tuple(
        np.bincount(text_indices[mask], minlength=len(words.counts))
        for mask in repeat_masks
    )


def _compute_class_moments(labelled: DataFrame) -> np.ndarray:
    terms = ["1D", *(f"x[{i}]" for i in range(len(FEATURE_NAMES)))]
    products = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    moments = np.zeros((2, len(terms), len(terms)))
    rows, columns = np.triu_indices(len(terms))
    for label, sums in (
        labelled.groupBy("y").agg(F.expr(f"array({products})")).collect()
    ):
        moments[label, rows, columns] = moments[label, columns, rows] = sums
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
