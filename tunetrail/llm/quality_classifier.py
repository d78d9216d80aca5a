"""Classify document quality with regularised quadratic discriminant analysis over text features.

Each class is modelled as a Gaussian over twelve features. Its covariance is shrunk toward the pooled covariance and
then toward its own diagonal (Friedman, "Regularized Discriminant Analysis"), and factorised once. Scoring then takes a
single pass over the texts, without a shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tunetrail.llm.batches import as_bytes, apply_text_udf, matrix_to_list_array
from tunetrail.llm.corpus import sample_labelled_docs
from tunetrail.llm.learning import sigmoid
from tunetrail.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    tokenize,
    build_translation_table,
)

_WORD_RULE = build_translation_table(WHITESPACE, lower_case=True)

# The bytes counted for each character class. A UTF-8 lead byte counts as a letter.
_CHARACTER_CLASSES = {
    "letters": string.ascii_letters.encode() + bytes(range(0xC0, 0x100)),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".,;:?",
    "symbols": b"!#$%&*<>\\^_`{|}~",
    "line_breaks": b"\n",
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in members for members in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)
_NUM_FEATURES = len(_CHARACTER_CLASSES) + 6

# Smoothing terms added to the ratio denominators, so that a few characters cannot make a short text an outlier.
_PADDING_BYTES, _PADDING_WORDS = 50, 10
_MIN_VARIANCE = 1e-3


def compute_document_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: the square roots of ratios (to stabilise variance) and the logs of sizes."""
    histograms = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in as_bytes(texts)
        ]
    )
    n_bytes = histograms.sum(axis=1)
    words = tokenize(texts, _WORD_RULE)
    char_ratios = histograms @ _BYTE_CLASS_MATRIX / (n_bytes + _PADDING_BYTES)[:, None]
    word_ratios = _compute_word_stats(words) / (words.counts + _PADDING_WORDS)[:, None]
    mean_word_length = (n_bytes + _PADDING_BYTES) / (words.counts + _PADDING_WORDS)
    log_sizes = np.log([words.counts + _PADDING_WORDS, mean_word_length]).T
    return np.hstack([np.sqrt(char_ratios), np.sqrt(word_ratios), log_sizes])


def _compute_word_stats(words: TokenizedTexts) -> np.ndarray:
    """Count each text's distinct words, occurrences of its most frequent word, consecutive repeats and short words."""
    n_texts = len(words.counts)
    text_indices = np.repeat(np.arange(n_texts), words.counts)
    keys = text_indices << 32 | words.ids
    distinct_keys, term_freqs = np.unique(keys, return_counts=True)
    max_term_freq = np.zeros(n_texts, np.int64)
    np.maximum.at(max_term_freq, distinct_keys >> 32, term_freqs)
    is_short = pc.binary_length(words.vocabulary).to_numpy() <= 3
    indices_by_stat = (
        distinct_keys >> 32,
        text_indices[1:][keys[1:] == keys[:-1]],
        text_indices[is_short[words.ids]],
    )
    n_distinct, n_repeats, n_short = (
        np.bincount(indices, minlength=n_texts) for indices in indices_by_stat
    )
    return np.column_stack([n_distinct, max_term_freq, n_repeats, n_short])


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian weighted by its class prior, with the covariance stored as its inverse Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> ClassDensity:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = np.einsum("nj,ij->ni", features - self.mean, self.inverse_factor)
        return self.log_weight - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, pooling: float, shrinkage: float
    ) -> QualityModel:
        """Fit one Gaussian per class. If a class has no examples, every text scores the smoothed positive rate."""
        features_by_class = [features[labels == label] for label in (0, 1)]
        priors = [
            (len(samples) + 1) / (len(labels) + 2) for samples in features_by_class
        ]
        identity = np.eye(features.shape[1])
        if not all(map(len, features_by_class)):
            return cls(
                *(
                    ClassDensity.of(np.zeros(len(identity)), identity, prior)
                    for prior in priors
                )
            )

        covariances = [
            np.cov(samples, rowvar=False, bias=True) for samples in features_by_class
        ]
        pooled_cov = np.average(covariances, axis=0, weights=priors)
        densities = []
        for samples, class_cov, prior in zip(features_by_class, covariances, priors):
            blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
            shrunk_cov = (1 - shrinkage) * blended_cov + (
                shrinkage * blended_cov + _MIN_VARIANCE
            ) * identity
            densities.append(ClassDensity.of(samples.mean(axis=0), shrunk_cov, prior))
        return cls(*densities)

    def chance_good(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.good.log_density(features) - self.poor.log_density(features)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Train on at most ``max_examples`` of the documents that ``labels (doc_id, label)`` marks 1 (good) or 0 (poor).

    Only the examples' feature vectors are collected to the driver, one row per id.
    """
    features = apply_text_udf(
        lambda texts: matrix_to_list_array(compute_document_features(texts)),
        "array<double>",
        "text",
    )
    featurized = sample_labelled_docs(docs, labels, max_examples).select(
        "doc_id", "label", features.alias("statistics")
    )
    examples = (
        featurized.groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
    )
    examples = examples.sort_by("doc_id")
    feature_matrix = (
        pc.list_flatten(examples["statistics"]).to_numpy().reshape(-1, _NUM_FEATURES)
    )
    return QualityModel.fit(
        feature_matrix, examples["label"].to_numpy(), pooling, shrinkage
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that the text is good, and ``predicted``, which is 1 if ``score >= threshold``.

    The score depends only on the text, which is never truncated, so duplicate rows get the same score.
    A null text is scored as an empty string.
    """
    score = apply_text_udf(
        lambda texts: pa.array(model.chance_good(compute_document_features(texts))),
        "double",
        "text",
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )
