"""Quality classifier using regularised quadratic discriminant analysis of document features (Friedman, 1989).

Each class is modelled as a Gaussian over log sizes and log-odds of proportions. Its covariance is shrunk towards the
pooled covariance of both classes, and then towards its own diagonal. The Cholesky factors are computed once, when the
model is fitted; a document is then scored from its Mahalanobis distances to the two classes.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.batches import (
    to_list_array,
    hash_words,
    map_slices,
    lengths_to_offsets,
    cache_per_worker,
    split_words,
)
from lakewright.llm.corpus import sanitize_text
from lakewright.llm.sketches import distinct_shingles

FEATURE_NAMES = (
    "words",
    "word_length",
    "words_per_line",
    "upper_case",
    "digits",
    "sentence_marks",
    "other_signs",
    "short_words",
    "distinct_words",
    "distinct_triples",
)
LETTER, UPPER, DIGIT, SENTENCE_MARK, SIGN, SPACE, LINE_END = CHARACTER_CLASSES = range(
    7
)
SHORT_WORD_LENGTH = 3

POOLING = 0.1
SHRINKAGE = 0.1
# Keeps the covariance positive definite when a feature has zero variance.
MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian parameters of one class: mean, lower Cholesky factor of the covariance, and log prior."""

    mean: np.ndarray
    factor: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        whitened = features - self.mean
        for i, row in enumerate(self.factor):
            whitened[:, i] = (whitened[:, i] - whitened[:, :i] @ row[:i]) / row[i]
        return (
            self.log_prior
            - np.log(np.diag(self.factor)).sum()
            - (whitened**2).sum(axis=1) / 2
        )


@dataclass(frozen=True)
class DiscriminantModel:
    """Binary classifier defined by the class densities for labels 0 and 1."""

    negative: ClassDensity
    positive: ClassDensity

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row."""
        return np.exp(
            -np.logaddexp(
                0,
                self.negative.log_density(features)
                - self.positive.log_density(features),
            )
        )


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Return ``(doc_id, features)`` per row, with the transformed ``FEATURE_NAMES`` computed from the text alone.

    Counts are smoothed, so null or empty text also yields finite values.
    """
    get_char_classes = cache_per_worker(
        documents.sparkSession,
        lambda table: np.frombuffer(table, np.uint8),
        _build_char_class_table(),
    )

    def featurize_batch(batch: pa.RecordBatch) -> list:
        features = _compute_features(batch["text"], get_char_classes())
        return [
            batch["doc_id"],
            to_list_array(
                features.ravel(), np.arange(len(batch) + 1) * len(FEATURE_NAMES)
            ),
        ]

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return map_slices(texts, featurize_batch, "doc_id bigint, features array<double>")


def fit_discriminant(
    examples: DataFrame,
    dimensions: int = len(FEATURE_NAMES),
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> DiscriminantModel:
    """Fit the model on all ``(features, label)`` rows labelled 0 or 1. Only two rows of moments are collected.

    A class with no examples reuses the other class's density, so every score is then the Laplace-smoothed prior of
    label 1, which is 0.5 if there are no examples at all.
    """
    feature_cols = [F.col("features")[i] for i in range(dimensions)]
    upper_indices = np.triu_indices(dimensions)
    products = (
        F.avg(feature_cols[i] * feature_cols[j]) for i, j in zip(*upper_indices)
    )
    by_label = examples.filter(F.col("label").isin(0, 1)).groupBy(
        F.col("label").cast("int")
    )
    moments = by_label.agg(
        F.count("*"), F.array(*map(F.avg, feature_cols)), F.array(*products)
    ).collect()

    counts = np.zeros(2)
    means = np.zeros((2, dimensions))
    covariances = np.zeros((2, dimensions, dimensions))
    for label, count, mean, mean_products in moments:
        second_moment = np.zeros((dimensions, dimensions))
        second_moment[upper_indices] = second_moment.T[upper_indices] = mean_products
        class_idx = label if len(moments) == 2 else slice(None)
        counts[label], means[class_idx], covariances[class_idx] = (
            count,
            mean,
            second_moment - np.outer(mean, mean),
        )

    priors = (counts + 1) / (counts.sum() + 2)
    pooled = np.tensordot(priors, covariances, 1)

    def build_density(label: int) -> ClassDensity:
        blended = (1 - pooling) * covariances[label] + pooling * pooled
        shrunk = (1 - shrinkage) * blended + np.diag(
            shrinkage * np.diag(blended) + MIN_VARIANCE
        )
        return ClassDensity(
            means[label], np.linalg.cholesky(shrunk), float(np.log(priors[label]))
        )

    return DiscriminantModel(build_density(0), build_density(1))


def score_documents(features: DataFrame, model: DiscriminantModel) -> DataFrame:
    """Return ``(doc_id, score)`` per row of :func:`extract_document_features`, scored as the probability of label 1."""

    def score_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            model.probability(
                batch["features"].flatten().to_numpy().reshape(len(batch), -1)
            ),
        ]

    return map_slices(
        features.select("doc_id", "features"),
        score_batch,
        "doc_id bigint, score double",
    )


def _compute_features(texts: pa.Array, char_classes: np.ndarray) -> np.ndarray:
    code_points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    n_classes = len(CHARACTER_CLASSES)
    bin_indices = np.repeat(
        np.arange(len(texts)) * n_classes, pc.utf8_length(texts).to_numpy()
    )
    bin_indices += char_classes[code_points]
    char_counts = (
        np.bincount(bin_indices, minlength=len(texts) * n_classes)
        .reshape(-1, n_classes)
        .T
    )
    n_visible = char_counts[:SPACE].sum(axis=0)

    words, offsets = split_words(texts)
    n_words = np.diff(offsets)
    n_short = np.diff(
        lengths_to_offsets(pc.utf8_length(words).to_numpy() <= SHORT_WORD_LENGTH)[
            offsets
        ]
    )
    hashes, indices = hash_words(words)
    n_unigrams, n_trigrams = (
        np.diff(distinct_shingles(hashes[indices], offsets, width)[1])
        for width in (1, 3)
    )

    def log_odds(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        proportion = (count + 0.5) / (total + 1)
        return np.log((proportion + 0.01) / (1.01 - proportion))

    return np.column_stack(
        [
            np.log1p(n_words),
            np.log((n_visible + 1) / (n_words + 1)),
            np.log((n_words + 1) / (char_counts[LINE_END] + 1)),
            *(
                log_odds(char_counts[char_class], n_visible)
                for char_class in (UPPER, DIGIT, SENTENCE_MARK, SIGN)
            ),
            *(log_odds(count, n_words) for count in (n_short, n_unigrams, n_trigrams)),
        ]
    )


@cache
def _build_char_class_table() -> bytes:
    """Build a lookup table from Unicode code point to character class."""
    class_by_category = {"Lu": UPPER, "L": LETTER, "M": LETTER, "N": DIGIT, "Z": SPACE}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = bytearray(
        class_by_category.get(name, class_by_category.get(name[0], SIGN))
        for name in categories
    )
    for characters, char_class in (
        (".,;:?", SENTENCE_MARK),
        ("\t\v\f\r", SPACE),
        ("\n", LINE_END),
    ):
        for character in characters:
            table[ord(character)] = char_class
    return bytes(table)
