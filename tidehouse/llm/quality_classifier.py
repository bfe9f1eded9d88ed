"""Quality scoring using regularised quadratic discriminant analysis (Friedman, 1989) on document statistics.

Each class is modelled as a Gaussian over log-ratio features. High-quality text forms one tight cluster while
low-quality text deviates in many directions, which per-class covariances capture and a linear boundary cannot.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, expr, lit, log, log1p

from tidehouse.llm.statistics import smoothed_ratio
from tidehouse.llm.tasks import ship_library

# (numerator, denominator, offset). The offset is added before the log to dampen differences between smaller ratios.
_RATIOS = (
    ("word_chars", "n_words", 1),
    ("n_symbols", "word_chars", 0.01),
    ("n_punctuation", "word_chars", 0.02),
    ("n_capitals", "word_chars", 0.05),
    ("n_digits", "word_chars", 0.05),
    ("n_distinct_words", "n_words", 0.1),
    ("n_top_word", "n_words", 0.05),
    ("n_repeat_words", "n_words", 0.1),
    ("n_dup_lines", "n_lines", 0.1),
    ("n_lines", "n_words", 0.02),
)


def feature_columns() -> list[Column]:
    """Return log-transformed features of the ``with_statistics`` columns. They are finite even for empty texts."""
    return [
        log1p("n_words"),
        *(log(smoothed_ratio(num, denom) + offset) for num, denom, offset in _RATIOS),
    ]


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian with a precomputed whitening matrix (the covariance's inverse Cholesky factor)."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        """Build a Gaussian from a mean and a positive definite covariance matrix."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant: -(squared Mahalanobis distance + log-determinant) / 2."""
        squared_distances = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return np.log(self.whitening.diagonal()).sum() - squared_distances / 2


@dataclass(frozen=True)
class QualityClassifier:
    """A binary classifier defined by the densities of labels 0 and 1 and the prior log-odds of label 1."""

    bad: Gaussian
    good: Gaussian
    prior_log_odds: float

    @classmethod
    def fit(
        cls, examples: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
    ) -> QualityClassifier:
        """Fit on all rows with statistics and a ``label`` of 0 or 1. Only their moments are collected to the driver.

        Each class covariance is shrunk towards the pooled covariance by ``pooling`` (more for classes with few
        examples), then towards a scaled identity matrix by ``shrinkage``. Duplicate rows are counted individually.
        If either class has no examples, every document's score is the smoothed prior of label 1.
        """
        counts, sums, products = _moments(examples)
        num_features = sums.shape[1]
        prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            standard_normal = Gaussian.of(np.zeros(num_features), np.eye(num_features))
            return cls(standard_normal, standard_normal, prior_log_odds)

        means = sums / counts[:, None]
        scatters = products - np.einsum("ci,cj->cij", sums, means)
        pooled_covariance = scatters.sum(axis=0) / counts.sum()
        densities = []
        for count, mean, scatter in zip(counts, means, scatters, strict=True):
            pooled_weight = max(pooling, num_features / (num_features + count))
            covariance = (
                1 - pooled_weight
            ) * scatter / count + pooled_weight * pooled_covariance
            ridge = np.eye(num_features) * (
                shrinkage * covariance.trace() / num_features + 1e-6
            )
            densities.append(Gaussian.of(mean, (1 - shrinkage) * covariance + ridge))
        return cls(*densities, prior_log_odds)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        log_odds = (
            self.good.log_density(features)
            - self.bad.log_density(features)
            + self.prior_log_odds
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Add the probability of label 1 as ``score`` to rows with statistics, overwriting any existing ``score``.

        Null and empty texts have all-zero statistics and are scored like any other text.
        """
        ship_library(doc_stats.sparkSession)

        @arrow_udf("double")
        def predict_quality(features: pa.Array) -> pa.Array:
            return pa.array(
                self.probability(
                    features.flatten().to_numpy().reshape(-1, len(self.good.mean))
                )
            )

        return doc_stats.withColumn("score", predict_quality(array(*feature_columns())))


def _moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the example count, feature sums and sums of pairwise feature products for each label."""
    terms = [lit(1.0), *feature_columns()]
    features = examples.filter(col("label").isin(0, 1)).select(
        "label", *(x.alias(f"x{n}") for n, x in enumerate(terms))
    )
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    moments, (row_idx, col_idx) = np.zeros((2, len(terms), len(terms))), np.transpose(
        pairs
    )
    for label, *sums in (
        features.groupBy("label")
        .agg(*(expr(f"sum(x{a} * x{b})") for a, b in pairs))
        .collect()
    ):
        moments[label, row_idx, col_idx] = moments[label, col_idx, row_idx] = sums
    return moments[:, 0, 0], moments[:, 0, 1:], moments[:, 1:, 1:]
