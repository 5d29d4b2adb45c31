"""Text quality classifier: regularised quadratic discriminant analysis of document statistics.

Each document becomes a few transformed counts (how often words repeat, how well the text
compresses, shares of capitals, digits and signs, word length). Each class has a mean and
a covariance, shrunk towards its diagonal; a document's score compares the two Gaussian log
densities, each from a Mahalanobis distance by the class's Cholesky factor.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = bytes(range(48, 58))
SPACE = b" \t\n\v\f\r"
COMMON_SIGNS = b".,;:'\"-?()"
#: Share of the diagonal in a class covariance, and the variance added to every statistic.
SHRINKAGE = 0.1
RIDGE = 1e-3
#: Compression is measured on blocks of this many bytes, all over the text, so that long texts
#: don't look repetitive only for being long.
BLOCK = 4096
#: Every share starts from that of ordinary prose, as if this many bytes or words of it had been
#: seen before, so that a few words alone don't make a short text look odd.
PRIOR_BYTES, PRIOR_WORDS = 300, 50
N_STATISTICS = 8


def statistics(text: str) -> list[float]:
    """The transformed statistics of a whole text; an empty text has those of ordinary prose."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    size, n_words = len(data), len(words)

    def count(chars: bytes) -> int:
        return size - len(data.translate(None, chars))

    def share(part: float, usual: float, whole: int = size, prior: int = PRIOR_BYTES) -> float:
        return float(np.log((part + usual * prior) / (whole + prior)))

    upper, spaces, digits, signs = count(UPPER), count(SPACE), count(DIGITS), count(COMMON_SIGNS)
    odd = size - upper - spaces - digits - signs - count(LOWER)
    packed = sum(len(zlib.compress(data[i:i + BLOCK], 1)) - 11 for i in range(0, size, BLOCK))
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return [share(upper, 0.02), share(odd, 0.002), share(digits, 0.002), share(signs, 0.02), share(packed, 0.45),
            share(repeats, 0.01, n_words, PRIOR_WORDS), share(len(set(words)), 0.8, n_words, PRIOR_WORDS),
            share(size - spaces, 5.5, n_words, PRIOR_WORDS)]


@F.pandas_udf(ArrayType(DoubleType()))
def document_statistics(texts: pd.Series) -> pd.Series:
    return texts.fillna("").map(statistics)


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two Gaussians over document statistics; ``whiten`` holds inverse Cholesky factors."""

    means: np.ndarray
    whiten: np.ndarray
    log_norms: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row belongs to class 1."""
        densities = [norm - 0.5 * (((x - mean) @ white.T) ** 2).sum(axis=1)
                     for mean, white, norm in zip(self.means, self.whiten, self.log_norms)]
        return 1 / (1 + np.exp(np.clip(densities[0] - densities[1], -500, 500)))


def fit(labelled: DataFrame) -> QuadraticDiscriminant:
    """Fit on ``(label int, x array<double>)``, using all rows: Spark sums up counts, means and
    cross products, and only these few numbers reach the driver.

    A class without rows gets the other's Gaussian; without any rows every score is 0.5.
    """
    d = N_STATISTICS
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = {r["label"]: r for r in labelled.where("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), *[F.sum(F.col("x")[i]).alias(f"s{i}") for i in range(d)],
        *[F.sum(F.col("x")[i] * F.col("x")[j]).alias(f"p{i}_{j}") for i, j in pairs]).collect()}
    means, whiten, norms = np.zeros((2, d)), np.stack([np.eye(d)] * 2), np.zeros(2)
    total = sum(r["n"] for r in sums.values())
    for label, r in sums.items():
        mean = np.array([r[f"s{i}"] for i in range(d)]) / r["n"]
        cov = np.empty((d, d))
        for i, j in pairs:
            cov[i, j] = cov[j, i] = r[f"p{i}_{j}"] / r["n"] - mean[i] * mean[j]
        cov = (1 - SHRINKAGE) * cov + np.diag(SHRINKAGE * np.diag(cov) + RIDGE)
        factor = np.linalg.cholesky(cov)
        means[label], whiten[label] = mean, np.linalg.inv(factor)
        norms[label] = np.log(r["n"] / total) - np.log(np.diag(factor)).sum()
    if len(sums) == 1:
        (have,) = sums
        means[1 - have], whiten[1 - have], norms[1 - have] = means[have], whiten[have], norms[have]
    return QuadraticDiscriminant(means, whiten, norms)


def labelled_statistics(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(label, x)`` of the documents that ``labels`` (doc_id, quality) rates. Texts stay where
    they are: only ids meet the labels before statistics are taken."""
    rated = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    measured = documents.where("doc_id is not null").select("doc_id", document_statistics("text").alias("x"))
    return measured.join(rated, "doc_id").select("label", "x")


def with_quality(documents: DataFrame, model: QuadraticDiscriminant, column: str = "score") -> DataFrame:
    """Add the probability that a document is of good quality. Null texts count as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = [statistics(t) for t in texts.fillna("")]
            yield pd.Series(model.score(np.array(rows)) if rows else [], dtype="float64")

    return documents.withColumn(column, score("text"))
