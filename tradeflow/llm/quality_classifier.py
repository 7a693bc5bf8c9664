"""Document quality by regularised quadratic discriminant analysis.

Every text becomes a short vector of transformed statistics. Each label's
vectors get a mean and a covariance, shrunk towards the pooled variances; the
score compares the two Gaussian log-densities, whose Mahalanobis terms use
Cholesky factors computed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.storage import stored
from tradeflow.llm.words import hash_words, slices, text_bytes, windows

SHRINKAGE = 0.1
# Pooled variance below which a statistic counts as constant.
LEAST_VARIANCE = 1e-3

_SYMBOLS, _UPPER, _DIGITS, _POINTS = (np.isin(np.arange(256), np.frombuffer(chars, np.uint8)) for chars in (
    b"#*$%&|<>=@_~^{}[]\\", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?"))
FEATURES = ("words", "word_length", "symbols", "upper", "digits", "points", "distinct", "distinct_pairs")


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log odds of a share, with half a case added on both sides."""
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text. Empty texts have a row like any other."""
    data, offsets = text_bytes(texts)
    hashes, _, bounds = hash_words(data, offsets)
    pairs = windows(hashes, 2)
    n_words = np.diff(bounds)
    size = np.diff(offsets)

    def count(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        return np.diff(total[offsets])

    distinct, distinct_pairs = np.zeros((2, len(n_words)))
    for row, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if end > start:
            distinct[row] = len(np.unique(hashes[start:end]))
            distinct_pairs[row] = len(np.unique(pairs[start:end - 1]))
    return np.column_stack([
        np.log1p(n_words), np.log((size + 1) / (n_words + 1)), _share(count(_SYMBOLS), size),
        _share(count(_UPPER), size), _share(count(_DIGITS), size), _share(count(_POINTS), size),
        np.log((distinct + 1) / (n_words + 1)), np.log((distinct_pairs + 1) / (np.maximum(n_words - 1, 0) + 1))])


def _statistics_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            values = text_statistics(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), *map(pa.array, values.T)],
                                             ["doc_id", *FEATURES])


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, *FEATURES) per row of docs, written once for fitting and scoring."""
    schema = ", ".join(["doc_id long", *(f"{name} double" for name in FEATURES)])
    return stored(docs.select("doc_id", "text").mapInArrow(_statistics_rows, schema), "document-statistics")


class QuadraticDiscriminant:
    """Two Gaussians, for label 0 and label 1."""

    def __init__(self, counts: np.ndarray, sums: np.ndarray, products: np.ndarray) -> None:
        """Per label: number of rows, sum of x, sum of x x'."""
        width = sums.shape[1]
        means = sums / np.maximum(counts, 1)[:, None]
        scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
        pooled = np.maximum(np.diagonal(scatter.sum(axis=0)) / max(1.0, counts.sum() - 2), LEAST_VARIANCE)
        self.means = means
        self.log_prior = np.log((counts + 1) / (counts.sum() + 2))
        self.fitted = bool((counts > 0).all())
        factors = []
        for label in (0, 1):
            own = scatter[label] / max(1.0, counts[label] - 1)
            weight = max(SHRINKAGE, min(1.0, width / max(counts[label], 1)))
            factors.append(np.linalg.cholesky((1 - weight) * own + weight * np.diag(pooled)))
        self.whiten = [np.linalg.inv(factor) for factor in factors]
        self.log_volume = [float(np.log(np.diagonal(factor)).sum()) for factor in factors]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1; the prior alone if a label had no rows."""
        log_density = [np.full(len(x), self.log_prior[label]) for label in (0, 1)]
        if self.fitted:
            for label in (0, 1):
                away = (x - self.means[label]) @ self.whiten[label].T
                log_density[label] -= 0.5 * (away**2).sum(axis=1) + self.log_volume[label]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def fit_quality(statistics: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Fit on every labelled row; only sums per label reach the driver.

    labels: (doc_id, quality 0 or 1). Other values, nulls and documents with
    both labels are left out.
    """
    agreed = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
              .where("quality = highest").drop("highest"))
    rows = statistics.join(agreed, "doc_id")
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    sums = rows.groupBy("quality").agg(F.count("*"), *[F.sum(a) for a in FEATURES],
                                       *[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).collect()
    width = len(FEATURES)
    counts, totals, products = np.zeros(2), np.zeros((2, width)), np.zeros((2, width, width))
    for label, n, *values in sums:
        counts[label], totals[label] = n, values[:width]
        upper = np.zeros((width, width))
        upper[np.triu_indices(width)] = values[width:]
        products[label] = upper + upper.T - np.diag(np.diagonal(upper))
    return QuadraticDiscriminant(counts, totals, products)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) per row of docs (doc_id, text); score is the probability
    that the text has quality 1.

    Learns from all documents that labels (doc_id, quality) names. Null texts
    count as empty; both get the score of their statistics. Without rows of
    both labels every score is the labels' share. Other columns are ignored.
    """
    statistics = document_statistics(docs)
    model = fit_quality(statistics, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.column_stack([batch.column(name).to_numpy() for name in FEATURES])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(x))], ["doc_id", "score"])

    return statistics.mapInArrow(score, "doc_id long, score double")
