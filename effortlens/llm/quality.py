"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each whole text becomes a few statistics of its words and characters, transformed so that they
spread evenly. Means and covariances of both classes come from sums over all labelled rows that
the fit may see; each covariance is shrunk towards the pooled variances. A document's score is
the probability that the difference of the two log-densities and the prior give. The densities
use the Mahalanobis distance through a Cholesky factor that is computed once per class.

Defined cases: null and empty texts have all counts 0 and are scored like any other. Labels that
are null or whose document is missing are not used. With fewer than two labelled rows in either
class, every score is the smoothed share of good labels. Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from effortlens.llm.byte_text import byte_hashes, text_blocks
from effortlens.llm.staging import staged

#: Score from which a document counts as good.
THRESHOLD = 0.7
#: Weight of the pooled variances in each class's covariance.
SHRINKAGE = 0.1

STATISTICS = (
    "words", "word_length", "distinct_words", "repeats_last_word", "upper_case", "digits", "symbols", "sentence_ends",
    "words_of_signs",
)
_N = len(STATISTICS)


def _flags(test) -> np.ndarray:
    return np.array([bool(test(chr(b))) if b < 128 else False for b in range(256)])


_UPPER, _DIGIT = _flags(str.isupper), _flags(str.isdigit)
_SYMBOL = _flags(lambda c: c.isprintable() and not c.isalnum() and c not in " .,;:'\"-?()")
_END = _flags(lambda c: c in ".?")
_SIGN = _flags(lambda c: c.isprintable() and not c.isalnum() and c != " ")


def _statistics(texts) -> np.ndarray:
    starts, ends, first_word = texts.words()
    words = np.diff(first_word).astype(float)
    per_word = np.maximum(words, 1)
    sizes = np.maximum(np.diff(texts.offsets), 1)

    def total(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[at]).astype(float)

    hashes = byte_hashes(texts.data, starts, ends)
    document = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first_word))
    distinct = np.unique(document << np.uint64(40) | hashes >> np.uint64(24))
    distinct = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=len(texts))
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (document[1:] == document[:-1])
    signs = _SIGN[texts.data[starts]] & _SIGN[texts.data[ends - 1]] if len(starts) else again
    letters = total(np.ones(0, bool) if not len(texts.data) else ~np.isin(texts.data, (9, 10, 11, 12, 13, 32)), texts.offsets)
    return np.column_stack(
        [
            np.log1p(words),
            np.log1p(letters / per_word),
            np.log((distinct + 1) / (words + 1)) / np.log(words + 2),
            np.sqrt(total(again, first_word) / per_word),
            np.sqrt(total(_UPPER[texts.data], texts.offsets) / sizes),
            np.sqrt(total(_DIGIT[texts.data], texts.offsets) / sizes),
            np.sqrt(total(_SYMBOL[texts.data], texts.offsets) / sizes),
            np.sqrt(total(_END[texts.data], texts.offsets) / per_word),
            np.sqrt(total(signs, first_word) / per_word),
        ]
    )


def document_statistics(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id and ``statistics``, in the order of ``STATISTICS``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column("text")):
                values = pa.array(_statistics(texts).ravel())
                lists = pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * _N, values)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), lists], names=["doc_id", "statistics"])

    columns = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return columns.mapInArrow(measure, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Log-density difference of two normal distributions, plus the prior's log-odds."""

    log_odds: float
    means: np.ndarray | None = None
    inverse_factors: np.ndarray | None = None
    log_determinants: np.ndarray | None = None

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """The probability that each row of ``statistics`` belongs to a good document."""
        difference = np.full(len(statistics), self.log_odds)
        if self.means is not None:
            for label, sign in ((1, 1), (0, -1)):
                scaled = (statistics - self.means[label]) @ self.inverse_factors[label].T
                difference += sign * -0.5 * ((scaled**2).sum(axis=1) + self.log_determinants[label])
        return 1 / (1 + np.exp(-np.clip(difference, -500, 500)))


def fit_quality_model(statistics: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit on all rows of ``labels`` (doc_id, quality 0 or 1) that have statistics."""
    known = labels.filter("quality in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    pairs = [(i, j) for i in range(_N) for j in range(i + 1)]
    sums = [F.sum(F.get("statistics", i)).alias(f"s{i}") for i in range(_N)]
    products = [F.sum(F.get("statistics", i) * F.get("statistics", j)).alias(f"p{i}_{j}") for i, j in pairs]
    rows = statistics.join(known, "doc_id").groupBy("quality").agg(F.count("*").alias("n"), *sums, *products).collect()  # two rows
    found = {row["quality"]: row for row in rows}
    count = [found[label]["n"] if label in found else 0 for label in (0, 1)]
    log_odds = float(np.log((count[1] + 1) / (count[0] + 1)))
    if min(count) < 2:
        return QualityModel(log_odds)
    means = np.array([[found[label][f"s{i}"] / count[label] for i in range(_N)] for label in (0, 1)])
    covariances = np.zeros((2, _N, _N))
    for label in (0, 1):
        for i, j in pairs:
            covariances[label, i, j] = covariances[label, j, i] = found[label][f"p{i}_{j}"] / count[label] - means[label, i] * means[label, j]
    pooled = np.einsum("lii,l->i", covariances, np.array(count) / sum(count))
    shrunk = (1 - shrinkage) * covariances + shrinkage * np.diag(np.maximum(pooled, 0) + 1e-4)
    factors = np.linalg.cholesky(shrunk)
    determinants = 2 * np.log(np.einsum("lii->li", factors)).sum(axis=1)
    return QualityModel(log_odds, means, np.linalg.inv(factors), determinants)


def quality_scores(documents: DataFrame, labels: DataFrame, held_out: Column, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted.

    ``held_out`` is a condition on doc_id; the model learns from no label for which it is true.
    """
    statistics = staged(document_statistics(documents), "statistics")
    model = fit_quality_model(statistics, labels.filter(~held_out))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("statistics").flatten().to_numpy(zero_copy_only=False).reshape(-1, _N)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(rows))], names=["doc_id", "score"])

    return statistics.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def good_documents(documents: DataFrame, labels: DataFrame, held_out: Column, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` without those that the classifier rejects, all columns unchanged."""
    rejected = quality_scores(documents, labels, held_out, threshold).filter("predicted = 0")
    rejected = rejected.select(F.col("doc_id").alias("rejected_id")).distinct().hint("merge")
    return documents.join(rejected, documents["doc_id"].eqNullSafe(rejected["rejected_id"]), "left_anti")
