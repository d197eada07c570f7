"""A quality score for documents, learned from labelled ones by quadratic discriminant analysis.

A few statistics of each text, transformed so that they spread evenly, are taken as one
normal distribution per label. Spark computes the means and covariances over all labelled
rows. Each covariance is shrunk towards the one that both labels share, and that one towards
its diagonal, so that few or similar rows still give a usable model. A score is the
probability of label 1 by the difference of the two log densities.

Defined results: null and empty texts have the statistics of a text without words and get a
score like any other; rows with a null label or one other than 0 and 1 teach nothing, and a
document labelled several times counts each time; repeated rows get equal scores; with one
label missing from the labels every score is the share of label 1, without any label 0.5; an
empty table gives an empty result; columns other than the id and the text play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.tables import read_table, stored

#: Weight of the shared covariance in that of each label, and of the diagonal in the shared one.
SHARED, DIAGONAL = 0.1, 0.05

#: Least variance of a statistic, so that one that never changes does no harm.
FLOOR = 1e-3

#: Scores from here on predict label 1.
GOOD = 0.3

#: One in so many documents is held out of the learning.
FOLDS = 5

#: What each byte counts as.
KINDS = np.stack([
    np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz")),
    np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
    np.isin(np.arange(256), list(b"0123456789")),
    np.isin(np.arange(256), list(b".,;:'\"()-?")),
    np.isin(np.arange(256), list(b"!#$%&*+/<=>@[\\]^_`{|}~")),
    np.arange(256) > 127,
], axis=1).astype(np.int64)

#: Characters of each kind in a few plain words. They are added to every text, since a short one says little by itself.
PLAIN, PLAIN_WORDS = np.array([42, 1, 0.2, 1.5, 0.2, 1.5]), 10

#: The statistics: shares of lower and upper case, digits, punctuation, symbols and letters beyond ASCII,
#: the mean word length, and how many words and pairs of words differ.
STATISTICS = ("lower", "upper", "digits", "marks", "symbols", "other", "word_bytes", "distinct_words", "distinct_pairs")


def statistics(text: str | None) -> list[float]:
    data = (text or "").encode()
    words = data.lower().split()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ KINDS + PLAIN
    total = counts.sum()
    shares = np.log(counts / (total - counts))
    distinct = [len(set(words)), len(set(zip(words, words[1:])))]
    repeats = [np.log((n + PLAIN_WORDS) / (size + PLAIN_WORDS)) for n, size in zip(distinct, (len(words), max(len(words) - 1, 0)))]
    return [*shares.tolist(), float(np.log(total / (len(words) + PLAIN_WORDS))), *map(float, repeats)]


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, and one column for each of ``STATISTICS``) of every text."""

    def of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([statistics(text.as_py()) for text in batch.column(1)]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T.copy())], ["doc_id", *STATISTICS])

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(of_texts, schema)


class Discriminant:
    """One normal distribution per label, kept as its mean, the inverse Cholesky factor and the log density's constant."""

    def __init__(self, counts: np.ndarray, means: np.ndarray, covariances: np.ndarray):
        self.share = counts[1] / counts.sum() if counts.sum() else 0.5
        self.parts = []
        if not counts.all():
            return
        shared = np.tensordot(counts / counts.sum(), covariances, 1)
        spread = np.diag(np.maximum(np.diag(shared), FLOOR))
        shared = (1 - DIAGONAL) * shared + DIAGONAL * spread
        for count, mean, own in zip(counts, means, covariances):
            factor = np.linalg.cholesky((1 - SHARED) * own + SHARED * shared)
            constant = np.log(count / counts.sum()) - np.log(np.diag(factor)).sum()
            self.parts.append((mean, np.linalg.inv(factor), constant))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        if not self.parts:
            return np.full(len(rows), self.share)
        bad, good = (constant - 0.5 * (((rows - mean) @ inverse.T) ** 2).sum(axis=1) for mean, inverse, constant in self.parts)
        return 1 / (1 + np.exp(np.clip(bad - good, -700, 700)))


def learn(rows: DataFrame) -> Discriminant:
    """The model of ``rows`` with the statistics and ``label``. Only sums over all rows reach the driver."""
    pairs = list(combinations_with_replacement(range(len(STATISTICS)), 2))
    moments = rows.where(F.col("label").isin(0, 1)).groupBy("label").agg(
        F.count("*").alias("n"),
        F.array(*[F.avg(name) for name in STATISTICS]).alias("means"),
        F.array(*[F.covar_pop(STATISTICS[i], STATISTICS[j]) for i, j in pairs]).alias("covariances"),
    )
    size = len(STATISTICS)
    counts, means, covariances = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for row in moments.collect():
        label = int(row.label)
        counts[label], means[label] = row.n, row.means
        for (i, j), value in zip(pairs, row.covariances):
            covariances[label, i, j] = covariances[label, j, i] = value
    return Discriminant(counts, means, covariances)


def held_out(folds: int = FOLDS) -> Column:
    """Whether a document is kept out of the learning, by a hash of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document.

    ``labels`` has (doc_id, label). Labels of held-out documents are not looked at.
    """
    measured = stored(measure(docs), "text-statistics")
    known = labels.select("doc_id", "label").where(~held_out())
    model = learn(measured.join(known, "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(np.column_stack(batch.columns[2:]))
            predicted = (scores >= GOOD).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores), pa.array(predicted)], ["doc_id", "held_out", "score", "predicted"])

    rows = measured.select("doc_id", held_out().alias("held_out"), *STATISTICS)
    return rows.mapInArrow(score, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labelled ones."""
    labels = read_table(spark, data_dir, "labels").withColumnRenamed("quality", "label")
    return score_quality(read_table(spark, data_dir, "documents"), labels)
