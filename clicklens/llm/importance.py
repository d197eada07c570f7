"""Drawing documents that look like a target set, by importance of their n-grams.

Every document is a bag of words and word pairs, hashed into buckets. A bucket's gain is the
log ratio of its share in the target texts and in the corpus; a document's weight is the mean
gain of its n-grams. Seeded Gumbel noise added to the weights makes the highest scores a draw
without replacement in proportion to the weights' exponentials.

The n-grams of some texts at a time are interned in an open-addressed NumPy table: each
distinct one holds a slot with its bucket and count, and every occurrence knows its slot.

Defined results: null and empty texts, or those without words, have no n-grams, weight 0 and
no rank; repeated rows are scored alike and ranked one after the other; rows with a null id
count as if their id were an empty text; an empty table gives an empty result, an empty
target makes rare n-grams the better ones; other columns play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clicklens.llm.tables import read_table, stored
from clicklens.operators.sequence import with_sequence

BUCKETS, MIN_WORDS, PERCENT, SEED = 10_000, 20, 25, 7

#: N-grams that are interned together.
BATCH_NGRAMS = 200_000

#: ASCII letters in lower case, digits and all bytes beyond ASCII stay; the rest parts words.
WORD_BYTES = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())


def intern(ngrams: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(slot of each n-gram, n-gram that each slot holds or -1), equal n-grams sharing a slot.

    All n-grams look at their slots at once. Who finds a free one takes it, who finds its own
    bytes there is done, and the others go on to the next slot.
    """
    keys = np.fromiter(map(xxh64_intdigest, ngrams), np.uint64, len(ngrams))
    values = np.empty(len(ngrams), object)
    values[:] = ngrams
    mask = (2 << len(ngrams).bit_length()) - 1
    holder = np.full(mask + 1, -1, np.int32)
    slots = (keys & np.uint64(mask)).astype(np.int32)
    waiting = np.arange(len(ngrams), dtype=np.int32)
    while len(waiting):
        at = slots[waiting]
        free = holder[at] < 0
        holder[at[free]] = waiting[free]
        held = holder[at]
        others = held != waiting
        held, waiting = held[others], waiting[others]
        same = keys[held] == keys[waiting]
        same[same] = values[held[same]] == values[waiting[same]]
        waiting = waiting[~same]
        slots[waiting] = (slots[waiting] + 1) & mask
    return slots, holder


def buckets_of(ngrams: list[bytes], holder: np.ndarray) -> np.ndarray:
    """Bucket of each slot that is held, 0 for free ones."""
    buckets = np.zeros(len(holder), np.int64)
    used = np.flatnonzero(holder >= 0)
    buckets[used] = np.fromiter(map(crc32, map(ngrams.__getitem__, holder[used].tolist())), np.int64, len(used)) % BUCKETS
    return buckets


def _ngrams(texts: Iterable[pa.StringScalar]) -> Iterator[tuple[list[bytes], list[int], list[int]]]:
    """(n-grams, rows they belong to, how many of each row), a bounded number at a time.

    A long text comes in several parts, which share the word where they meet.
    """
    found: list[bytes] = []
    rows: list[int] = []
    sizes: list[int] = []
    for row, text in enumerate(texts):
        words = (text.as_py() or "").encode().translate(WORD_BYTES).split()
        for start in range(0, len(words), BATCH_NGRAMS // 2):
            part = words[start : start + BATCH_NGRAMS // 2 + 1]
            single = part[: BATCH_NGRAMS // 2]
            found += single
            found += map(b" ".join, zip(part, part[1:]))
            rows.append(row)
            sizes.append(len(single) + len(part) - 1)
            if len(found) >= BATCH_NGRAMS:
                yield found, rows, sizes
                found, rows, sizes = [], [], []
    if found:
        yield found, rows, sizes


def bucketed(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, buckets, totals): the bucket of every n-gram of each document, two bytes each.

    Each task adds a last row, which holds in ``totals`` how many n-grams it put into each
    bucket; it is null in all other rows. Stored, so that texts are read once.
    """
    names = ["doc_id", "n_words", "buckets", "totals"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            found: list[bytes] = [b""] * batch.num_rows
            for ngrams, rows, sizes in _ngrams(batch.column(1)):
                slots, holder = intern(ngrams)
                buckets = buckets_of(ngrams, holder)
                counts = np.bincount(slots, minlength=len(holder))
                totals += np.bincount(buckets, counts, BUCKETS).astype(np.int64)
                data, at = buckets.astype(np.uint16)[slots].tobytes(), 0
                for row, size in zip(rows, sizes):
                    found[row] += data[2 * at : 2 * (at + size)]
                    at += size
            # n words have n - 1 pairs
            n_words = pa.array([(len(data) // 2 + 1) // 2 for data in found], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_words, pa.array(found, pa.binary()), pa.nulls(len(found), pa.binary())], names)
        last = [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([totals.tobytes()])]
        yield pa.RecordBatch.from_arrays(last, names)

    ids = F.col("doc_id").cast("long") if "doc_id" in docs.columns else F.lit(None).cast("long")
    found = docs.select(ids.alias("doc_id"), "text").mapInArrow(measure, "doc_id long, n_words long, buckets binary, totals binary")
    return stored(found, "importance-buckets")


def bucket_counts(found: DataFrame) -> np.ndarray:
    """N-grams per bucket in all, from the totals of the tasks of :func:`bucketed`."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in batch.column(0):
                totals += np.frombuffer(part.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], ["bucket", "n"])

    rows = found.where("totals IS NOT NULL").select("totals").mapInArrow(add, "bucket long, n long")
    totals = np.zeros(BUCKETS, np.int64)
    for row in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between each bucket's shares of the target and of the corpus, rounded down."""
    every, wanted = int(corpus.sum()), int(target.sum())
    ratios = (((t + 1) * (every + BUCKETS)) / ((s + 1) * (wanted + BUCKETS)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios])


def weigh(found: DataFrame, gain: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the mean gain of each document's n-grams, rounded down."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = [np.frombuffer(data.as_py(), np.uint16) for data in batch.column(2)]
            sizes = np.array([len(part) for part in buckets], np.int64)
            sums = np.array([gain[part].sum() for part in buckets], np.int64)
            columns = [*batch.columns[:2], pa.array(sizes), pa.array(sums // np.maximum(sizes, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    rows = found.where("totals IS NULL").select("doc_id", "n_words", "buckets")
    return rows.mapInArrow(measure, "doc_id long, n_words long, n_features long, weight long")


def with_noise(weights: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``score``: the weight plus Gumbel noise that depends on the seed and the id alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    return weights.withColumn("score", F.col("weight") + noise)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """(doc_id, n_features, weight, score, rank): ``percent`` of the documents long enough are drawn, and so have a rank."""
    found = bucketed(docs)
    gain = gains(bucket_counts(found), bucket_counts(bucketed(target)))
    scored = stored(with_noise(weigh(found, gain), seed), "importance-scores")
    # noise spreads the scores, so no score has many documents, and there are at most some ten thousand scores
    ranked = with_sequence(
        scored.where(F.col("n_words") >= MIN_WORDS).withColumn("_down", -F.col("score")),
        [], ["_down", "doc_id"], F.col("_down"), rank="_before", size="_all",
    )
    drawn = F.col("_before") < F.floor(F.col("_all") * percent / 100)
    ranked = ranked.withColumn("rank", F.when(drawn, F.col("_before") + 1))
    short = scored.where(F.col("n_words") < MIN_WORDS).withColumn("rank", F.lit(None).cast("long"))
    names = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(*names).unionByName(short.select(*names))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents, those closest to the benchmark's texts with preference."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
