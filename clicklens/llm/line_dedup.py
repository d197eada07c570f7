"""Removal of repeated passages, wherever they start and end within lines.

Of every few neighbouring runs of words the one with the smallest hash is an anchor, so a
passage has the same anchors wherever it stands. Each anchor is traced to its first place:
the document with the smallest id, and there the earliest word. From there the words on both
sides are compared, and all that are equal go. A passage of ``RUN_WORDS + WINDOW - 1`` words
always holds an anchor. Words count as equal only byte for byte; the white space between
them plays no part.

Defined results: null texts stay null and empty ones empty; of equal rows with one id none
counts as the earlier, so what they share stays in both; rows with a null id are left as they
are; an empty table gives an empty result; all columns of the input are kept.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.llm.tables import WORD, read_table, stored

#: Words of a run (a power of two), also the least that is cut, and neighbouring runs of which one is an anchor.
RUN_WORDS, WINDOW = 16, 16

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

#: A random odd number for each byte, and the base of the sums that hash words.
BYTES, BASE = np.random.default_rng(1).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1), 0x9E3779B97F4A7C15


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    factors = np.ones((2, n), np.uint64)
    factors[:, 1:] = np.array([[BASE], [pow(BASE, -1, 2**64)]], np.uint64)
    return tuple(np.multiply.accumulate(factors, axis=1))


class Words:
    """The words of a text: where each starts and ends, and its hash."""

    def __init__(self, text: bytes):
        self.text = text
        data = np.frombuffer(text, np.uint8)
        solid = np.zeros(len(data) + 2, bool)
        np.logical_not(SPACE[data], out=solid[1:-1])
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        powers, inverse = _powers(max(2**16, 1 << len(data).bit_length()))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTES[data] * powers[: len(data)], out=sums[1:])
        self.hashes = (sums[self.ends] - sums[self.starts]) * inverse[self.starts]

    def part(self, start: int, end: int) -> list[bytes]:
        return self.text[self.starts[start] : self.ends[end - 1]].split()


def _each(values: np.ndarray, pick: np.ufunc, n: int) -> np.ndarray:
    """The smallest or largest (``pick``) of each ``n`` neighbouring values, ``n`` being a power of two."""
    step = 1
    while step < n:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def find_anchors(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words of the anchors, and the hashes of their runs, from the hashes of a text's words."""
    step = 1
    while step < RUN_WORDS:
        runs = runs[:-step] * np.uint64(BASE + 2 * step) + runs[step:]
        runs ^= runs >> np.uint64(29)
        step *= 2
    if len(runs) < WINDOW:
        at = np.flatnonzero(runs == runs.min(initial=2**64 - 1))
    else:
        # a run is the smallest of some window if the largest minimum of the windows around it is its own
        least = np.pad(_each(runs, np.minimum, WINDOW), WINDOW - 1)
        at = np.flatnonzero(runs == _each(least, np.maximum, WINDOW))
    return at, runs[at].view(np.int64)


def anchors(docs: DataFrame) -> DataFrame:
    """(hash, doc_id, at): the first place in each (doc_id, text) of each of its anchors.

    A text in which an anchor comes back has one more row, with nulls for hash and place.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows, repetitive = [], [], []
            for row, text in enumerate(batch.column(1)):
                words = Words(text.as_py().encode())
                if len(words.hashes) >= RUN_WORDS:
                    at, hashes = find_anchors(words.hashes)
                    hashes, first = np.unique(hashes, return_index=True)
                    if len(first) < len(at):
                        repetitive.append(row)
                    found.append((hashes, at[first]))
                    rows.append(np.full(len(first), row))
            if found:
                hashes, at = (np.concatenate(c) for c in zip(*found))
                rows = pa.array(np.concatenate(rows))
                columns = [pa.array(hashes), batch.column(0).take(rows), pa.array(at.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "doc_id", "at"])
            if repetitive:
                nothing = [pa.nulls(len(repetitive), kind) for kind in (pa.int64(), pa.int32())]
                yield pa.RecordBatch.from_arrays([nothing[0], batch.column(0).take(pa.array(repetitive)), nothing[1]], ["hash", "doc_id", "at"])

    return docs.mapInArrow(find, "hash long, doc_id long, at int")


def repeated_parts(docs: DataFrame) -> DataFrame:
    """(_doc_id, parts): for each (doc_id, text) words of earlier documents it may repeat, and from where.

    Texts that may repeat only themselves have an empty list, and all others no row.
    """
    found = stored(anchors(docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")), "passage-anchors")
    place = F.struct("doc_id", "at")
    origins = found.where("hash IS NOT NULL").groupBy("hash").agg(F.min(place).alias("origin"), F.count("*").alias("n"))
    origins = origins.where("n > 1").select("hash", "origin")
    again = found.join(origins.hint("shuffle_hash"), "hash").where(place != F.col("origin"))
    shift = (F.col("at") - F.col("origin.at")).alias("shift")
    runs = again.groupBy(F.col("doc_id").alias("_doc_id"), F.col("origin.doc_id").alias("_from_id"), shift).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    runs = docs.join(runs.hint("shuffle_hash"), F.col("doc_id") == F.col("_from_id"))
    # beyond the next anchor on each side nothing is equal, or that anchor has a first place of its own
    start = F.greatest(F.col("first") - WINDOW, "shift", F.lit(0))
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), start - F.col("shift") + 1, F.col("last") - start + RUN_WORDS + WINDOW)
    part = F.struct(start.alias("at"), F.array_join(words, " ").alias("words"))
    own = found.where("hash IS NULL").select(F.col("doc_id").alias("_doc_id"))
    every = runs.select("_doc_id", part.alias("part")).unionByName(own, allowMissingColumns=True)
    return every.groupBy("_doc_id").agg(F.collect_set("part").alias("parts"))


def repeats(words: Words, at: int, earlier: Words, start: int, n: int) -> Iterator[tuple[int, int]]:
    """(start, end) of each whole run or more among ``n`` words from ``at`` that equals ``earlier`` from ``start``."""
    ours, theirs = words.hashes[at : at + n], earlier.hashes[start : start + n]
    n = min(len(ours), len(theirs))
    same = np.zeros(n + 2, bool)
    np.equal(ours[:n], theirs[:n], out=same[1:-1])
    edges = np.flatnonzero(same[1:] != same[:-1])
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if b - a >= RUN_WORDS and words.part(at + a, at + b) == earlier.part(start + a, start + b):
            yield at + a, at + b


def own_repeats(words: Words) -> Iterator[tuple[int, int]]:
    """(start, end) of the words that occurred before in the same text."""
    if len(words.hashes) <= RUN_WORDS:
        return
    at, hashes = find_anchors(words.hashes)
    _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
    if len(first) == len(at):
        return
    shifts = at - at[first[same]]
    order = np.argsort(shifts, kind="stable")
    changes = np.flatnonzero(np.diff(shifts[order])) + 1
    for again in np.split(at[order], changes)[1:]:
        shift = int(shifts[np.searchsorted(at, again[0])])
        start = max(int(again[0]) - WINDOW, shift)
        yield from repeats(words, start, words, start - shift, int(again[-1]) - start + RUN_WORDS + WINDOW)


def without_repeats(text: bytes, parts: Iterable[tuple[int, bytes]]) -> bytes:
    """``text`` without what repeats a whole run of words or more of its own or of ``parts`` (first word, words)."""
    words = Words(text)
    spans = list(own_repeats(words))
    for at, part in parts:
        earlier = Words(part)
        spans += repeats(words, at, earlier, 0, len(earlier.hashes))
    if not spans:
        return text
    gone = np.zeros(len(words.hashes) + 2, bool)
    for start, end in spans:
        gone[start + 1 : end + 1] = True
    edges = np.flatnonzero(gone[1:] != gone[:-1])
    n, starts, ends = len(words.hashes), words.starts, words.ends
    left, kept = [], 0
    for start, end in zip(edges[::2], edges[1::2]):
        before = text[ends[start - 1] if start else 0 : starts[start]]
        after = text[ends[end - 1] : starts[end] if end < n else len(text)]
        # one of the two gaps stays, if possible the one that ends a line or paragraph
        gap = before if not start else after if end == n else max(before, after, key=lambda g: g.count(b"\n"))
        left += [text[kept : starts[start] - len(before)], gap]
        kept = ends[end - 1] + len(after)
    return b"".join([*left, text[kept:]])


def dedup_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that occurred before; the text around them stays."""
    # both joins read the texts dealt by id, so that one shuffle of them serves both; the parts grow too, and are never broadcast
    known = docs.where("doc_id IS NOT NULL")
    names, schema = docs.columns, docs.schema
    new = "_" * max(map(len, names))  # starts longer names than any column has
    parts = repeated_parts(known.select("doc_id", "text")).toDF(f"{new}id", f"{new}parts").hint("shuffle_hash")
    joined = known.join(parts, F.col("doc_id") == F.col(f"{new}id"), "left").select(*names, f"{new}parts")
    place = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, parts = batch.columns
            texts = []
            for text, found in zip(columns[place], parts):
                text = text.as_py()
                if text and found.is_valid:
                    earlier = [(part["at"], part["words"].encode()) for part in found.as_py()]
                    text = without_repeats(text.encode(), earlier).decode()
                texts.append(text)
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    return joined.mapInArrow(cut, schema).unionByName(docs.where("doc_id IS NULL"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the text that is left once passages seen in an earlier document are gone."""
    return dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
