"""Byte-level BPE encoding and decoding by merge replay.

The words that a batch of documents brings up for the first time are laid out side by side
as one corpus. An inverted index leads from each mergeable pair to its positions in that
corpus, and the merges are applied in rank order. A merge touches only its neighbours,
whose new pairs enter the index. Each distinct word is so encoded once for all the texts of
the batch that hold it.

Defined results: a null text counts as empty; an empty text has no tokens; repeated rows
get equal results; an empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from clicklens.llm.tables import read_table
from clicklens.llm.wordpiece import ROUGH, SPLIT, read_vocabulary, vocabulary_path

#: Beyond this many words, a worker forgets the encodings of those that have not come up lately.
REMEMBERED_WORDS = 300_000

#: Texts are encoded together up to this many characters.
BATCH_CHARS = 500_000

#: What stands for a pair without a merge (above all ranks), the edge between two words, and a token merged into its left one.
NO_MERGE, EDGE, MERGED = 2**40, -1, -2


class Encodings(dict):
    """Token ids of words. When there are too many, those that come up again before the next time stay."""

    older: dict[str, tuple[int, ...]] = {}

    def unknown(self, words: Iterable[str]) -> list[str]:
        """The distinct ``words`` that have to be encoded; all others can be looked up from now on."""
        if len(self) > REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        missing = [word for word in set(words) if word not in self]
        self.update((word, self.older[word]) for word in missing if word in self.older)
        return [word for word in missing if word not in self.older]


class ByteBpe:
    """Encoder and decoder for a table of byte tokens and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.ranks, self.pattern = ranks, pattern
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.words = Encodings()
        #: the same for what follows a space, up to the next space
        self.spaced = Encodings()
        #: left token -> right token -> the token they merge into; the last entry is that of an EDGE
        self.merges: list[dict[int, int]] = [{} for _ in range(max(self.bytes_of) + 2)]
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    self.merges[left][right] = rank
        #: the same for single bytes
        self.byte_merges = np.array([[self.merges[left].get(right, NO_MERGE) for right in self.single] for left in self.single])

    def __reduce__(self):
        # travels as its table; a Python worker builds it once and keeps it, with the words it knows, for later tasks
        return ByteBpe, (self.ranks, self.pattern)

    def replay(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """Encode distinct words together: all merges in rank order over all of them."""
        if not words:
            return []
        # nothing merges across the edges between words
        data = np.frombuffer(b"".join([b" ", *(word + b" " for word in words)]), np.uint8)
        edges = np.cumsum([0, *(len(word) + 1 for word in words)])
        first_tokens, first_pairs = self.single[data], np.full(len(data), NO_MERGE)
        first_pairs[:-1] = self.byte_merges[data[:-1], data[1:]]
        first_tokens[edges] = EDGE
        first_pairs[edges] = first_pairs[edges[1:] - 1] = NO_MERGE
        places = np.argsort(first_pairs, kind="stable")[: np.count_nonzero(first_pairs != NO_MERGE)]
        waiting, starts = np.unique(first_pairs[places], return_index=True)
        index = {rank: part.tolist() for rank, part in zip(waiting.tolist(), np.split(places, starts[1:]))}
        waiting = waiting.tolist()
        #: the token at each place, what it and the next one merge into, and the places next to it
        tokens, pairs, merges = first_tokens.tolist(), first_pairs.tolist(), self.merges
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        while waiting:
            rank = heappop(waiting)
            places = index.pop(rank, None)
            if places is None:
                continue
            places.sort()
            follows = merges[rank]
            for k, at in enumerate(places):
                if pairs[at] != rank:
                    continue  # an earlier merge took one of the two
                right, left = after[at], before[at]
                after[at] = far = after[right]
                before[far] = at
                tokens[at], tokens[right], pairs[right] = rank, MERGED, NO_MERGE
                pairs[at] = one = follows.get(tokens[far], NO_MERGE)
                pairs[left] = two = merges[tokens[left]].get(rank, NO_MERGE)
                for place, merged in ((at, one), (left, two)):
                    if merged != NO_MERGE:
                        if merged in index:
                            index[merged].append(place)
                        else:
                            index[merged] = [place]
                            heappush(waiting, merged)
                if one < rank or two < rank:  # a lower rank goes first, then the rest of this one
                    index.setdefault(rank, []).extend(places[k + 1 :])
                    heappush(waiting, rank)
                    break
        left_over = [token for token in tokens if token != MERGED]
        edges = np.flatnonzero(np.array(left_over) == EDGE).tolist()
        return [tuple(left_over[start + 1 : end]) for start, end in zip(edges, edges[1:])]

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words that are not known yet."""
        new = self.words.unknown(words)
        as_bytes = [word.encode() for word in new]
        whole = [(self.ranks[b],) if b in self.ranks else None for b in as_bytes]
        merged = iter(self.replay([b for b, w in zip(as_bytes, whole) if w is None]))
        self.words.update(zip(new, (w or next(merged) for w in whole)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        # where no white space stands next to a space, each space starts a word
        rest = [[] if ROUGH(text) else text.split(" ") for text in texts]
        first = [self.split(pieces[0] if pieces else text) for pieces, text in zip(rest, texts)]
        new = {piece: self.split(" " + piece) for piece in self.spaced.unknown(chain.from_iterable(r[1:] for r in rest))}
        self.learn(chain(chain.from_iterable(first), chain.from_iterable(new.values())))
        ids = self.words.__getitem__
        self.spaced.update(
            (piece, ids(words[0]) if len(words) == 1 else tuple(chain.from_iterable(map(ids, words)))) for piece, words in new.items()
        )
        after_space = self.spaced.__getitem__
        return [list(chain.from_iterable(chain(map(ids, f), map(after_space, r[1:])))) for f, r in zip(first, rest)]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def encoded(bpe: ByteBpe, batch: pa.RecordBatch) -> Iterator[tuple[int, str, list[int]]]:
    """(row, text, ids) of a batch with (doc_id, text), a bounded number of characters at a time."""
    texts: list[str] = []
    chars = first = 0
    for row, value in enumerate(batch.column(1)):
        texts.append(value.as_py() or "")
        chars += len(texts[-1])
        if chars >= BATCH_CHARS or row == batch.num_rows - 1:
            yield from zip(range(first, row + 1), texts, bpe.encode(texts))
            texts, chars, first = [], 0, row + 1


def encode_digests(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT) -> DataFrame:
    """Per document: number of tokens, digest of the ids, and digest of the bytes decoded from them."""
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(ranks, pattern))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        written = {rank: str(rank) for rank in bpe.bytes_of}
        for batch in batches:
            counts, ids_sha, decoded_sha = [], [], []
            for _, _, ids in encoded(bpe, batch):
                counts.append(len(ids))
                ids_sha.append(sha256(" ".join(map(written.__getitem__, ids)).encode()).hexdigest())
                decoded_sha.append(sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(decoded_sha, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encode_ids(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT) -> DataFrame:
    """(doc_id, ids) for training: the token ids of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(ranks, pattern))

    def ids_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in batches:
            ids = pa.array([ids for _, _, ids in encoded(bpe, batch)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(ids_of, "doc_id long, ids array<int>")


def decode_ids(encoded_docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, text) from (doc_id, ids). Bytes that are no UTF-8 become replacement characters; null ids, null text."""
    shared = encoded_docs.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def text_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            texts = [None if ids is None else b"".join(map(token, ids)).decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded_docs.select("doc_id", "ids").mapInArrow(text_of, "doc_id long, text string")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the vocabulary in the folder TOKENIZER_DIR, and decode it again."""
    return encode_digests(read_table(spark, data_dir, "documents"), read_vocabulary(vocabulary_path()))
