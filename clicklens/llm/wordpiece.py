"""Token counts by greedy longest match, without building the tokens.

A trie over the vocabulary gets failure links: where a character does not continue the
current match, the link leads to the state that is left after the longest tokens have been
taken off the front, and a precomputed number says how many those are. So each byte of a
word is read once, whatever the tokens.

Defined results: null and empty texts have 0 tokens; a word that the vocabulary cannot
cover counts as one unknown token; repeated rows get equal counts; an empty table gives an
empty result; other columns play no part.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from clicklens.llm.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"

#: How a text is split into the words that are matched one by one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space next to a space; without it, every space starts a new word of the split.
ROUGH = regex.compile(r" \s|\s ").search

#: Counts of this many distinct words are remembered in a task at a time.
REMEMBERED_WORDS = 200_000


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class SpacedCounts(dict):
    """Tokens of what follows a space, up to the next one."""

    def __init__(self, counter: TokenCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, rest: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[rest] = total = sum(map(self.counter.__getitem__, self.counter.split(" " + rest)))
        return total


class TokenCounter(dict):
    """Number of greedy tokens for each word; works out a word when it is first asked for."""

    def __init__(self, tokens: Iterable[bytes], pattern: str = SPLIT):
        super().__init__()
        self.tokens, self.pattern = list(tokens), pattern
        self.split = regex.compile(pattern).findall
        self.spaced = SpacedCounts(self)
        self.children: list[dict[int, int]] = [{}]
        whole = [False]
        for token in self.tokens:
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    whole.append(False)
                node = self.children[node][byte]
            whole[node] = node != 0
        # breadth first, so that every link leads to a state whose own link is known
        self.link: list[int | None] = [None] * len(whole)
        self.popped = [0] * len(whole)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self.children[parent].items():
                    below.append(node)
                    if whole[node]:
                        self.link[node], self.popped[node] = 0, 1
                        continue
                    state, count = self.link[parent], self.popped[parent]
                    while state is not None and byte not in self.children[state]:
                        count += self.popped[state]
                        state = self.link[state]
                    if state is not None:
                        self.link[node], self.popped[node] = self.children[state][byte], count
            level = below

    def __reduce__(self):
        # travels as its vocabulary; a Python worker builds the automaton once and keeps it for later tasks
        return TokenCounter, (self.tokens, self.pattern)

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = total = self.count(word.encode())
        return total

    def of_text(self, text: str) -> int:
        """Tokens of a whole text, looked up piece by piece."""
        if ROUGH(text):
            return sum(map(self.__getitem__, self.split(text)))
        first, *rest = text.split(" ")
        return sum(map(self.__getitem__, self.split(first))) + sum(map(self.spaced.__getitem__, rest))

    def count(self, word: bytes) -> int:
        """Greedy longest-match tokens of ``word``; 1 if it cannot be covered."""
        node, total = 0, 0
        children, link, popped = self.children, self.link, self.popped
        for byte in word:
            while byte not in children[node]:
                if link[node] is None:
                    return 1
                total += popped[node]
                node = link[node]
            node = children[node][byte]
        while node:
            if link[node] is None:
                return 1
            total += popped[node]
            node = link[node]
        return total


def count_tokens(docs: DataFrame, tokens: Iterable[bytes], pattern: str = SPLIT) -> DataFrame:
    """(doc_id, n_tokens) for each document; the vocabulary is sent to each executor once."""
    shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(tokens, pattern))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value
        for batch in batches:
            n_tokens = [counter.of_text(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_tokens, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedy tokens of every document with the vocabulary in the folder TOKENIZER_DIR."""
    return count_tokens(read_table(spark, data_dir, "documents"), read_vocabulary(vocabulary_path()))
