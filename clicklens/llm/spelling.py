"""Grouping of spelling variants: words that are one edit apart, the rare one below the frequent one.

One inserted, deleted or replaced letter changes a word's letter counts by two at most. So
the words of each length lie in a k-d tree over their letter counts, and a word looks for
its variants in the boxes that one letter more and one letter less can reach: in the tree of
its own length and in that of the next one. What is found there is compared letter by letter.

The upper part of each tree is built from a bounded sample and deals the words to cells, one
group of a Spark shuffle each; the lower part is built within the cell.

Defined results: null and empty texts have no words; repeated rows count each time; an empty
table gives an empty result; other columns, ids among them, play no part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.llm.tables import stored

MIN_LETTERS, MIN_COUNT = 6, 5

#: A word's form is at least so many times as frequent as the word.
FORM_RATIO = 5

#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000

#: Words of a cell and of a box within it, and sampled words from which the cells are made.
CELL, BOX, SAMPLE = 8_000, 200, 50_000

#: Letters that are told apart by their counts; accented ones share the last few places.
PLACES = 32
PLACE = np.array([(c | 32) - 97 if chr(c).isascii() and chr(c).isalpha() else 26 + c % (PLACES - 26) for c in range(256)])

RUNS = re.compile(r"[A-Za-zÀ-ÿ]{%d,}" % MIN_LETTERS)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): the words of all documents that are long and frequent enough."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                # bytes.lower() knows ASCII letters only, as wanted
                counts.update(RUNS.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    def rows(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def letter_counts(words: list[str]) -> np.ndarray:
    """One row per word: how often each letter occurs in it."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    places = PLACE[np.frombuffer("".join(words).encode("latin-1"), np.uint8)]
    owners = np.repeat(np.arange(len(words)), lengths)
    return np.bincount(owners * PLACES + places, minlength=len(words) * PLACES).reshape(-1, PLACES).astype(np.int32)


class Tree:
    """Boxes of letter counts, each cut in two by one letter's count until it holds few enough points."""

    def __init__(self, points: np.ndarray, most: int):
        #: (letter, highest count on the lower side, lower child, upper child), or the number of a box
        self.nodes: list[tuple[int, int, int, int] | int] = []
        self.boxes = 0
        self._grow(points, most)

    def _grow(self, points: np.ndarray, most: int) -> int:
        at = len(self.nodes)
        self.nodes.append(self.boxes)
        if len(points) > most:
            middle = np.median(points, axis=0).astype(np.int32)
            cuts = np.stack([middle - 1, middle])
            shares = np.stack([(points <= cut).mean(axis=0) for cut in cuts])
            which, letter = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
            if 0 < shares[which, letter] < 1:
                cut = int(cuts[which, letter])
                low = points[:, letter] <= cut
                self.nodes[at] = (int(letter), cut, self._grow(points[low], most), self._grow(points[~low], most))
                return at
        self.boxes += 1
        return at

    def reach(self, points: np.ndarray, more: int, less: int) -> Iterator[tuple[int, np.ndarray]]:
        """(box, points that can reach it by ``more`` letters more and ``less`` letters less)."""
        none = np.zeros(len(points), np.int32)
        # what each point is short of the box, and over it, in all and per letter cut so far
        waiting = [(0, np.arange(len(points)), none, none, {})]
        while waiting:
            node, who, short, over, cuts = waiting.pop()
            if not len(who):
                continue
            if isinstance(self.nodes[node], int):
                yield self.nodes[node], who
                continue
            letter, cut, lower, upper = self.nodes[node]
            counts = points[who, letter]
            low, high = cuts.get(letter, (0, 1 << 30))
            shorter = short - np.maximum(low - counts, 0) + np.maximum(cut + 1 - counts, 0)
            further = over - np.maximum(counts - high, 0) + np.maximum(counts - cut, 0)
            up, down = shorter <= more, further <= less
            waiting.append((upper, who[up], shorter[up], over[up], cuts | {letter: (cut + 1, high)}))
            waiting.append((lower, who[down], short[down], further[down], cuts | {letter: (low, cut)}))


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ in one place."""
    return (a != b).sum(axis=1) == 1


def one_inserted(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether one letter put into ``short`` gives ``long``."""
    from_start = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    from_end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return from_start + from_end >= short.shape[1]


def near_pairs(words: list[str], members: int, same: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words that are one edit apart, each pair once.

    The first ``members`` words lie in the cell, those up to ``same`` have their length, and
    the rest are one letter shorter. Words are compared with members only.
    """
    counts = letter_counts(words)
    tree = Tree(counts[:members], BOX)
    inside = dict(tree.reach(counts[:members], 0, 0))
    for first, last, more, less, check in ((0, same, 1, 1, one_replaced), (same, len(words), 1, 0, one_inserted)):
        if first == last:
            continue
        letters = np.frombuffer("".join(words[first:last]).encode("latin-1"), np.uint8).reshape(last - first, -1)
        of_members = np.frombuffer("".join(words[:members]).encode("latin-1"), np.uint8).reshape(members, -1)
        # letter counts differ by ``more + less`` in all just where that is the squared distance, or 0 for shared places
        points = counts[first:last].astype(np.float32)
        squares = (points**2).sum(axis=1)
        for box, who in tree.reach(counts[first:last], more, less):
            held = inside[box]
            theirs = counts[held].astype(np.float32)
            for start in range(0, len(who), 10_000):
                some = who[start : start + 10_000]
                apart = squares[some, None] + (theirs**2).sum(axis=1) - 2 * points[some] @ theirs.T
                a, b = np.nonzero(apart <= more + less)
                a, b = some[a], held[b]
                if not first:  # two members meet twice
                    once = (a >= members) | (a < b)
                    a, b = a[once], b[once]
                near = check(letters[a], of_members[b])
                yield a[near] + first, b[near]


def _best_near(cell: pa.Table) -> pa.Table:
    """Per word of a cell: how many words near it were found here, and the most frequent of them."""
    cell = cell.sort_by("role")
    words = cell["word"].to_pylist()
    n = cell["n"].to_numpy()
    roles = cell["role"].to_numpy()
    # the best word has the lowest place
    order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), np.int64)
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    found = np.zeros(len(words), np.int64)
    best = np.full(len(words), len(words))
    members, same = np.searchsorted(roles, [1, 2])
    if members:
        for a, b in near_pairs(words, int(members), int(same)):
            for one, other in ((a, b), (b, a)):
                found += np.bincount(one, minlength=len(words))
                np.minimum.at(best, one, place[other])
    at = np.flatnonzero(found)
    forms = order[best[at]]
    names = cell["word"].combine_chunks()
    return pa.table({"word": names.take(pa.array(at)), "n_near": found[at], "form": names.take(pa.array(forms)), "form_n": n[forms]})


def cell_trees(words: DataFrame) -> dict[int, Tree]:
    """For each length with many words, the tree that deals them to cells.

    Built from a sample of at most about ``SAMPLE`` words, picked by hash.
    """
    total = words.count()
    picked = words.where(F.pmod(F.xxhash64("word"), F.lit(max(1, total // SAMPLE))) == 0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            lengths = pa.array(list(map(len, texts)), pa.int32())
            yield pa.RecordBatch.from_arrays([lengths, pa.array(letter_counts(texts).tolist(), pa.list_(pa.int32()))], ["length", "counts"])

    points: dict[int, list[list[int]]] = {}
    for row in picked.select("word").mapInArrow(measure, "length int, counts array<int>").collect():
        points.setdefault(row.length, []).append(row.counts)
    most = max(1, CELL * min(1, SAMPLE / max(total, 1)))
    return {length: Tree(np.array(rows, np.int32), most) for length, rows in points.items() if len(rows) > most}


def deal(words: DataFrame, trees: dict[int, Tree]) -> DataFrame:
    """(length, cell, role, word, n): each word in its own cell (role 0) and where it may have variants.

    Variants of its own length are looked for in later cells only (role 1), as the words of
    earlier ones come to it, and longer ones in the cells of the next length (role 2).
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            counts, lengths = letter_counts(texts), np.fromiter(map(len, texts), np.int64, len(texts))
            sent = []
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                own = np.zeros(len(rows), np.int64)
                reached = [(0, np.arange(len(rows)))]
                if tree := trees.get(int(length)):
                    for cell, who in tree.reach(counts[rows], 0, 0):
                        own[who] = cell
                    reached = tree.reach(counts[rows], 1, 1)
                sent.append((rows, length, own, 0))
                sent += [(rows[later], length, cell, 1) for cell, who in reached if len(later := who[own[who] < cell])]
                longer = trees.get(int(length) + 1)
                reached = longer.reach(counts[rows], 1, 0) if longer else [(0, np.arange(len(rows)))]
                sent += [(rows[who], length + 1, cell, 2) for cell, who in reached]
            at = np.concatenate([rows for rows, *_ in sent])
            columns = [np.concatenate([np.broadcast_to(part[k], len(part[0])) for part in sent]) for k in (1, 2, 3)]
            out = [*map(pa.array, columns), batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at))]
            yield pa.RecordBatch.from_arrays(out, ["length", "cell", "role", "word", "n"])

    return words.select("word", "n").mapInArrow(send, "length long, cell long, role long, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of every word that has others one edit apart; ``form`` is the most frequent of them."""
    cells = deal(words, cell_trees(words)).groupBy("length", "cell")
    found = cells.applyInArrow(_best_near, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct(-F.col("form_n"), "form")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", "best.form", (-F.col("best.col1")).alias("form_n"))


def follow(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form): the last form that is reached. Each step doubles the way that is known."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("_at"), F.col("root").alias("_next"))
        step = roots.join(onward, F.col("root") == F.col("_at"), "left")
        step = stored(step.select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "spelling-roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n): every frequent word, the word it is a variant of, and the last of those."""
    words = stored(count_words(docs), "spelling-words")
    near = words.join(near_words(words), "word", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0).cast("long")))
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    near = near.withColumns({"form": F.when(is_form, F.col("form")), "form_n": F.when(is_form, F.col("form_n"))})
    near = stored(near, "spelling-forms")
    grouped = near.join(follow(near.where("form IS NOT NULL")), "word", "left")
    return grouped.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

