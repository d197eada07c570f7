"""Resampling towards a target, the quality model and spelling groups, on rows that the tests make up."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from clicklens.llm import discriminant, importance, spelling


@pytest.fixture(scope="module")
def odd_docs(spark, texts):
    """Repeated and null ids, and extra columns with names that the operators use inside."""
    rows = [(i, text, "x", 0, i % 2) for i, text in enumerate(texts)]
    rows += [(1, texts[1], "y", None, None), (None, texts[0], None, 1, 1), (None, None, "", 2, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, word string, n int, label int")


def ngrams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_resampling(spark, odd_docs, texts, monkeypatch):
    monkeypatch.setattr(importance, "BATCH_NGRAMS", 50)  # travels with the functions only in local mode; long texts come in parts
    target = [texts[15], None, "Word1 word2-word3 été"]
    rows = [(row.doc_id, ngrams(row.text)) for row in odd_docs.collect()]
    bucket = lambda ngram: crc32(ngram.encode()) % 10_000
    corpus, wanted = Counter(), Counter()
    for _, found in rows:
        corpus.update(map(bucket, found))
    for text in target:
        wanted.update(map(bucket, ngrams(text)))
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000))))
    want = []
    for doc_id, found in rows:
        weight = sum(gain(bucket(ngram)) for ngram in found) // len(found) if found else 0
        draw = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 4294967296)))
        want.append((doc_id, len(found), weight, score))
    long = sorted((r for r in want if r[1] >= 39), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = {(row, rank) for rank, row in enumerate(long[: 25 * len(long) // 100], 1)}

    got = importance.resample(odd_docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert Counter(tuple(row)[:4] for row in got) == Counter(want)
    assert {(tuple(row)[:4], row["rank"]) for row in got if row["rank"]} == drawn and drawn


def test_ngrams_with_equal_keys_stay_apart(monkeypatch):
    monkeypatch.setattr(importance, "xxh64_intdigest", lambda ngram: len(ngram) % 2)
    found = [b"a", b"b", b"ab", b"a", b"cd", b"ab", b"b"]
    slots, holder = importance.intern(found)
    assert [found[holder[slot]] for slot in slots] == found and len(set(slots.tolist())) == 4


def test_quality_model_on_held_out_texts(spark):
    # made-up texts: plain sentences, and the same kind of words drowned in symbols or repeated
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, 9)))
    plain = lambda: " ".join([word() for _ in range(rng.randrange(8, 200))]) + "."
    junk = lambda: " ".join(word() + rng.choice(["$$$", "##", "|"]) for _ in range(60)) if rng.random() < 0.5 else " ".join([word()] * 80)
    rows = [(i, plain() if i % 3 else junk(), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None), (None, "a", None)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(i, label) for i, _, label in rows] + [(1, None), (None, 1), (2, 7)], "doc_id long, label int")
    got = {row.doc_id: row for row in discriminant.score_quality(docs, labels).collect()}
    assert all(row.held_out == (i is not None and crc32(str(i).encode()) % 5 == 0) for i, row in got.items())
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in got.values()) and len(got) == 603
    held = [got[i].predicted == label for i, _, label in rows if got[i].held_out]
    assert len(held) > 80 and sum(held) >= 0.97 * len(held)

    # other labels of held-out documents change nothing
    turned = spark.createDataFrame([(i, 1 - label if got[i].held_out else label) for i, _, label in rows], "doc_id long, label int")
    again = {row.doc_id: row.score for row in discriminant.score_quality(docs, turned).collect()}
    assert again == pytest.approx({i: row.score for i, row in got.items()}, abs=1e-9)


def test_quality_model_with_one_label_or_none(spark, docs, no_docs):
    some = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, label int")
    assert {row.score for row in discriminant.score_quality(docs, some).collect()} == {1.0}
    assert {row.score for row in discriminant.score_quality(docs, some.limit(0)).collect()} == {0.5}
    assert discriminant.score_quality(no_docs, some).count() == 0


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_groups(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BOX", 4)
    monkeypatch.setattr(spelling, "CELL", 12)
    # made-up words: each of some spellings with variants, and variants of those
    rng = random.Random(5)
    letters = "abcdeéèÀ÷"
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(6, 9))) for _ in range(60)]
    for word in list(words) * 2:
        at = rng.randrange(len(word))
        words += [word[:at] + rng.choice(["", "b", "É", word[at] * 2]) + word[at + 1 :]]
    times = {word: rng.choice([4, 5, 6, 30, 31, 160, 900]) for word in words}
    times["x" * 3000] = times["x" * 2999] = 5
    texts = [f"{word.upper() if word.isascii() else word}, 1 " * n for word, n in times.items()]
    docs = spark.createDataFrame([(None, t, i) for i, t in enumerate([*texts, None, "", "short"])], "doc_id long, text string, n int")

    n = {word: count for word, count in times.items() if count >= 5 and len(word) >= 6}
    around = {word: [other for other in n if near(word, other)] for word in n}
    best = {word: min(others, key=lambda o: (-n[o], o)) for word, others in around.items() if others}
    form = {word: other for word, other in best.items() if n[other] >= 5 * n[word]}

    def root(word):
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n[w], len(around[w]), n.get(form.get(w))) for w in n}
    got = spelling.group_spellings(docs).collect()
    assert {tuple(row) for row in got} == want and len(got) == len(n)
    assert any(root(w) != form[w] for w in form)
    assert spelling.group_spellings(docs.limit(0)).count() == 0
