"""Document operators against brute force, on rows that the tests make up."""

import re
import textwrap
from collections import Counter, defaultdict

import pytest

from clicklens.llm import jaccard_join, licences, line_dedup, mixing, quality, sharding

WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall


def test_quality_counts(docs, texts, no_docs):
    for row in quality.judge(docs).collect():
        words = WORDS(texts[row.doc_id] or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        covered = {k for i, w in enumerate(windows) if times[w] > 1 for k in range(i, i + 8)}
        lines = [line for line in (texts[row.doc_id] or "").split("\n") if WORDS(line)]
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == want
    assert quality.judge(no_docs).count() == 0


def test_mix_comes_near_its_targets(docs, no_docs):
    sizes, plan = mixing.plan_mix(docs)
    rows = mixing.repetitions(sizes, plan).collect()
    taken, targets, largest = Counter(), {}, Counter()
    for row in rows:
        taken[row.source] += row._copies * row.size
        targets[row.source] = row.target
        largest[row.source] = max(largest[row.source], row.size)
        assert row._copies <= 3
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in targets)
    assert mixing.mix(no_docs).count() == 0


def test_shards_fit(docs, no_docs):
    rows = sharding.assign_shards(docs, 20_000).collect()
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row.n_bytes)
    assert len(rows) == docs.count() and all(sum(s) <= 20_000 or len(s) == 1 for s in shards.values())
    assert sharding.assign_shards(no_docs).count() == 0


def test_similar_documents(docs, texts):
    def shingles(text):
        words = WORDS((text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(text) for text in texts]
    root = list(range(len(sets)))
    for _ in sets:  # smallest reachable id, by repeated relaxation
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[a] = min(root[a], root[b])
        if root == [root[r] for r in root]:
            break
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in jaccard_join.join_similar(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_repeated_passages_go_once(docs, texts):
    left = {row.doc_id: row.text for row in line_dedup.dedup_lines(docs).collect()}
    assert left[0] == texts[0] and len(left[1]) < len(texts[1]) and left[3] is None and left[4] == ""
    shared = set(texts[11].split("\n")) & set(texts[12].split("\n"))
    assert shared <= set(left[11].split("\n")) and not shared <= set(left[12].split("\n"))
    *clean, repeated = range(17, len(texts))
    assert all(left[i] == texts[i] for i in clean)
    assert len(left[repeated]) < len(texts[repeated])  # its own line comes back again and again


def test_passages_within_lines_go_whole(spark):
    # made up for the test: one passage in four texts, on one line, wrapped anew, and at the end of a line
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    passage = words("same", 31)
    wrapped = passage.replace("same9 ", "same9\n")
    rows = [
        (1, f"{words('a', 20)} {passage} {words('b', 9)}\nlast"),
        (2, f"first\n{words('c', 5)} {passage} {words('d', 40)}\nlast"),
        (3, f"{words('e', 3)} {wrapped}\n{words('f', 3)}"),
        (4, passage),
        (5, f"{words('g', 50)} {words('same', 15)}"),
        (6, f"{words('h', 4)} {passage}"),
        (6, f"{words('i', 90)}"),
        (None, passage),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = line_dedup.dedup_lines(docs).collect()
    want = [
        rows[0], (2, f"first\n{words('c', 5)} {words('d', 40)}\nlast"), (3, f"{words('e', 3)}\n{words('f', 3)}"), (4, ""),
        rows[4], (6, words("h", 4)), rows[6], rows[7],
    ]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    # columns with names that the operator uses inside stay as they are
    names = ["parts", "_parts", "_doc_id", "first", "last", "shift", "hash", "at", "origin"]
    more = line_dedup.dedup_lines(docs.selectExpr("*", *[f"'x' AS {name}" for name in names]))
    assert more.columns == [*docs.columns, *names]
    assert sorted((tuple(row)[:2] for row in more.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("name", [name for name in licences.TEMPLATES if name.endswith(("text", "header"))])
def test_commented_licences_are_found_whole(name):
    words = licences.TEMPLATES[name].split()
    lines = textwrap.wrap(" ".join(words), 60, break_long_words=False, break_on_hyphens=False)
    for mark in ("# ", " * ", "// "):
        text = "import this\n" + "\n".join(mark + line for line in lines) + "\nvalue = 1\n"
        found = licences.TemplateIndex(licences.TEMPLATES).scan(text)
        match = max(found, key=lambda m: m.end - m.start)
        assert match.template == name and match.coverage == 1
        assert text[match.start : match.end].split()[0] == words[0] and text[match.start :].count("\n") >= len(lines)
        assert match.end >= len(text) - len("\nvalue = 1\n") - len(words[-1]) - 1
