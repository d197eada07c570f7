"""Licence scan: winnowed template fingerprints pick candidates, a banded alignment confirms them.

Templates are cut into runs of three words. Of each few neighbouring runs the one with the
smallest hash goes into an inverted index. A text that shares runs of words with a template
meets the index there, and an alignment near that place reports how much of the template is
covered and where. Marks without a letter or digit, such as those of comments, are no words.

Defined results: null and empty texts match nothing; repeated rows report the same spans;
of overlapping spans of one template, or of templates that claim much the same words (such as two
versions of a licence), the best stays; an empty table gives an empty result;
other columns play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from clicklens.llm.tables import read_table

RUN_WORDS, WINDOW = 3, 4

#: Words by which an occurrence may drift from its template (an eighth of a long one), and the share of it that has to be there.
BAND, MIN_COVERAGE = 12, 0.8

#: An occurrence shares one indexed run with its template for each so many words of it, and one at least.
WORDS_PER_HIT = 50


def _gnu_header(work: str, licence: str, version: str) -> str:
    return (
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {licence} as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version. This {work} "
        "is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {licence} for more details."
    )


#: Notices, headers and full licence texts by name.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required "
        'by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."
    ),
    "MIT": "Released under the MIT License.",
    "MIT grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "All rights reserved": "All rights reserved.",
    "GPL-2.0 header": _gnu_header("program", "General Public License", "2"),
    "GPL-3.0 header": _gnu_header("program", "General Public License", "3"),
    "LGPL-2.1 header": _gnu_header("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0 header": _gnu_header("library", "Lesser General Public License", "3"),
    "AGPL-3.0 header": _gnu_header("program", "Affero General Public License", "3"),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
} | {
    f"{name} text": files("clicklens.llm").joinpath("licence_texts", f"{name}.txt").read_text("utf-8")
    for name in (
        "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0",
    )
}

WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGES = "\"'`()[]{}<>.,;:!?*#/%|=~_-"


class Match(NamedTuple):
    template: str
    coverage: float
    start: int
    end: int


class TemplateIndex:
    """Templates as word numbers, and an inverted index of their winnowed runs."""

    def __init__(self, templates: Mapping[str, str]):
        self.numbers: dict[str, int] = {}
        self.names = list(templates)
        self.words = [
            [self.numbers.setdefault(word, len(self.numbers) + 1) for word in map(self.plain, text.split()) if word]
            for text in templates.values()
        ]
        self.drift = [max(BAND, len(words) // 8) for words in self.words]
        self.forward, self.backward = [masks(words) for words in self.words], [masks(words[::-1]) for words in self.words]
        self.index: dict[tuple[int, ...], list[tuple[int, int]]] = {}
        for t, words in enumerate(self.words):
            runs = [tuple(words[i : i + RUN_WORDS]) for i in range(max(1, len(words) - RUN_WORDS + 1))]
            rank = [xxhash.xxh3_64_intdigest(repr(run)) for run in runs]
            windows = range(max(1, len(runs) - WINDOW + 1))
            for at in {min(range(w, min(w + WINDOW, len(runs))), key=rank.__getitem__) for w in windows}:
                self.index.setdefault(runs[at], []).append((t, at))
        self.known: dict[str, int] = {}

    @staticmethod
    def plain(word: str) -> str:
        return word.lower().strip(EDGES)

    def number(self, word: str) -> int:
        """The word's number in the templates, 0 if none has it, -1 for a mark."""
        if len(self.known) > 500_000:
            self.known.clear()
        self.known[word] = value = self.numbers.get(plain, 0) if (plain := self.plain(word)) else -1
        return value

    def scan(self, text: str) -> list[Match]:
        """Matches in a text, with spans as character positions."""
        known, number = self.known, self.number
        found = text.split()
        words = [known[w] if w in known else number(w) for w in found]
        kept = range(len(words))
        if -1 in words:
            kept = [i for i, word in enumerate(words) if word >= 0]
            words = [words[i] for i in kept]
        if not any(words):
            return []
        hits: dict[tuple[int, int], int] = {}
        for at in range(len(words) - RUN_WORDS + 1):
            if words[at] and words[at + 1] and words[at + 2]:
                for t, place in self.index.get((words[at], words[at + 1], words[at + 2]), ()):
                    start = t, (at - place) // (self.drift[t] // 2)
                    hits[start] = hits.get(start, 0) + 1
        spans = []
        for (t, start), n in hits.items():
            size, drift = len(self.words[t]), self.drift[t]
            if n >= size // WORDS_PER_HIT:
                start *= drift // 2
                near = range(max(0, start - drift), min(len(words), start + size + 2 * drift))
                same, last = align(self.forward[t], size, words, near)
                if same >= MIN_COVERAGE * size:
                    _, first = align(self.backward[t], size, words, range(last, near.start - 1, -1))
                    spans.append((size - 2 * same, t, same, first, last))
        if not spans:
            return []
        places = [m.span() for m in WORD.finditer(text)] if len(found) == len(WORD.findall(text)) else word_spans(text, found)
        best: list[tuple[int, int, int, int, int]] = []
        for span in sorted(spans):
            if not any(rivals(span, other) for other in best):
                best.append(span)
        return [
            Match(self.names[t], same / len(self.words[t]), places[kept[a]][0], places[kept[b]][1]) for _, t, same, a, b in best
        ]


def rivals(span: tuple[int, ...], other: tuple[int, ...]) -> bool:
    """Whether two spans (..., template, equal words, first, last) can't both be reported."""
    (_, t, _, a, b), (_, u, _, c, d) = span, other
    shared = min(b, d) - max(a, c) + 1
    return shared > 0 and (t == u or shared >= MIN_COVERAGE * max(b - a + 1, d - c + 1))


def word_spans(text: str, words: list[str]) -> list[tuple[int, int]]:
    """Character positions of ``words``, which follow each other in ``text``."""
    spans, at = [], 0
    for word in words:
        at = text.index(word, at)
        spans.append((at, at + len(word)))
        at += len(word)
    return spans


def masks(template: list[int]) -> dict[int, int]:
    """For each word the places in the template where it stands, as bits."""
    bits: dict[int, int] = {}
    for i, word in enumerate(template):
        bits[word] = bits.get(word, 0) | 1 << i
    return bits


def align(template: dict[int, int], size: int, words: list[int], near: range) -> tuple[int, int]:
    """Length of the longest common subsequence of a template (``masks``) and the words at ``near``, and where it is complete."""
    every = (1 << size) - 1
    row, same, last = every, 0, near.start  # a 0 bit is a place where the subsequence gets longer
    for at in near:
        if bits := template.get(words[at]):
            step = row & bits
            row = ((row + step) | (row - step)) & every
            if (now := size - row.bit_count()) > same:
                same, last = now, at
    return same, last


def scan_licences(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES) -> DataFrame:
    """(doc_id, template, coverage, start, end) for each licence text or notice in the documents."""
    schema = "doc_id long, template string, coverage double, start long, end long"
    shared = dict(templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TemplateIndex(shared)
        types = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
        for batch in batches:
            ids = batch.column(0)
            rows = [(ids[i].as_py(), *match) for i, text in enumerate(batch.column(1)) for match in index.scan(text.as_py() or "")]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "template", "coverage", "start", "end"]
            )

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def licence_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in all documents, with how much of each is there and where."""
    return scan_licences(read_table(spark, data_dir, "documents"))
