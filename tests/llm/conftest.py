"""Shared rows for the tests of the corpus operators."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def texts():
    """Texts made up for the tests: copies, near copies, repeated passages, empty and very long ones."""
    rng = random.Random(7)
    words = ["word%d" % i for i in range(400)] + ["the", "and", "of"] * 60
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    body = lambda n: "\n".join(line(12) for _ in range(n))
    first, passage = body(12), body(6)
    near = first.split(" ")
    near[3] = "other"
    return [
        first, first, " ".join(near), None, "", " \t\n ", "two words", "two words", "a  b\n\n\nc", body(900), "x" * 50_000,
        *(body(3) + "\n" + passage + "\n" + body(3) for _ in range(6)),
        *(body(rng.randrange(1, 20)) for _ in range(30)),
        line(10) + "\n" + "\n".join([line(9)] * 30),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 11 == 0 else "s%d" % (i % 4), 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
