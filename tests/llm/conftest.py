"""Small document tables that the tests make up, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, fp double, score string"


def table(spark, texts):
    """A documents table with extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", 0.5, "y") for i, t in texts], SCHEMA)


@pytest.fixture(scope="session")
def odd_rows():
    """Null ids and texts, empty and blank texts, a repeated row, ties and a very long word."""
    return [(1, None), (2, ""), (3, " \n\t "), (None, "one two three"), (None, None), (4, "é漢字 😀 x"), (4, "é漢字 😀 x"),
            (5, "z" * 200_000), (6, "word " * 20_000), (7, "word " * 20_000), (2**40, "it's 12 o'clock\r\n")]


@pytest.fixture(scope="session")
def overlapping():
    """Texts that share runs of words, made up of few words so that repeats are many."""
    r = random.Random(3)
    words = ["".join(r.choice("ab") for _ in range(r.randint(1, 3))) for _ in range(6)]
    base = [r.choice(words) for _ in range(400)]
    rows = []
    for i in range(80):
        k = r.randint(0, 300)
        own = base[k:k + r.randint(1, 90)]
        for _ in range(r.randint(0, 3)):
            own[r.randrange(len(own))] = r.choice(words)
        rows.append((i, " ".join(own) + r.choice(["", "\n", " " * 150, "a" * 260])))
    return [*rows, (500, None), (501, ""), (502, rows[3][1])]
