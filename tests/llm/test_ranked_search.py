"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import table
from tripflow.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    counts = {i: Counter(terms(t)) for i, t in docs}
    n, words = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 75 + 25 * c.total() * n // words
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k,block", [(3, 400), (20, 4 << 20)])
def test_best_documents_are_those_of_a_full_scan(spark, k, block):
    r = random.Random(4)
    words = [f"w{j}" for j in range(60)] + ["The", "it's", "É", "漢字"]
    frequent = [1 / (j + 1) for j in range(len(words))]
    docs = [(i, " ".join(r.choices(words, frequent, k=r.randint(1, 40)))) for i in range(300)]
    docs += [(400, None), (401, ""), (402, "--"), (403, docs[5][1]), (404, docs[5][1]), (405, "w1 " * 30_000)]
    items = [(i, " ".join(r.choices(words, frequent, k=r.randint(1, 25)))) for i in range(40)]
    items += [(50, None), (51, ""), (52, "unheard"), (53, "w0 w0 w0 w1 w1 w2 w3")]
    index = ranked_search.index(table(spark, docs).coalesce(2), block_bytes=block)
    found = ranked_search.search(index, table(spark, items).withColumnRenamed("doc_id", "item_id"), k)
    assert sorted(tuple(row) for row in found.collect()) == expected(docs, items, k)


def test_index_files_hold_few_blocks(spark):
    docs = table(spark, [(i, f"w{i} " * 50) for i in range(40)]).coalesce(1)
    index = ranked_search.index(docs, block_bytes=200)
    sizes = [r["count"] for r in index.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) >= 20 and max(sizes) <= ranked_search.FILE_BLOCKS


def test_odd_rows_and_empty_tables(spark, odd_rows):
    docs = table(spark, odd_rows)
    items = docs.withColumnRenamed("doc_id", "item_id")
    found = ranked_search.search(ranked_search.index(docs), items).collect()
    assert {(r.item_id, r.doc_id) for r in found if r.rank == 1} >= {(5, 5), (6, 6), (7, 6), (None, None)}
    assert not ranked_search.search(ranked_search.index(docs.limit(0)), items).collect()
    assert not ranked_search.search(ranked_search.index(docs), items.limit(0)).collect()
