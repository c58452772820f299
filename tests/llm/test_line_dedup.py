"""Line deduplication against brute force, in one run, in several and after removals."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tests.llm.conftest import table
from tripflow.llm.cuckoo import Cuckoo
from tripflow.llm.line_dedup import LineIndex
from tripflow.session import fresh_path

WHITE = " \t\n\x0b\x0c\r"
TEXTS = [(5, "All rights reserved.\nfirst own line\n\n  short\n"), (1, " ALL RIGHTS RESERVED. \r\nother line here\nshort"),
         (9, "x\nall rights reserved.\nAll Rights reserved.\nfirst own line"), (7, None), (8, ""), (10, "ééééééééé\néééééééééé"),
         (11, "éééééééééé\nééééééééé "), (12, "first own line \nother line here"), (13, "\n" * 50 + "y" * 300_000), (14, "y" * 300_000)]


def expected(texts):
    def key(line):
        line = "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))
        return line if len(line) >= 10 else None

    owner, out = {}, {}
    for i, text in sorted(texts, key=lambda t: t[0]):
        lines = (text or "").split("\n")
        for line in lines:
            owner.setdefault(key(line), i)
        kept = [line for line in lines if key(line) is None or owner[key(line)] == i]
        out[i] = len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()
    return out


def cleaned(index, docs):
    return {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in index.clean(docs).collect()}


def test_lines_of_earlier_documents_go(spark):
    docs = table(spark, TEXTS)
    index = LineIndex(spark, fresh_path(spark, "lines")).add(docs)
    assert cleaned(index, docs) == expected(TEXTS)


def test_documents_come_and_go(spark):
    path = fresh_path(spark, "lines")
    for part in (TEXTS[:2], TEXTS[2:5], TEXTS[5:]):
        LineIndex(spark, path).add(table(spark, part))
    index = LineIndex(spark, path)
    assert cleaned(index, table(spark, TEXTS)) == expected(TEXTS)
    left = [t for t in TEXTS if t[0] not in (1, 10)]
    index.remove(table(spark, [TEXTS[1], TEXTS[5]]))
    assert cleaned(index, table(spark, left)) == expected(left)
    index.remove(table(spark, left)).add(table(spark, TEXTS))
    assert cleaned(index, table(spark, TEXTS)) == expected(TEXTS)


def test_odd_rows_are_each_returned(spark, odd_rows):
    docs = table(spark, odd_rows)
    index = LineIndex(spark, fresh_path(spark, "lines")).add(docs)
    assert sorted(str(r.doc_id) for r in index.clean(docs).collect()) == sorted(str(i) for i, _ in odd_rows)
    empty = LineIndex(spark, fresh_path(spark, "lines")).add(docs.limit(0))
    assert not empty.clean(docs.limit(0)).collect()


@pytest.mark.parametrize("n", [0, 1, 3000, 9000])
def test_filter_has_what_was_added(n):
    values = np.random.default_rng(1).integers(0, 2**64, 2 * n + 2, np.uint64)
    held = Cuckoo(buckets=1 << 10)
    held.add(values[:n])
    held = Cuckoo(bytes(held), buckets=1 << 10)
    assert held.has(values[:n]).all() and held.has(values[n:]).mean() < 0.01 + 1 / (n + 2)
    held.remove(values[:n // 2])
    assert held.has(values[n // 2:n]).all() and held.has(values[:n // 2]).sum() < 0.01 * n + 1
