"""Duplicate detection against brute force on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from tests.llm.conftest import table
from tripflow.llm import near_duplicates, passage_dedup, suffix_dedup
from tripflow.llm.repeats import VERSION_BITS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_repeated_bytes_go(spark, overlapping):
    seen, expected = set(), {}
    for i, text in overlapping:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(data[k:k + 100])
        expected[i] = len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha(bytes(b for b, g in zip(data, gone, strict=True) if not g))
    found = suffix_dedup.remove_repeats(table(spark, overlapping)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected


def test_passages_of_earlier_documents_go(spark, overlapping):
    words = {i: WORD.findall(text or "") for i, text in overlapping}
    first, expected = {}, {}
    for i, own in words.items():
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k:k + 13]), i)
    for i, own in words.items():
        gone = {j for k in range(len(own) - 12) if first[tuple(own[k:k + 13])] < i for j in range(k, k + 13)}
        expected[i] = len(own), len(gone), sha(" ".join(w for k, w in enumerate(own) if k not in gone).encode())
    found = passage_dedup.remove_repeats(table(spark, overlapping)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected


def groups(rows, width, percent):
    sets = {}
    for i, text in rows:
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(own[k:k + width]) for k in range(len(own) - width + 1)} or ({tuple(own)} if own else set())
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def test_near_duplicates_match_all_pairs(spark, overlapping):
    rows = [*overlapping, *((600 + k, "Alpha beta " + " ".join(f"w{j}" for j in range(60) if j % 29 != k)) for k in range(20))]
    found = near_duplicates.link(table(spark, rows), width=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == groups(rows, 2, 80)


def test_odd_rows_are_each_returned(spark, odd_rows):
    docs = table(spark, odd_rows)
    for operator in (suffix_dedup.remove_repeats, passage_dedup.remove_repeats, near_duplicates.link):
        found = operator(docs).collect()
        assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, _ in odd_rows)
        assert not operator(docs.limit(0)).collect()
    kept = defaultdict(int)
    for r in near_duplicates.one_of_each(docs).collect():
        kept[r.text] += 1
    assert kept["word " * 20_000] == kept["é漢字 😀 x"] == kept["one two three"] == 1
    assert near_duplicates.one_of_each(docs).columns == docs.columns


def test_regular_long_words_are_told_apart(spark):
    """Two words of 2,048 letters, of a kind whose polynomial hashes are equal."""
    bits = [bin(k).count("1") % 2 for k in range(2048)]
    a, b = ("".join("xy"[bit ^ flip] for bit in bits) for flip in (0, 1))
    tail = " ".join(f"w{k}" for k in range(12))
    docs = table(spark, [(1, f"{a} {tail}"), (2, f"{b} {tail}"), (3, a), (4, b)])
    assert {r.n_removed for r in passage_dedup.remove_repeats(docs).collect()} == {0}
    assert {r.doc_id: r.component_id for r in near_duplicates.link(docs, width=13).collect()} == {k: k for k in range(1, 5)}


def test_pieces_without_a_branch_become_one_path(spark):
    def at(start):
        return start << VERSION_BITS

    # Pieces 1, 2 and 3 follow one another in documents 5 and 6; piece 4 follows piece 3 in one of them only.
    rows = [(1, 5, at(0), 4), (2, 5, at(4), 3), (3, 5, at(7), 6), (4, 5, at(13), 2),
            (1, 6, at(20), 4), (2, 6, at(24), 3), (3, 6, at(27), 6), (4, 7, at(0), 2), (9, 7, at(5), 1), (9, 7, at(5), 1)]
    copies = spark.createDataFrame(rows, "content long, id long, place long, n int")
    found = sorted((r.id, r.place >> VERSION_BITS, r.n) for r in passage_dedup.joined_paths(copies).collect())
    assert found == [(5, 0, 13), (5, 13, 2), (6, 20, 13), (7, 0, 2), (7, 5, 1), (7, 5, 1)]
    assert not passage_dedup.joined_paths(copies.limit(0)).collect()
