"""The manifest's trees against a plain recursive version."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from tripflow.llm.manifest import FAN, Manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, tree long, path string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], row[1])))


def fold(hashes):
    """The root over some nodes, and the siblings of each node by level as (before, after)."""
    paths, at, level = [[] for _ in hashes], list(range(len(hashes))), list(hashes)
    while len(level) > 1:
        for path, k in zip(paths, at, strict=True):
            run = k // FAN * FAN
            path.append(("".join(level[run:k]), "".join(level[k + 1:run + FAN])))
        at = [k // FAN for k in at]
        level = [digest(*level[k:k + FAN]) for k in range(0, len(level), FAN)]
    return level[0], paths


def expected(rows, changed):
    sources = {}
    for i, row in enumerate(rows):
        sources.setdefault(row[3], []).append(i)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in names:
        sources[s].sort(key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaf(rows[i])))
        trees[s] = fold([leaf(rows[i]) for i in sources[s]])
    root, tops = fold([trees[s][0] for s in names])
    out = []
    for s, top in zip(names, tops, strict=True):
        for i, path in zip(sources[s], trees[s][1], strict=True):
            node = leaf(changed[i])
            for before, after in path + top:
                node = digest(before, node, after)
            out.append((rows[i][0], leaf(rows[i]), trees[s][0], root, digest(*(x for pair in path + top for x in pair)), node, node == root))
    return sorted(out, key=repr)


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)


def test_every_row_has_its_proof(spark):
    sizes = {"big": 300, "a": 17, "Z": 16, "é": 2, "one": 1, None: 3, "": 1, **{f"s{k}": 1 for k in range(20)}}
    rows = [(1000 * k - j, f"Text {j}\né", None if j % 7 == 1 else "en", s, j) for k, (s, n) in enumerate(sizes.items()) for j in range(n)]
    rows += [(None, None, None, "a", None), (None, "", "en", None, 5)]
    changed = [(*r[:1], r[1].lower() if r[1] and r[0] and r[0] % 5 == 0 else r[1], *r[2:]) for r in rows]
    # A row without a doc_id is known by its contents, so these stay as they are.
    found = Manifest(table(spark, rows)).verify(table(spark, changed[::-1])).collect()
    assert sorted((tuple(r) for r in found), key=repr) == expected(rows, changed)
    assert {r.verified for r in found} == {True, False}


def test_repeated_missing_and_no_rows(spark):
    rows = [(1, "a" * 100_000, "en", "s", 1), (1, "a" * 100_000, "en", "s", 1), (1, "b", "en", "s", 1), (2, "c", "en", "t", 1)]
    manifest = Manifest(table(spark, rows))
    found = manifest.verify(table(spark, rows)).collect()
    assert sorted((tuple(r) for r in found), key=repr) == expected(rows, rows)
    lacking = manifest.verify(table(spark, rows[:3])).where(~F.col("verified")).collect()
    assert [(r.doc_id, r.folded_root) for r in lacking] == [(2, None)]
    none = table(spark, rows).limit(0)
    assert not Manifest(none).verify(none).collect()


def test_one_row_is_its_own_root(spark):
    row = [(7, "x", "en", "s", 1)]
    assert [tuple(r) for r in Manifest(table(spark, row)).verify(table(spark, row)).collect()] == expected(row, row)
