"""Removing byte strings that the corpus has already had, by sorting suffixes.

Suffixes are compared by the hash of their common beginning: prefix hashes give the hash
of any slice, so a binary search finds how far two suffixes agree. A merge sort with this
comparison puts equal strings side by side, where their bytes are compared once more.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripflow.llm.repeats import Sequence, covered, documents_with_repeats
from tripflow.llm.text import PrefixHash, chunks, flat_bytes, public_id

WIDTH = 100


class Suffixes:
    """Suffixes of a byte array, compared over their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int):
        self.data, self.depth, self.hashes = data, depth, PrefixHash(data)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many first bytes the suffixes at ``a`` and ``b`` share, up to the depth."""
        low, high = np.zeros(len(a), np.int64), np.full(len(a), self.depth)
        for _ in range(int(self.depth).bit_length()):
            middle = (low + high + 1) // 2
            same = self.hashes.slices(a, a + middle) == self.hashes.slices(b, b + middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix ``a`` sorts before suffix ``b``."""
        shared = self.common(a, b)
        at = np.minimum(shared, self.depth - 1)
        return (shared < self.depth) & (self.data[a + at] < self.data[b + at])

    def sort(self, starts: np.ndarray) -> np.ndarray:
        """The order of the suffixes. The first eight bytes sort most; blocks of suffixes
        that share them are merge-sorted, all blocks of a level at once."""
        head = np.zeros(len(starts), np.uint64)
        for k in range(8):
            head = head << np.uint64(8) | self.data[starts + k].astype(np.uint64)
        order = np.argsort(head, kind="stable")
        head = head[order]
        block = np.cumsum(np.append(False, head[1:] != head[:-1]))
        begin = np.searchsorted(block, np.arange(int(block[-1]) + 1)) if len(block) else block
        size = np.diff(np.append(begin, len(starts)))
        run = 1
        while run < size.max(initial=0):
            active = np.flatnonzero(size[block] > run)
            base = begin[block[active]]
            inside = active - base
            mine = inside // run
            other = base + (mine ^ 1) * run
            low, high = np.zeros(len(active), np.int64), np.clip(base + size[block[active]] - other, 0, run)
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                a, b = starts[order[other[open_] + middle]], starts[order[active[open_]]]
                # Equal suffixes of the left run stay before those of the right one.
                right = (mine[open_] & 1).astype(bool)
                passed = np.where(right, ~self.before(b, a), self.before(a, b))
                low[open_] = np.where(passed, middle + 1, low[open_])
                high[open_] = np.where(passed, high[open_], middle)
            target = base + mine // 2 * 2 * run + inside % run + low
            moved = order[active]
            order[target] = moved
            run *= 2
        return order


def earliest(data: np.ndarray, starts: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For each suffix the least rank of those that share its first WIDTH bytes."""
    suffixes = Suffixes(data, WIDTH)
    order = suffixes.sort(starts)
    a, b = starts[order[:-1]], starts[order[1:]]
    same = suffixes.common(a, b) == WIDTH
    for k in np.array_split(np.flatnonzero(same), same.sum() // 5_000 + 1):  # hashes can collide, bytes cannot
        same[k] = (data[a[k, None] + np.arange(WIDTH)] == data[b[k, None] + np.arange(WIDTH)]).all(1)
    new = np.append(True, ~same)
    least = np.minimum.reduceat(rank[order], np.flatnonzero(new))
    out = np.empty(len(starts), np.int64)
    out[order] = least[np.cumsum(new) - 1]
    return out


BYTES = Sequence(flat_bytes, WIDTH, 24, earliest, within_document=True)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that a 100-byte string covers which the corpus has earlier.

    Earlier is a smaller doc_id, or an earlier start in the same document; strings are
    judged on the texts as given. Returns doc_id, n_bytes, n_removed, n_spans (runs of
    removed bytes), kept_sha256 and ``kept``, the remaining bytes. A null text is an empty
    one; null doc_ids come last; rows that repeat a doc_id and its text are one document,
    returned for each row.
    """
    def run(batches):
        for batch in chunks(batches):
            data, first = flat_bytes(batch.column("text"))
            gone = covered(batch, first, WIDTH)
            rows = []
            for a, b in zip(first, first[1:], strict=False):
                own = gone[a:b]
                kept = data[a:b][~own].tobytes()
                rows.append((b - a, own.sum(), np.diff(np.append(0, own.astype(np.int8))).clip(0).sum(), hashlib.sha256(kept).hexdigest(), kept))
            n, removed, spans, sha, kept = zip(*rows, strict=True)
            yield pa.record_batch([batch.column("id"), *(pa.array(np.array(x, np.int64)) for x in (n, removed, spans)), pa.array(sha, pa.string()), pa.array(kept, pa.binary())],
                                  ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    found = documents_with_repeats(docs, BYTES).select("id", "fp", "text", "spans")
    return found.mapInArrow(run, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").select(public_id(), "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
