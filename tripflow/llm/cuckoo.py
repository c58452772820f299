"""A cuckoo filter over 64-bit hashes: a small set that may report a value it lacks, never the reverse.

Every value has two buckets of four slots and leaves a 16-bit fingerprint in one of them.
Adding, probing and removing work on whole arrays. A value is added once and may be
removed again; when a table fills up, the filter continues in a further one.
"""

from __future__ import annotations

import numpy as np

from tripflow.llm.text import mix

BUCKETS, SLOTS, KICKS = 1 << 16, 4, 100


class Cuckoo:
    def __init__(self, tables: bytes = b"", buckets: int = BUCKETS):
        self.buckets = buckets
        self.tables = [*np.frombuffer(tables, np.uint16).reshape(-1, buckets, SLOTS).copy()]
        self.random = np.random.default_rng(5)

    def __bytes__(self) -> bytes:
        return b"".join(t.tobytes() for t in self.tables)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The fingerprint and the two buckets of each hash."""
        mark = np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype(np.uint16)
        near = (hashes & np.uint64(self.buckets - 1)).astype(np.int64)
        return mark, near, self._other(near, mark)

    def _other(self, bucket: np.ndarray, mark: np.ndarray) -> np.ndarray:
        """A fingerprint's other bucket; taken twice, it leads back."""
        return bucket ^ (mix(mark.astype(np.uint64)) & np.uint64(self.buckets - 1)).astype(np.int64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        mark, near, far = self._places(hashes)
        found = np.zeros(len(hashes), bool)
        for t in self.tables:
            found |= (t[near] == mark[:, None]).any(1) | (t[far] == mark[:, None]).any(1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        mark, bucket, _ = self._places(hashes)
        if not self.tables:
            self.tables.append(np.zeros((self.buckets, SLOTS), np.uint16))
        while len(mark):
            mark, bucket = self._fill(self.tables[-1], mark, bucket)
            if len(mark):
                self.tables.append(np.zeros((self.buckets, SLOTS), np.uint16))

    def _fill(self, table: np.ndarray, mark: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places the fingerprints in ``table`` and returns those that found no room."""
        for _ in range(KICKS):
            order = np.argsort(bucket, kind="stable")
            mark, bucket = mark[order], bucket[order]
            turn = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            free = table[bucket] == 0
            fits = turn < free.sum(1)
            slot = np.argmax(free.cumsum(1) == turn[:, None] + 1, 1)
            table[bucket[fits], slot[fits]] = mark[fits]
            mark, bucket, turn = mark[~fits], bucket[~fits], turn[~fits]
            if not len(mark):
                break
            # One of those that wait at a bucket takes a slot there; who had it moves on with the others.
            first = np.append(True, bucket[1:] != bucket[:-1])
            slot = self.random.integers(0, SLOTS, int(first.sum()))
            moved = table[bucket[first], slot]
            table[bucket[first], slot] = mark[first]
            mark[first] = moved
            bucket = self._other(bucket, mark)
        return mark, bucket

    def remove(self, hashes: np.ndarray) -> None:
        """Takes out values that were added, one fingerprint for each."""
        for mark, *buckets in zip(*self._places(hashes), strict=True):
            t, b = next((t, b) for t in self.tables for b in buckets if mark in t[b])
            t[b, int(np.argmax(t[b] == mark))] = 0
