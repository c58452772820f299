"""Shared helpers: document rows, and Arrow text columns as flat numpy arrays.

Operators read documents through :func:`documents_of`, so nulls, repeated ids and
foreign columns are handled in one place. Inside tasks, text is processed in chunks
of bounded size: one numpy pass over the bytes of many documents at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids from here on stand for a null doc_id inside an operator; they sort after all others.
NULL_IDS = 2**62
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 2000
LONG_WORD = 256
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
PLAIN = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def own_id() -> Column:
    """The doc_id, or for a null one an id made of the text, so that such rows stay apart."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_IDS) + F.xxhash64(_text()).bitwiseAND(F.lit(NULL_IDS - 1)))


def documents_of(docs: DataFrame) -> DataFrame:
    """``id`` (see :func:`own_id`), ``text`` (null: empty) and ``fp``, a fingerprint of the text.

    (id, fp) names a document: rows that repeat a doc_id with the same text are one document.
    """
    return docs.select(own_id().alias("id"), _text().alias("text"), F.xxhash64(_text()).alias("fp"))


def public_id(column: str = "id", name: str = "doc_id") -> Column:
    """The doc_id of an internal ``id``."""
    return F.when(F.col(column) < NULL_IDS, F.col(column)).alias(name)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``limit`` text bytes and at most CHUNK_ROWS rows; a longer text is a slice of its own."""
    for batch in batches:
        ends = offsets(batch.column(column))
        start, n = 0, batch.num_rows
        while start < n:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, side="right")) - 1)
            stop = min(stop, start + CHUNK_ROWS, n)
            yield batch.slice(start, stop - start)
            start = stop


def offsets(column: pa.Array) -> np.ndarray:
    """Where each value begins in the column's data buffer, and where the last one ends."""
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the column in a row, and each document's bounds in them."""
    bounds = offsets(column)
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, up to exponent n."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n + 1], _powers[1][:n + 1]


class PrefixHash:
    """Polynomial hashes of any slices of a sequence, from one pass over it."""

    def __init__(self, values: np.ndarray):
        up, self.down = _power(len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up[:-1], out=self.sums[1:])

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of [start, end); equal slices have equal hashes wherever they stand."""
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def windows(self, width: int) -> np.ndarray:
        """Hashes of every slice of ``width`` values."""
        n = len(self.sums) - width
        return (self.sums[width:] - self.sums[:n]) * self.down[:n] if n > 0 else np.zeros(0, np.uint64)


class Words:
    """The words of a text column: runs of bytes other than space and tab to carriage
    return or, with ``plain``, runs of ASCII letters, digits and bytes of other scripts.

    ``start`` and ``end`` are byte positions in ``data``, ``first`` has each document's
    first word, and the total at the end.
    """

    def __init__(self, column: pa.Array, lower: bool = False, plain: bool = False):
        self.data, self.bounds = flat_bytes(column)
        if lower:
            self.data = self.data + ((self.data >= 65) & (self.data <= 90)).astype(np.uint8) * np.uint8(32)
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = PLAIN[self.data] if plain else (self.data != 32) & ((self.data < 9) | (self.data > 13))
        starts = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        # A word also begins and ends at a document's bounds.
        edge = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        touching = edge[inside[edge] & inside[edge + 1]]
        starts[touching] = True
        ends[touching] = True
        self.start, self.end = np.flatnonzero(starts), np.flatnonzero(ends)
        self.first = np.searchsorted(self.start, self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word.

        Polynomial hashes of long regular words can be equal, so long words get another one.
        """
        size = self.end - self.start
        out = mix(PrefixHash(self.data).slices(self.start, self.end) + size.astype(np.uint64))
        for k in np.flatnonzero(size >= LONG_WORD):
            word = self.data[self.start[k]:self.end[k]].tobytes()
            out[k] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return out

    def documents(self) -> np.ndarray:
        """The document each word stands in, by its place in the column."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.first))


def whole_windows(first: np.ndarray, width: int) -> np.ndarray:
    """Starts of the windows of ``width`` elements that stay inside one document, where
    ``first`` has each document's first element and the total."""
    n = int(first[-1])
    inside = np.zeros(n + 1, np.int32)
    counts = np.maximum(np.diff(first) - width + 1, 0)
    begins = first[:-1][counts > 0]
    np.add.at(inside, begins, 1)
    np.add.at(inside, begins + counts[counts > 0], -1)
    return np.flatnonzero(np.cumsum(inside[:-1]))
