"""Removing passages that an earlier document has, by a compacted De Bruijn graph of words.

Every 13-word window is an edge between its first and last twelve words. Edges that follow
one another in a text and share their least n-gram start out as one piece. Where pieces of
repeated text meet at a node without a branch, they are joined into one path, and each copy
of a path is one span, however long. Where paths branch, single edges are compared, word by
word at their places in the source texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.repeats import VERSION_BITS, Sequence, covered, documents_with_repeats
from tripflow.llm.text import PrefixHash, Words, chunks, mix, public_id
from tripflow.session import stored

WIDTH = 13


def _word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(column)
    return words.hashes(), words.first


def earliest(words: np.ndarray, starts: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """For each edge the least rank of the equal ones."""
    edge = mix(PrefixHash(words).slices(starts, starts + WIDTH))
    _, kept, which = np.unique(edge, return_index=True, return_inverse=True)
    twin = starts[kept][which]
    if not all((words[starts + k] == words[twin + k]).all() for k in range(WIDTH)):
        # Two edges share a hash: compare their words.
        _, which = np.unique(words[starts[:, None] + np.arange(WIDTH)], axis=0, return_inverse=True)
    least = np.full(int(which.max(initial=-1)) + 1, len(rank))
    np.minimum.at(least, which, rank)
    return least[which]


WORDS = Sequence(_word_hashes, WIDTH, 5, earliest, within_document=False)


def _all_places(place: Column) -> Column:
    """A fingerprint of the places of all rows in a group. Two sums of 28 bits hold 2**35 rows."""
    h = F.xxhash64("id", place)
    low = F.lit((1 << 28) - 1)
    return F.xxhash64(F.sum(h.bitwiseAND(low)), F.sum(F.shiftrightunsigned(h, 28).bitwiseAND(low)))


def joined_paths(copies: DataFrame) -> DataFrame:
    """The copies of maximal nonbranching paths, from the copies of their pieces.

    Takes and returns ``content``, ``id``, ``place`` and ``n``, the number of edges. A node
    has no branch if the places where one piece ends are exactly those where another begins.
    All copies of a path then run alike, so the order of its pieces in one source text is
    that of the path.
    """
    after = F.col("place") + F.shiftleft(F.col("n").cast("long"), VERSION_BITS)
    pieces = stored(copies.groupBy("content").agg(F.min(F.struct("id", "place", "n")).alias("source"), _all_places(F.col("place")).alias("begins"), _all_places(after).alias("ends"))
                    .select("content", "source.*", "begins", "ends"), "pieces")
    before = pieces.select("id", after.alias("place"), F.col("ends").alias("begins")).distinct().withColumn("goes_on", F.lit(True))
    text = Window.partitionBy("id", F.col("place").bitwiseAND(F.lit((1 << VERSION_BITS) - 1))).orderBy("place")
    paths = (pieces.join(before, ["id", "place", "begins"], "left")
             .withColumn("head", F.max(F.when(F.col("goes_on").isNull(), F.col("place"))).over(text))
             .groupBy("id", "head").agg(F.min_by("content", "place").alias("content"), F.sum("n").cast("int").alias("n")))
    return copies.drop("n").join(paths.select("content", "n"), "content")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the words that a 13-word window covers which a document with a smaller doc_id has.

    Words are runs of characters other than space and tab to carriage return; windows are
    judged on the texts as given. Returns doc_id, n_words, n_removed, kept_sha256 and
    ``kept`` (the remaining words joined by one space). A null text has no words; null
    doc_ids come last; rows that repeat a doc_id count as one document and are each returned.
    """
    def run(batches):
        for batch in chunks(batches):
            words = Words(batch.column("text"))
            gone, raw = covered(batch, words.first, WIDTH), words.data.tobytes()
            rows = []
            for k, (a, b) in enumerate(zip(words.first, words.first[1:], strict=False)):
                left = np.flatnonzero(~gone[a:b]) + a
                if len(left) == b - a and b > a and not batch.column("spans")[k].is_valid:
                    kept = b" ".join(raw[words.start[a]:words.end[b - 1]].split())
                else:
                    kept = b" ".join([raw[s:e] for s, e in zip(words.start[left].tolist(), words.end[left].tolist(), strict=True)])
                rows.append((b - a, b - a - len(left), hashlib.sha256(kept).hexdigest(), kept))
            n, removed, sha, kept = zip(*rows, strict=True)
            yield pa.record_batch([batch.column("id"), *(pa.array(np.array(x, np.int64)) for x in (n, removed)), pa.array(sha, pa.string()), pa.array(kept, pa.binary()).cast(pa.string())],
                                  ["id", "n_words", "n_removed", "kept_sha256", "kept"])

    found = documents_with_repeats(docs, WORDS, joined_paths).select("id", "fp", "text", "spans")
    return found.mapInArrow(run, "id long, n_words long, n_removed long, kept_sha256 string, kept string").select(public_id(), "n_words", "n_removed", "kept_sha256", "kept")
