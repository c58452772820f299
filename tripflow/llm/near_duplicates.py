"""Near-duplicate documents by b-bit MinHash.

Every document's distinct word shingles give ``HASHES`` minima. Bands of minima propose
candidate pairs; the two lowest bits of each minimum, packed into a signature, estimate the
candidates' similarity by counting bits, corrected for bits that agree by chance. A bitmap
of each set bounds the overlap from above, which rules out most pairs just below the
similarity. The rest are confirmed on the full shingle sets.

Documents with equal sets are one node from the start. Within a band's bucket, all
members are first compared with one of them only; after the components of those links
are known, only pairs across components remain, so a large group of copies never
becomes all its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import components, stored
from tripflow.llm.text import Words, chunks, documents_of, mix, own_id, public_id
from tripflow.session import configure

BANDS, ROWS = 40, 5
HASHES = BANDS * ROWS
MAP_BITS = 2048
# At a similarity of 0.8, a link is missed by all bands once in 8 million; the estimate
# lies more than 0.18 too low once in 20 million.
SLACK = 0.18
_seeds = np.random.default_rng(11)
FACTORS = _seeds.integers(0, 2**32, HASHES, np.uint32) | np.uint32(1)
SHIFTS = _seeds.integers(0, 2**32, HASHES, np.uint32)


def shingle_sets(column: pa.Array, width: int):
    """The sorted distinct hashes of each text's shingles of ``width`` words, A-Z lower-cased.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    words = Words(column, lower=True)
    h = words.hashes()
    grams = np.zeros(max(0, len(h) - width + 1), np.uint64)
    for k in range(width):
        grams = mix(grams + h[k:k + len(grams)])
    for a, b in zip(words.first, words.first[1:], strict=False):
        if b - a >= width:
            yield np.unique(grams[a:b - width + 1])
        else:
            whole = np.zeros(int(b > a), np.uint64)
            for word in h[a:b]:
                whole = mix(whole + word)
            yield whole


def minima(shingles: np.ndarray) -> np.ndarray:
    """The ``HASHES`` minima of a set that is not empty."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(HASHES, 2**32 - 1, np.uint32)
    for k in range(0, len(x), 512):
        np.minimum(low, (x[k:k + 512] * FACTORS[:, None] + SHIFTS[:, None]).min(1), out=low)
    return low


def signature(low: np.ndarray) -> np.ndarray:
    """The two lowest bits of each minimum: four longs of first bits, then four of second bits."""
    planes = np.zeros((2, 256), np.uint8)
    planes[0, :HASHES], planes[1, :HASHES] = low & 1, low >> 1 & 1
    return np.packbits(planes, axis=1).view(np.int64).reshape(-1)


def estimate(a: str, b: str) -> Column:
    """The similarity of the sets behind two signatures: the share of agreeing minima, less
    the quarter of the others whose two bits agree by chance."""
    other = sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k]).bitwiseOR(F.col(a)[k + 4].bitwiseXOR(F.col(b)[k + 4]))) for k in range(4)), F.lit(0))
    return 1 - other / F.lit(HASHES * 0.75)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """The set as MAP_BITS bits, each for a share of all hashes."""
    bits = np.zeros(MAP_BITS, np.uint8)
    bits[shingles >> np.uint64(64 - 11)] = 1
    return np.packbits(bits).view(np.int64)


def possible(percent: int) -> Column:
    """Whether the nodes ``a`` and ``b`` (structs of n, sig, map and spare) may be linked.

    Two sets share at most the bits that both maps have, and the smaller number of
    elements beyond the first in each bit. This bound loses no link.
    """
    common = sum((F.bit_count(F.col("a.map")[k].bitwiseAND(F.col("b.map")[k])) for k in range(MAP_BITS // 64)), F.lit(0))
    most = common + F.least("a.spare", "b.spare")
    return (estimate("a.sig", "b.sig") >= percent / 100 - SLACK) & ((100 + percent) * most >= percent * (F.col("a.n") + F.col("b.n")))


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    def run(batches):
        for batch in chunks(batches):
            rows = []
            for found in shingle_sets(batch.column("text"), width):
                if len(found):
                    low = minima(found)
                    keys = np.arange(BANDS, dtype=np.uint64)
                    for part in low.reshape(BANDS, ROWS).T:
                        keys = mix(keys + part)
                    rows.append((len(found), int(mix(found).sum().view(np.int64)), int(mix(found ^ np.uint64(0x5DEECE66D)).sum().view(np.int64)), signature(low), held := bitmap(found), len(found) - int(np.bitwise_count(held.view(np.uint64)).sum()), keys.view(np.int64)))
                else:
                    rows.append((0, 0, 0, None, None, 0, None))
            n, s1, s2, sig, held, spare, keys = zip(*rows, strict=True)
            longs = pa.list_(pa.int64())
            yield pa.record_batch([batch.column("id"), pa.array(n, pa.int64()), pa.array(s1, pa.int64()), pa.array(s2, pa.int64()), pa.array(sig, longs), pa.array(held, longs), pa.array(spare, pa.int64()), pa.array(keys, longs)],
                                  ["id", "n", "s1", "s2", "sig", "map", "spare", "keys"])

    return docs.select("id", "text").mapInArrow(run, "id long, n long, s1 long, s2 long, sig array<long>, map array<long>, spare long, keys array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("hashes").alias(f"set_{side}")), side)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def link(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document: doc_id, n_shingles, component_id and kept.

    Two documents are linked if their sets of ``width``-word shingles share at least
    ``percent`` hundredths of their union; component_id is the smallest doc_id reachable
    over links, and kept marks the document that has it. Texts that are null or without
    words are linked with nothing. Rows that repeat a doc_id belong together and are each
    returned; component_id is null where no document of the component has a doc_id.
    """
    configure(docs.sparkSession)
    docs = documents_of(docs)
    sketches = stored(_sketches(docs, width), "sketches")
    # One node for all documents with the same set; its id is their smallest.
    nodes = sketches.where("n > 0").groupBy("s1", "s2").agg(F.min(F.struct("id", F.struct("n", "sig", "map", "spare").alias("sketch"), "keys")).alias("x"))
    nodes = nodes.select("s1", "s2", F.col("x.id").alias("node"), "x.sketch", "x.keys")
    nodes = stored(nodes, "nodes")
    members = nodes.select("node", F.explode("keys").alias("key"))
    buckets = members.groupBy("key").agg(F.min("node").alias("head"), F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(buckets, "key"), "members")
    sketch = nodes.select("node", "sketch")

    def alike(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(sketch.select(F.col("node").alias(f"node_{side}"), F.col("sketch").alias(side)), f"node_{side}")
        return pairs.where(possible(percent)).select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))

    def hashes(batches):
        for batch in chunks(batches):
            yield pa.record_batch([batch.column("id"), pa.array([x.view(np.int64) for x in shingle_sets(batch.column("text"), width)], pa.list_(pa.int64()))], ["node", "hashes"])

    first = stored(alike(members.where("node != head").select(F.col("head").alias("node_a"), F.col("node").alias("node_b")).distinct()), "pairs")
    wanted = first.select(F.explode(F.array("a", "b")).alias("id")).union(members.where("size > 2").select("node")).distinct()
    sets = stored(docs.join(wanted, "id", "left_semi").select("id", "text").mapInArrow(hashes, "node long, hashes array<long>"), "sets")
    edges = stored(_confirmed(first, sets, percent), "links")
    found = components(edges)

    # Pairs that the first comparison left out: in buckets of three or more, across components.
    placed = (members.where("size > 2").select("key", "node").join(found, "node", "left")
              .select("key", "node", F.coalesce("component", "node").alias("component")))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    placed = stored(placed.join(mixed, "key").join(sketch, "node"), "mixed")
    left, right = (placed.select("key", F.col("node").alias(f"node_{s}"), F.col("component").alias(f"component_{s}"), F.col("sketch").alias(s)) for s in "ab")
    across = left.join(right, (left.key == right.key) & (F.col("component_a") < F.col("component_b")) & possible(percent))
    across = across.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    further = stored(_confirmed(across.join(first, ["a", "b"], "left_anti"), sets, percent), "links")
    if not further.isEmpty():
        found = components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(further))

    groups = nodes.select("s1", "s2", "node").join(found, "node", "left").select("s1", "s2", F.coalesce("component", "node").alias("component"))
    named = sketches.select("id", "n", "s1", "s2").join(groups, ["s1", "s2"], "left").withColumn("component", F.coalesce("component", "id"))
    return named.select(public_id(), F.col("n").alias("n_shingles"), public_id("component", "component_id"), (F.col("id") == F.col("component")).alias("kept"), "id")


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` left when one document of each group stays, with all their
    columns. Of rows that repeat a doc_id one stays, too."""
    own = max(docs.columns, key=len) + "_id"  # longer than any column's name, so it is none of them
    kept = link(docs, width, percent).where("kept").select(F.col("id").alias(own)).distinct()
    return docs.withColumn(own, own_id()).join(kept, own, "left_semi").dropDuplicates([own]).drop(own)
