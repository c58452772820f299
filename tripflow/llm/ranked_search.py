"""Ranked lexical search that skips documents by bounds on pairs of terms.

An index stores the documents in blocks, each with its terms' lists. Queries are worked
through together: for every block, the lists' maximum impacts are taken once, and for its most
frequent terms also the joint maxima of all pairs, which are lower than the sum of two
maxima where the two are not at their best in one document. For a query, the terms
whose joint bound stays below the score to beat cannot bring a document into the result
alone, so only documents with one of the others are looked at.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.components import stored
from tripflow.llm.text import Words, chunks, documents_of, public_id
from tripflow.session import configure

BLOCK_BYTES = 4 << 20
QUERY_BYTES = 4 << 20
PAIRED_TERMS = 48
FILE_BLOCKS = 8
INDEX = "ids array<long>, sizes array<long>, terms array<long>, ends array<int>, places array<int>, counts array<int>"


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the sorted keys begins."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


def _counted(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """term, text and count of each different term of each text, by term; and the texts' sizes."""
    words = Words(column, lower=True, plain=True)
    terms, places = words.hashes(), words.documents()
    order = np.lexsort((places, terms))
    terms, places = terms[order], places[order]
    begin = _runs(terms, places)
    return terms[begin].view(np.int64), places[begin], np.diff(np.append(begin, len(terms))), np.diff(words.first)


def index(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The index of ``docs``: one row for each block of documents.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
    lower-cased. A null text has none.
    """
    def run(batches):
        for batch in chunks(batches, limit=block_bytes):
            terms, places, counts, sizes = _counted(batch.column("text"))
            # Sorted as signed numbers, so that a search can look terms up.
            order = np.argsort(terms, kind="stable")
            terms, places, counts = terms[order], places[order], counts[order]
            begin = _runs(terms)
            row = np.asarray(batch.column("id")), sizes, terms[begin], np.append(begin[1:], len(terms))[:len(begin)], places, counts
            kinds = [pa.int64()] * 3 + [pa.int32()] * 3
            yield pa.record_batch([pa.array([x], pa.list_(kind)) for x, kind in zip(row, kinds, strict=True)], ["ids", "sizes", "terms", "ends", "places", "counts"])

    # Spark decodes up to a file's rows at once, and a row is a whole block, so files hold few.
    return stored(documents_of(docs).select("id", "text").mapInArrow(run, INDEX), "search-index", maxRecordsPerFile=FILE_BLOCKS)


@dataclass
class Queries:
    items: list  # the items' ids
    terms: np.ndarray  # all their terms, sorted
    own: list[tuple[np.ndarray, np.ndarray]]  # each item's terms, by their place in ``terms``, and how often it has them
    weights: np.ndarray


def _query_sets(items: DataFrame) -> Iterator[Queries]:
    """The items in sets of bounded size."""
    rows = items.select("item_id", F.col("text").cast("string").alias("text")).where("text IS NOT NULL").distinct()
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    sets = -(-size // QUERY_BYTES)
    for k in range(sets):
        mine = sorted(rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)) == k).toLocalIterator(), key=repr)
        terms, places, counts, _ = _counted(pa.array([r.text for r in mine], pa.string()))
        every, which = np.unique(terms, return_inverse=True)
        order = np.argsort(places, kind="stable")
        cuts = np.searchsorted(places[order], np.arange(1, len(mine)))
        own = list(zip(np.split(which[order], cuts), np.split(counts[order], cuts), strict=True))
        yield Queries([r.item_id for r in mine], every, own, np.zeros(0, np.int64))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield {c: np.asarray(batch.column(c)[row].values) for c in batch.schema.names}


def _lists(block: dict[str, np.ndarray], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of ``terms`` the block has, and where their lists begin and end."""
    at = np.searchsorted(block["terms"], terms)
    at[at == len(block["terms"])] = 0
    has = np.flatnonzero(block["terms"][at] == terms) if len(block["terms"]) else at[:0]
    return has, np.append(0, block["ends"])[at[has]], block["ends"][at[has]]


def _holders(rows: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents have each term."""
    def run(batches):
        for block in _blocks(batches):
            has, begin, end = _lists(block, terms)
            yield pa.record_batch([pa.array(has, pa.int64()), pa.array(end - begin, pa.int64())], ["term", "n"])

    found = np.zeros(len(terms), np.int64)
    for r in rows.select("terms", "ends").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        found[r.term] = r.n
    return found


class _Block:
    """The lists of a block that some queries need, with their impacts and bounds."""

    def __init__(self, block: dict[str, np.ndarray], q: Queries, documents: int, words: int):
        self.ids = block["ids"]
        has, begin, end = _lists(block, q.terms)
        self.row = np.full(len(q.terms), -1)
        self.row[has] = np.arange(len(has))
        norm = 100 - 25 + 25 * block["sizes"] * documents // words
        self.lists, self.most = [], np.zeros(len(has), np.int64)
        for k, (t, a, b) in enumerate(zip(has, begin, end, strict=True)):
            places, counts = block["places"][a:b], block["counts"][a:b].astype(np.int64)
            impacts = q.weights[t] * (1_000_000_000 * counts // (1000 * counts + 12 * norm[places]))
            self.lists.append((places, impacts))
            self.most[k] = impacts.max()
        # Joint maxima of the pairs of the most frequent terms; the others have no place here.
        paired = np.argsort(begin - end, kind="stable")[:PAIRED_TERMS]
        self.pair = np.full(len(has), -1)
        self.pair[paired] = np.arange(len(paired))
        dense = np.zeros((len(paired), len(self.ids)), np.int64)
        for k, r in enumerate(paired):
            dense[k, self.lists[r][0]] = self.lists[r][1]
        self.joint = np.array([(dense[k] + dense).max(1, initial=0) for k in range(len(paired))], np.int64).reshape(len(paired), len(paired))

    def bounds(self, rows: np.ndarray, times: np.ndarray) -> np.ndarray:
        """For each k, a bound on what the first k terms add to any document together.

        Terms are taken in pairs. The times that both have in common count with the joint maximum.
        """
        single = times * self.most[rows]
        n = len(rows) // 2 * 2
        a, b = self.pair[rows[:n:2]], self.pair[rows[1:n:2]]
        together = single[:n:2] + single[1:n:2]
        known = (a >= 0) & (b >= 0)
        common = np.minimum(times[:n:2], times[1:n:2])[known]
        apart = (self.most[rows[:n:2]] + self.most[rows[1:n:2]])[known]
        together[known] -= common * (apart - self.joint[a[known], b[known]])
        whole = np.append(0, np.cumsum(together))
        out = np.repeat(whole, 2)[:len(rows) + 1]
        out[1::2] += single[::2]
        return out

    def best(self, terms: np.ndarray, times: np.ndarray, beat: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``beat`` or more, and perhaps others, with their scores."""
        rows = self.row[terms]
        rows, times = rows[rows >= 0], times[rows >= 0]
        order = np.argsort(times * self.most[rows], kind="stable")
        rows, times = rows[order], times[order]
        bounds = self.bounds(rows, times)
        idle = int(np.flatnonzero(bounds < max(beat, 1))[-1])
        score = np.zeros(len(self.ids), np.int64)
        for r, n in zip(rows[idle:], times[idle:], strict=True):
            places, impacts = self.lists[r]
            score[places] += n * impacts
        left = np.flatnonzero((score > 0) & (score + bounds[idle] >= beat))
        for r, n in zip(rows[:idle], times[:idle], strict=True):
            if not len(left):
                break
            places, impacts = self.lists[r]
            at = np.minimum(np.searchsorted(places, left), len(places) - 1)
            score[left] += np.where(places[at] == left, n * impacts[at], 0)
        return self.ids[left], score[left]


def _top(rows: DataFrame, k: int, *keys: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(rows: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of an :func:`index` for each item: item_id, rank, doc_id and score.

    A term weighs the more the fewer documents have it, and counts less the more often a
    document repeats it and the longer that document is; equal scores are ranked by doc_id.
    Only scores above 0 count. Items without text or terms find nothing. Equal
    items are one; an item_id with several texts has a ranking for each. Documents without a
    doc_id come last among equal scores.
    """
    spark = configure(rows.sparkSession)
    total = rows.select(F.size(F.filter("sizes", lambda n: n > 0)).alias("n"), F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b).alias("words")).agg(F.sum("n"), F.sum("words")).first()
    kind = items.schema["item_id"].dataType.simpleString()
    out = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    if not total[1]:
        return out
    documents, words = total
    for q in _query_sets(items):
        q.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in _holders(rows, q.terms).tolist()], np.int64)
        shared = spark.sparkContext.broadcast(q)

        def run(batches, shared=shared):
            q = shared.value
            best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(q.items)
            for raw in _blocks(batches):
                block = _Block(raw, q, documents, words)
                for i, (terms, times) in enumerate(q.own):
                    ids, scores = best[i]
                    more, found = block.best(terms, times, int(scores[-1]) if len(scores) == k else 1)
                    if len(more):
                        ids, scores = np.append(ids, more), np.append(scores, found)
                        order = np.lexsort((ids, -scores))[:k]
                        best[i] = ids[order], scores[order]
            item = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
            ids, scores = (np.concatenate([b[c] for b in best]) if best else np.zeros(0, np.int64) for c in range(2))
            yield pa.record_batch([pa.array(item, pa.int32()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())], ["item", "id", "score"])

        found = rows.mapInArrow(run, "item int, id long, score long").withColumn("part", F.spark_partition_id() % 256)
        found = _top(_top(found, k, "item", "part"), k, "item")
        names = spark.createDataFrame(list(enumerate(q.items)), f"item int, item_id {kind}")
        out = out.union(found.join(F.broadcast(names), "item").select("item_id", "rank", public_id(), "score"))
    return out
