"""Training documents that hold passages of a benchmark, also edited or paraphrased ones.

Smith-Waterman alignment of words scores places of a document against whole passages, so
changed, missing and added words only lower the score. Word pairs choose the places, and lose
none: an alignment that scores ``need`` words has at least need - 1 of its passage's pairs
unbroken, so however the edits fall, at most size - need pairs are gone. With SHARED pairs more
than that as seeds, SHARED of them are left. The pairs that the corpus has most rarely serve.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text import Words, chunks, documents_of, mix, public_id

SEED_WORDS = 2
SHARED = 3
PASSAGE_WORDS = 96
BLOCK_BYTES = 8 << 20
FILTER_BITS = 22


@dataclass(frozen=True)
class Passages:
    """Benchmark passages as word hashes: ``words`` is (passages, PASSAGE_WORDS), zero-filled."""
    items: np.ndarray
    words: np.ndarray
    sizes: np.ndarray
    seeds: np.ndarray  # sorted n-gram hashes
    passage: np.ndarray  # of each seed
    place: np.ndarray  # of each seed in its passage
    least_words: int  # shorter passages match as a whole only

    def need(self, least: float) -> np.ndarray:
        """The score in words that is the share ``least`` of each passage, or all words of a short one."""
        return np.where(self.sizes < self.least_words, self.sizes, np.ceil(least * self.sizes - 1e-9)).astype(np.int64)

    def shared(self, least: float) -> np.ndarray:
        """How many seeds every alignment of that score has."""
        return np.clip(self.need(least) - 1, 1, SHARED)


def _words(column: pa.Array) -> Words:
    return Words(pc.utf8_lower(column), plain=True)


def _grams(h: np.ndarray) -> np.ndarray:
    out = np.zeros(max(0, len(h) - SEED_WORDS + 1), np.uint64)
    for k in range(SEED_WORDS):
        out = mix(out + h[k:k + len(out)])
    return out


def _passages(items: list, least_words: int, exact_words: int) -> Passages:
    """Items cut into passages of at most PASSAGE_WORDS words, the last of an item as long as the
    others. Each begins in the middle of the one before, so any run of half their length lies whole in one."""
    words = _words(pa.array([i.text for i in items], pa.string()))
    h, owner, rows = words.hashes(), [], []
    for k, (a, b) in enumerate(zip(words.first.tolist(), words.first[1:].tolist(), strict=False)):
        if b - a >= min(exact_words, least_words):
            starts = sorted({*range(a, max(a + 1, b - PASSAGE_WORDS + 1), PASSAGE_WORDS // 2), max(a, b - PASSAGE_WORDS)})
            rows += [h[s:min(b, s + PASSAGE_WORDS)] for s in starts]
            owner += [k] * len(starts)
    table = np.zeros((len(rows), PASSAGE_WORDS), np.uint64)
    for own, row in zip(table, rows, strict=True):
        own[:len(row)] = row
    grams = [_grams(row) for row in rows]
    seeds = np.concatenate([np.zeros(0, np.uint64), *grams])
    passage = np.repeat(np.arange(len(rows)), [len(g) for g in grams])
    place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])
    order = np.argsort(seeds, kind="stable")
    return Passages(np.array(owner, np.int64), table, np.array([len(r) for r in rows], np.int64), seeds[order], passage[order], place[order], least_words)


def _filter(seeds: np.ndarray) -> np.ndarray:
    table = np.zeros(1 << FILTER_BITS, bool)
    table[seeds >> np.uint64(64 - FILTER_BITS)] = True
    return table


def _hits(h: np.ndarray, seeds: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word positions whose n-gram is a seed, with the range of equal seeds."""
    grams = _grams(h)
    at = np.flatnonzero(table[grams >> np.uint64(64 - FILTER_BITS)])
    low, high = (np.searchsorted(seeds, grams[at], side) for side in ("left", "right"))
    found = high > low
    return at[found], low[found], high[found]


def align(passages: np.ndarray, sizes: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Smith-Waterman scores of word rows against their windows, as shares of the passage's
    length: a matching word counts 1, a changed, missing or added one -1."""
    columns = np.arange(windows.shape[1] + 1, dtype=np.int32)
    above = np.zeros((len(windows), windows.shape[1] + 1), np.int32)
    best = np.zeros(len(windows), np.int32)
    for k in range(int(sizes.max(initial=0))):
        here = np.zeros_like(above)
        here[:, 1:] = above[:, :-1] + np.where(windows == passages[:, k:k + 1], 1, -1)
        np.maximum(here, above - 1, out=here)
        np.maximum(here, 0, out=here)
        # Added words: the best start to the left, less the distance.
        above = np.maximum.accumulate(here + columns, axis=1) - columns
        best = np.maximum(best, np.where(k < sizes, above.max(1), 0))
    return best / np.maximum(sizes, 1)


def _rarest(docs: DataFrame, passages: Passages, least: float) -> Passages:
    """Keeps of each passage the seeds that occur least often in all documents, as many as
    leave :meth:`Passages.shared` of them in any alignment that scores ``least``."""
    sc = docs.sparkSession.sparkContext
    distinct = np.unique(passages.seeds)
    shared = sc.broadcast(distinct)

    def count(batches):
        seeds, total = shared.value, np.zeros(len(shared.value), np.int64)
        table = _filter(seeds)
        for batch in chunks(batches):
            _, low, _ = _hits(_words(batch.column("text")).hashes(), seeds, table)
            total += np.bincount(low, minlength=len(seeds))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["seed", "n"])

    counts = np.zeros(len(distinct), np.int64)
    for row in docs.select("text").mapInArrow(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[row.seed] = row.n
    often = counts[np.searchsorted(distinct, passages.seeds)]
    order = np.lexsort((passages.place, often, passages.passage))
    first = np.searchsorted(passages.passage[order], np.arange(len(passages.sizes)))
    rank = np.arange(len(order)) - first[passages.passage[order]]
    limit = passages.sizes - passages.need(least) + passages.shared(least)
    kept = np.sort(order[rank < limit[passages.passage[order]]])
    return Passages(passages.items, passages.words, passages.sizes, passages.seeds[kept], passages.passage[kept], passages.place[kept], passages.least_words)


def _matches(h: np.ndarray, first: np.ndarray, p: Passages, table: np.ndarray, least: float):
    """(document, passage, score) of the places in a chunk's words that align well enough."""
    at, low, high = _hits(h, p.seeds, table)
    each = high - low
    seed = np.repeat(low - (np.cumsum(each) - each), each) + np.arange(int(each.sum()))
    at = np.repeat(at, each)
    document = np.searchsorted(first, at, "right") - 1
    # A seed that runs over a document's end is none.
    inside = at + SEED_WORDS <= first[document + 1]
    at, document, passage, place = at[inside], document[inside], p.passage[seed[inside]], p.place[seed[inside]]
    # Added and missing words shift an alignment by less than two bands in all.
    need = p.need(least)
    room = np.maximum(p.sizes - need, 1)
    band = (at - place) // room[passage]
    document, passage, band, place = (np.concatenate(pair) for pair in ((document, document), (passage, passage), (band, band - 1), (place, place)))
    order = np.lexsort((place, band, passage, document))
    hits = np.stack([document, passage, band, place])[:, order]
    hits = hits[:, np.append(True, (hits[:, 1:] != hits[:, :-1]).any(0))[:hits.shape[1]]]
    begins = np.flatnonzero(np.append(True, (hits[:3, 1:] != hits[:3, :-1]).any(0))[:hits.shape[1]])
    places = hits[:, begins[np.diff(np.append(begins, hits.shape[1])) >= p.shared(least)[hits[1, begins]]]]
    document, passage = places[0], places[1]
    start, length = places[2] * room[passage], p.sizes[passage] + 2 * room[passage]
    for k in range(0, len(document), 512):
        own, which = document[k:k + 512], passage[k:k + 512]
        words = start[k:k + 512, None] + np.arange(length[k:k + 512].max())
        within = (words >= first[own][:, None]) & (words < first[own + 1][:, None])
        window = np.where(within, h[np.clip(words, 0, len(h) - 1)], np.uint64(1))
        score = align(p.words[which], p.sizes[which], window)
        good = np.round(score * p.sizes[which]) >= need[which]
        yield from zip(own[good].tolist(), which[good].tolist(), score[good].tolist(), strict=True)


def _blocks(docs: DataFrame, benchmark: DataFrame, least: float, least_words: int, exact_words: int):
    """The benchmark's passages in blocks of bounded size, each with its items' ids."""
    text = F.col("text").cast("string")
    items = benchmark.where(text.isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), text.alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text") + 16), F.lit(0))).first()[0]
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(blocks)) == block)
        own = sorted(own.toLocalIterator(), key=lambda r: (r.item_id is None, r.item_id, r.text))
        yield docs.sparkSession.sparkContext.broadcast((_rarest(docs, _passages(own, least_words, exact_words), least), [r.item_id for r in own]))


def _best(column: pa.Array, p: Passages, table: np.ndarray, least: float) -> dict[tuple[int, int], float]:
    """The best score of each pair of a text and an item, by their places."""
    words = _words(column)
    best: dict[tuple[int, int], float] = {}
    for document, passage, score in _matches(words.hashes(), words.first, p, table, least):
        key = document, int(p.items[passage])
        best[key] = max(score, best.get(key, 0))
    return best


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, least_words: int = 8,
                 exact_words: int = 4) -> DataFrame:
    """doc_id, item_id and ``score`` of every document that holds a passage of an item.

    The score is the best alignment's, from ``least`` to 1 (a whole, unchanged copy). Case
    and punctuation do not matter. Items with fewer than ``least_words`` words match
    unchanged copies only; those with fewer than ``exact_words``, or a null text, cannot be told
    from ordinary text and match nothing; long items match by
    overlapping passages. Repeated documents or items each match. The benchmark is worked through in
    blocks of bounded size, each against all documents.
    """
    rows = documents_of(docs).select("id", "text")
    found = rows.limit(0).selectExpr("id", "id AS item_id", "0D AS score")
    for shared in _blocks(rows, benchmark, least, least_words, exact_words):

        def search(batches, shared=shared):
            p, ids = shared.value
            table = _filter(p.seeds)
            for batch in chunks(batches):
                best = _best(batch.column("text"), p, table, least)
                yield pa.record_batch([batch.column("id").take(pa.array([d for d, _ in best], pa.int64())), pa.array([ids[i] for _, i in best], pa.int64()), pa.array(best.values(), pa.float64())],
                                      ["id", "item_id", "score"])

        found = found.unionByName(rows.mapInArrow(search, "id long, item_id long, score double"))
    return found.select(public_id(), "item_id", "score")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, least: float = 0.5, least_words: int = 8,
                         exact_words: int = 4) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark, with all their columns."""
    rows = documents_of(docs).select("id", "text")
    for shared in _blocks(rows, benchmark, least, least_words, exact_words):

        def search(batches, shared=shared):
            p, _ = shared.value
            table = _filter(p.seeds)
            for batch in chunks(batches):
                hit = {d for d, _ in _best(pc.fill_null(batch.column("text"), ""), p, table, least)}
                yield batch.filter(pa.array([k not in hit for k in range(batch.num_rows)], pa.bool_()))

        docs = docs.mapInArrow(search, docs.schema)
    return docs
