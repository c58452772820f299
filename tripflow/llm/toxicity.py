"""Severity of toxic language by cumulative-link ordinal regression.

A text's distinct words and word beginnings, hashed, are its features; a beginning stands
for a family of inflected or compound insults of which each form is rare. One weight vector
serves all severity grades; ordered thresholds split its score into grades. An elastic net
keeps the weights of words that say nothing at zero, so a long text gathers no score from them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text import PrefixHash, Words, chunks, documents_of, mix, public_id

BUCKET_BITS = 18
GRADES = 4
BEGINNINGS = (4, 5, 6, 8)  # bytes


@dataclass(frozen=True)
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray  # rising, one fewer than the grades


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of every word and its beginnings, and each text's bounds in them."""
    words = Words(pc.utf8_lower(column), plain=True)
    hashes, size = PrefixHash(words.data), words.end - words.start
    out = np.empty((len(size), 1 + len(BEGINNINGS)), np.int32)
    out[:, 0] = words.hashes() >> np.uint64(64 - BUCKET_BITS)
    for k, length in enumerate(BEGINNINGS, 1):
        begin = mix(hashes.slices(words.start, words.start + np.minimum(length, size)) + np.uint64(1 << 40 | length))
        # A shorter word has no such beginning and stands for itself once more.
        out[:, k] = np.where(size >= length, begin >> np.uint64(64 - BUCKET_BITS), out[:, 0])
    return out.reshape(-1), words.first * out.shape[1]


def at_least(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """The probability of each grade above the lowest, or a higher one."""
    return _sigmoid(np.asarray(score)[:, None] - thresholds)


def fit(rows: list[np.ndarray], grades: np.ndarray, levels: int, steps: int = 1500, batch: int = 64, rate: float = 0.3, l1: float = 3e-3, l2: float = 1e-5) -> SeverityModel:
    """Fits shared weights and ordered thresholds to texts' distinct buckets and their grades.

    Few texts are gone through more often, so that every fit has about ``steps`` steps.
    """
    size = np.array([len(r) for r in rows])
    flat, first = np.concatenate([*rows, np.zeros(0, np.int64)]).astype(np.int64), np.append(0, np.cumsum(size))
    used, flat = np.unique(flat, return_inverse=True)
    w, squares = np.zeros(len(used)), np.full(len(used), 1e-4)
    thresholds, order = np.linspace(1, 2, levels - 1), np.random.default_rng(2)
    beyond = grades[:, None] > np.arange(levels - 1)
    batches = max(1, len(rows) // batch)
    passes = -(-steps // batches)
    for turn in range(passes):
        for own in np.array_split(order.permutation(len(rows)), batches):
            at = np.concatenate([np.arange(first[i], first[i + 1]) for i in own])
            row = np.repeat(np.arange(len(own)), size[own])
            score = np.bincount(row, w[flat[at]], len(own))
            # Each threshold is a yes-or-no question with the same score.
            error = at_least(score, thresholds) - beyond[own]
            g = np.bincount(flat[at], error.sum(1)[row], len(used)) / len(own) + l2 * w
            squares += g * g
            step = rate / np.sqrt(squares)
            w -= step * g
            w = np.sign(w) * np.maximum(np.abs(w) - step * l1, 0)
            thresholds = np.maximum.accumulate(thresholds + rate * (1 - turn / passes) * error.mean(0))
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[used] = np.where(np.abs(w) > 0.05, w, 0)
    return SeverityModel(weights, thresholds)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 4000) -> SeverityModel | None:
    """Learns from documents with a yes-or-no ``toxic`` label, at most ``per_class`` of each answer.

    The toxic ones get grades 1 to 3 by how many words of a first, two-grade model's
    toxic ones they hold. None without documents of both kinds.
    """
    key = F.xxhash64(F.col("doc_id").cast("long"))
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long").alias("id"), F.col("toxic").cast("int").alias("toxic"), key.alias("h"))
    chosen = known.where("toxic = 1").orderBy("h", "id").limit(per_class).union(known.where("toxic = 0").orderBy("h", "id").limit(per_class))
    texts = documents_of(docs).join(F.broadcast(chosen), "id").select("id", "toxic", "text")  # at most 2 * per_class ids

    def features(batches):
        for batch in chunks(batches):
            buckets, first = _buckets(batch.column("text"))
            yield pa.record_batch([batch.column("id"), batch.column("toxic"), pa.array([np.unique(buckets[a:b]) for a, b in zip(first, first[1:], strict=False)], pa.list_(pa.int64()))], ["id", "toxic", "words"])

    sample = sorted(texts.mapInArrow(features, "id long, toxic int, words array<long>").toLocalIterator(), key=lambda r: (r.id, r.toxic, len(r.words)))
    toxic = np.array([r.toxic for r in sample], np.int64)
    if len(set(toxic.tolist())) < 2:
        return None
    rows = [np.array(r.words, np.int64) for r in sample]
    first = fit(rows, toxic, 2)
    telling = first.weights > 0.5
    hits = np.array([telling[r].sum() for r in rows])
    cuts = np.quantile(hits[toxic == 1], [1 / 3, 2 / 3])
    return fit(rows, toxic * (1 + (hits > cuts[0]) + (hits > cuts[1])), GRADES)


def grade(docs: DataFrame, model: SeverityModel | None) -> DataFrame:
    """doc_id, ``severity`` (the expected grade, 0 to 3) and ``toxic`` (more likely than not above grade 0).

    Whole texts are read. Without a model, and for texts that are null or have no words,
    severity is 0 and toxic false. Repeated rows each get their result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 1 MB

    def run(batches):
        own = shared.value
        for batch in chunks(batches):
            buckets, first = _buckets(batch.column("text"))
            score = np.zeros(batch.num_rows)
            if own:
                # Words without weight drop out before the distinct ones are looked for.
                telling = np.flatnonzero(own.weights[buckets])
                document = np.searchsorted(first, telling, "right") - 1
                pairs = np.unique(document << BUCKET_BITS | buckets[telling].astype(np.int64))
                score = np.bincount(pairs >> BUCKET_BITS, own.weights[pairs & (1 << BUCKET_BITS) - 1], batch.num_rows)
            p = at_least(score, own.thresholds) if own else np.zeros((batch.num_rows, 1))
            p[np.diff(first) == 0] = 0
            yield pa.record_batch([batch.column("id"), pa.array(p.sum(1)), pa.array(p[:, 0] >= 0.5)], ["id", "severity", "toxic"])

    return documents_of(docs).select("id", "text").mapInArrow(run, "id long, severity double, toxic boolean").select(public_id(), "severity", "toxic")
