"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The inverse document frequencies count every training document. The weights are fitted
on a bounded sample of them (``per_language`` documents of each language) by the
follow-the-regularised-leader rule with an elastic net, which leaves most weights at
exactly zero. A temperature fitted on held-back sample rows then calibrates the scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text import chunks, documents_of, public_id

BUCKETS = 1 << 13
SIZES = (1, 2, 3)
UNDETERMINED = "und"


def gram_counts(column: pa.Array):
    """Each text's counts of its hashed n-grams of 1 to 3 characters, lower-cased; grams
    without a letter are left out. Whole texts count."""
    lowered = [text.lower() for text in column.to_pylist()]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.cumsum([0, *map(len, lowered)])
    # Letters and the blank before or after them; digits and signs say nothing of a language.
    letter = (points >= 97) & (points <= 122) | (points > 0xBF)
    points = np.where(letter, points, 32).astype(np.uint64)
    padded = np.append(points, np.full(2, 32, np.uint64))
    after = np.append(letter, [False, False])
    grams = []
    for size in SIZES:
        code, near = np.zeros(len(points), np.uint64), np.zeros(len(points), bool)
        for k in range(size):
            code = code * np.uint64(0x1F123BB5) + padded[k:len(points) + k] + np.uint64(size)
            near |= after[k:len(points) + k]
        bucket = ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 13)).astype(np.int32)
        bucket[~near] = BUCKETS
        grams.append(bucket)
    for text, a, b in zip(lowered, bounds, bounds[1:], strict=False):
        yield text, np.bincount(np.concatenate([g[a:max(a, b - k)] for k, g in enumerate(grams)]), minlength=BUCKETS + 1)[:BUCKETS]


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit-length TF-IDF rows."""
    x = np.sqrt(counts) * idf
    return x / np.maximum(np.sqrt((x * x).sum(-1, keepdims=True)), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray  # buckets by languages
    temperature: float


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_weights(x: np.ndarray, y: np.ndarray, classes: int, alpha: float = 2.0, beta: float = 1.0,
                l1: float = 0.02, l2: float = 0.01, passes: int = 4, batch: int = 32) -> np.ndarray:
    """Follow-the-regularised-leader weights for rows ``x`` of classes ``y``."""
    z, n, w = (np.zeros((x.shape[1], classes)) for _ in range(3))
    order = np.random.default_rng(7)
    target = np.eye(classes)[y]
    for _ in range(passes):
        for rows in np.array_split(order.permutation(len(x)), max(1, len(x) // batch)):
            g = x[rows].T @ (_softmax(x[rows] @ w) - target[rows])
            grown = n + g * g
            z += g - (np.sqrt(grown) - np.sqrt(n)) / alpha * w
            n = grown
            w = np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2), 0)
    return w


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the least log loss."""
    grid = np.geomspace(0.25, 5, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def train(docs: DataFrame, usable: Column | None = None, per_language: int = 400) -> LanguageModel:
    """Learns from the text and non-null ``lang`` of ``docs`` where ``usable`` holds.

    ``per_language`` bounds the different texts of each language that the weights are fitted
    on (chosen by a hash of the text, so they do not depend on the order of rows, nor on how
    often a text occurs). Without any labelled text the model has no languages.
    """
    lang = F.col("lang").cast("string")
    rows = docs.where((usable if usable is not None else F.lit(True)) & lang.isNotNull() & F.col("text").isNotNull())
    rows = rows.select(lang.alias("lang"), F.col("text").cast("string").alias("text"))

    def frequencies(batches):
        total, seen = 0, np.zeros(BUCKETS, np.int64)
        for batch in chunks(batches):
            for _, counts in gram_counts(batch.column("text")):
                seen += counts > 0
                total += 1
        if total:
            yield pa.record_batch([pa.array(np.arange(-1, BUCKETS)), pa.array(np.append(total, seen))], ["bucket", "n"])

    sums = np.zeros(BUCKETS + 1, np.int64)
    for row in rows.select("text").mapInArrow(frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        sums[row.bucket + 1] = row.n
    idf = np.log((1 + sums[0]) / (1 + sums[1:])) + 0.1

    def features(batches):
        for batch in chunks(batches):
            found = [counts for _, counts in gram_counts(batch.column("text"))]
            at = [np.flatnonzero(c) for c in found]
            yield pa.record_batch([batch.column("lang"), batch.column("h"), pa.array(at, pa.list_(pa.int32())), pa.array([c[i] for c, i in zip(found, at, strict=True)], pa.list_(pa.int32()))],
                                  ["lang", "h", "at", "n"])

    # The chosen hashes first, so that only the sample's texts are ever moved.
    hashed = rows.withColumn("h", F.xxhash64("text"))
    texts = hashed.select("lang", "h").distinct().groupBy("lang").agg(F.count("*").alias("texts"))
    share = {r.lang: min(1.0, 1.3 * per_language / r.texts) for r in texts.toLocalIterator()}
    languages = tuple(sorted(share))
    if not languages:
        return LanguageModel((), idf, np.zeros((BUCKETS, 0)), 1.0)
    below = F.lit(False)
    for name, part in share.items():
        below = below | ((F.col("lang") == name) & (F.pmod(F.col("h"), F.lit(1_000_003)) <= int(part * 1_000_003)))
    chosen = hashed.where(below).groupBy("lang", "h").agg(F.min("text").alias("text"))
    sample = sorted(chosen.mapInArrow(features, "lang string, h long, at array<int>, n array<int>").toLocalIterator(), key=lambda r: (r.lang, r.h))
    kept = [r for _, own in groupby(sample, key=lambda r: r.lang) for r in islice(own, per_language)]
    x, y = np.zeros((len(kept), BUCKETS)), np.array([languages.index(r.lang) for r in kept])
    for k, r in enumerate(kept):
        x[k, r.at] = r.n
    x = weighted(x, idf)
    held = np.arange(len(x)) % 5 == 4 if len(x) >= 20 * len(languages) else np.zeros(len(x), bool)
    weights = fit_weights(x[~held], y[~held], len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(x[held] @ weights, y[held]) if held.any() else 1.0)


def _predictions(column: pa.Array, model: LanguageModel) -> tuple[list[str], list[float]]:
    names, scores = [], []
    for text, counts in gram_counts(column):
        if not model.languages or not any(map(str.isalpha, text)):
            names.append(UNDETERMINED)
            scores.append(0.0)
            continue
        p = _softmax(weighted(counts, model.idf) @ model.weights / model.temperature)
        names.append(model.languages[int(p.argmax())])
        scores.append(float(p.max()))
    return names, scores


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` (the calibrated probability) of every document.

    Only the text is read. A null text, one without a letter, or a model without
    languages gives ``und`` with score 0. Repeated rows each get their result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 8,192 buckets by the number of languages

    def run(batches):
        for batch in chunks(batches):
            names, scores = _predictions(batch.column("text"), shared.value)
            yield pa.record_batch([batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["id", "lang_pred", "score"])

    return documents_of(docs).select("id", "text").mapInArrow(run, "id long, lang_pred string, score double").select(public_id(), "lang_pred", "score")


def in_known_language(docs: DataFrame, model: LanguageModel, least: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the model's languages with a score of
    ``least`` or more, with all their columns. Null texts and those without letters go."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in chunks(batches):
            _, scores = _predictions(pc.fill_null(batch.column("text"), ""), shared.value)
            yield batch.filter(pa.array(np.array(scores) >= least))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fixed quarter, by the id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identified_with_held_out(docs: DataFrame) -> DataFrame:
    """Trains on three quarters of ``docs`` and predicts all of them; ``held_out`` marks the rest."""
    found = identify(docs, train(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
