"""Text quality from heuristic labellers that overlap and err.

Each labeller says good, bad or nothing about a text. Expectation maximisation over the
counts of all vote patterns estimates how accurate each labeller is, without any true
label, and gives each pattern the probability that its texts are good. These posteriors train a
linear scorer on hashed word endings, which then also judges texts that few labellers spoke on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text import Words, chunks, documents_of, public_id

BUCKETS = 1 << 12
LABELLERS = ("length", "signs", "capitals", "repeated_lines", "short_words", "full_stops")


@dataclass(frozen=True)
class QualityModel:
    posterior: dict[int, float]  # of each vote pattern
    accuracy: np.ndarray  # of each labeller where it speaks
    weights: np.ndarray
    bias: float


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's vote pattern (base 3: bad, nothing, good) and its share of words by hashed ending."""
    words = Words(column)
    data, bounds, first = words.data, words.bounds, words.first

    def per_text(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(marks))[bounds])

    count, size = np.diff(first), np.maximum(np.diff(bounds), 1)
    upper = per_text((data >= 65) & (data <= 90))
    lower = per_text((data >= 97) & (data <= 122))
    signs = per_text(np.isin(data, np.frombuffer(b"#*$%&|<>!{}=", np.uint8))) / size
    capitals = upper / np.maximum(upper + lower, 1)
    short = np.diff(np.append(0, np.cumsum(words.end - words.start <= 3))[first]) / np.maximum(count, 1)
    stops = per_text(data == 46) / np.maximum(count, 1)
    repeated = np.array([1 - len(set(lines)) / len(lines) if (lines := [x for x in (t or "").split("\n") if x.strip()]) else 0 for t in column.to_pylist()])
    votes = (
        np.select([count < 10, count >= 40], [0, 2], 1),
        np.select([signs > 0.02, signs < 0.004], [0, 2], 1),
        np.select([capitals > 0.4, capitals < 0.15], [0, 2], 1),
        np.select([repeated > 0.2, repeated == 0], [0, 2], 1),
        np.select([(short < 0.08) & (count >= 10), short > 0.2], [0, 2], 1),
        np.select([(stops < 0.01) & (count >= 40), (stops > 0.03) & (stops < 0.3)], [0, 2], 1),
    )
    pattern = sum(v * 3**k for k, v in enumerate(votes))
    ending = np.zeros(len(words.start), np.uint64)
    for k in range(1, 4):
        inside = words.end - k >= words.start
        ending = ending * np.uint64(257) + np.where(inside, data[np.maximum(words.end - k, 0)], 0).astype(np.uint64) + np.uint64(1)
    bucket = ((ending * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.int64)
    shares = np.array([np.bincount(bucket[a:b], minlength=BUCKETS) for a, b in zip(first, first[1:], strict=False)], np.float32).reshape(-1, BUCKETS)
    return pattern, np.sqrt(shares / np.maximum(count, 1).astype(np.float32)[:, None])


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Each pattern's probability of good, and each labeller's accuracy, by expectation maximisation."""
    votes = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3
    # Labellers start as better than chance; that settles which class is the good one.
    chance = np.tile([[0.5, 0.3, 0.2], [0.1, 0.3, 0.6]], (len(LABELLERS), 1, 1))
    prior = 0.8
    for _ in range(rounds):
        log = np.array([sum(np.log(chance[k, c, votes[:, k]]) for k in range(len(LABELLERS))) for c in (0, 1)]) + np.log([[1 - prior], [prior]])
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
        weight = np.array([1 - good, good]) * counts
        for k in range(len(LABELLERS)):
            told = np.array([[w[votes[:, k] == v].sum() + 1 for v in range(3)] for w in weight])
            chance[k] = told / told.sum(1, keepdims=True)
        prior = float(np.clip(weight[1].sum() / counts.sum(), 0.01, 0.99))
    right = prior * chance[:, 1, 2] + (1 - prior) * chance[:, 0, 0]
    return good, right / (right + prior * chance[:, 1, 0] + (1 - prior) * chance[:, 0, 2])


def fit(x: np.ndarray, target: np.ndarray, passes: int = 20, batch: int = 64, rate: float = 0.5, l2: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic weights for soft labels."""
    w, squares, bias, order = np.zeros(x.shape[1]), np.full(x.shape[1], 1e-4), 0.0, np.random.default_rng(4)
    for _ in range(passes):
        for rows in np.array_split(order.permutation(len(x)), max(1, len(x) // batch)):
            error = 1 / (1 + np.exp(-np.clip(x[rows] @ w + bias, -50, 50))) - target[rows]
            g = x[rows].T @ error / len(rows) + l2 * w
            squares += g * g
            w -= rate * g / np.sqrt(squares)
            bias -= rate * error.mean()
    return w, bias


def train(docs: DataFrame, sample: int = 3000) -> QualityModel | None:
    """Fits the label model to the votes on all texts, and the scorer to at most ``sample``
    texts, half of them of patterns held for bad. None for a table without words."""
    def votes(batches):
        for batch in chunks(batches):
            pattern, _ = features(batch.column("text"))
            yield pa.record_batch([batch.column("fp"), pa.array(pattern)], ["fp", "pattern"])

    def shares(batches):
        for batch in chunks(batches):
            pattern, x = features(batch.column("text"))
            yield pa.record_batch([batch.column("fp"), pa.array(pattern), pa.array([row.tobytes() for row in x], pa.binary())], ["fp", "pattern", "x"])

    rows = documents_of(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    told = rows.mapInArrow(votes, "fp long, pattern long")
    # 729 patterns at most.
    seen = told.groupBy("pattern").agg(F.count("*").alias("n")).orderBy("pattern").collect()
    if not seen:
        return None
    counts = np.array([r.n for r in seen], float)
    good, accuracy = label_model(np.array([r.pattern for r in seen]), counts)
    posterior = {r.pattern: float(g) for r, g in zip(seen, good, strict=True)}
    bad = [p for p, g in posterior.items() if g < 0.5]
    kinds = [told.where(F.col("pattern").isin(bad)), told.where(~F.col("pattern").isin(bad))]
    chosen = [k.select("fp").distinct().orderBy(F.xxhash64("fp")).limit(sample // 2) for k in kinds]
    picked = rows.join(F.broadcast(chosen[0].union(chosen[1])), "fp", "left_semi").dropDuplicates(["fp"])  # at most ``sample`` fingerprints
    learnt = sorted(picked.select("text", "fp").mapInArrow(shares, "fp long, pattern long, x binary").toLocalIterator(), key=lambda r: r.fp)
    x = np.frombuffer(b"".join(r.x for r in learnt), np.float32).reshape(-1, BUCKETS)
    return QualityModel(posterior, accuracy, *fit(x, np.array([posterior[r.pattern] for r in learnt])))


def score(docs: DataFrame, model: QualityModel | None, least: float = 0.5) -> DataFrame:
    """doc_id, ``quality`` (0 to 1), ``weak_label`` (the labellers' posterior) and ``kept`` of every document.

    Kept are texts with a quality of ``least`` or more. Null texts and texts without
    words have quality 0. Repeated rows each get their result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        own = shared.value
        for batch in chunks(batches):
            pattern, x = features(batch.column("text"))
            some = x.any(1)
            quality = np.where(some, 1 / (1 + np.exp(-np.clip(x @ own.weights + own.bias, -50, 50))), 0) if own else np.zeros(len(x))
            weak = [own.posterior.get(p, 0.5) if s and own else 0.0 for p, s in zip(pattern.tolist(), some, strict=True)]
            yield pa.record_batch([batch.column("id"), pa.array(quality, pa.float64()), pa.array(weak, pa.float64()), pa.array(quality >= least)], ["id", "quality", "weak_label", "kept"])

    return documents_of(docs).select("id", "text").mapInArrow(run, "id long, quality double, weak_label double, kept boolean").select(public_id(), "quality", "weak_label", "kept")
