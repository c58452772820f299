"""Quality rules: text statistics, and the likelihood of a text under trusted documents.

Everything is a DataFrame expression. Each word and each pair of neighbouring words is
hashed into one of ``BUCKETS`` buckets. Their frequencies in trusted documents and in the whole
corpus make two multinomials; a text's mean log-likelihood ratio of the two says how far
it reads like a trusted one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text import documents_of, public_id
from tripflow.session import configure

BUCKETS = 1 << 14
WINDOW = 5
MOST_TRUSTED = 100_000
BREAKS = r"[\x20\x09-\x0D]+"


def words_of(text: str = "text") -> Column:
    return F.array_remove(F.split(F.col(text), BREAKS), "")


def buckets_of(h: str = "h") -> Column:
    """The buckets of all words and of all pairs of neighbours, from the words' hashes."""
    pairs = F.greatest(F.size(h) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(h, 1, pairs), F.slice(h, 2, pairs), lambda a, b: F.xxhash64(a, b))
    return F.transform(F.concat(h, pairs), lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int"))


def repeated_words(rows: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: how many words lie in windows of five that the text has twice or more; ``h`` has the words' hashes.

    Sorting the windows' hashes with their places brings equal ones together; only texts
    with equal windows are sorted. Each step is a column that the next one reads several
    times, so none is computed anew for each element.
    """
    rows = rows.withColumn("windows", F.when(F.size("h") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("h") - WINDOW), lambda i: F.xxhash64(*(F.get("h", i + k) for k in range(WINDOW))))).otherwise(F.array().cast("array<bigint>")))
    rows = rows.withColumn("sorted", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(F.transform("windows", lambda x, i: F.struct(x.alias("x"), i.alias("i"))))))
    same = F.filter(F.sequence(F.lit(0), F.size("sorted") - 1), lambda k: F.coalesce(F.get("sorted", k)["x"] == F.get("sorted", k - 1)["x"], F.lit(False))
                    | F.coalesce(F.get("sorted", k)["x"] == F.get("sorted", k + 1)["x"], F.lit(False)))
    places = F.array_sort(F.transform(same, lambda k: F.get("sorted", k)["i"]))
    covered = F.aggregate(places, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n")),
                          lambda so_far, p: F.struct(p.alias("last"), (so_far["n"] + F.least(F.lit(WINDOW), p - so_far["last"])).alias("n")), lambda so_far: so_far["n"])
    return rows.withColumn("n_repeat_words", F.when(F.col("sorted").isNotNull(), covered).otherwise(0)).drop("windows", "sorted")


def log_ratios(rows: DataFrame, trusted: DataFrame) -> Column:
    """For each bucket, the log of its smoothed share in the trusted rows over that in all; a constant array.

    ``rows`` has ``id`` and ``h``, ``trusted`` an ``id`` for each trusted row. Without trusted texts all are 0.
    """
    told = rows.join(F.broadcast(trusted.withColumn("good", F.lit(1))), "id", "left")
    counts = told.select("good", F.explode(buckets_of()).alias("bucket")).groupBy("bucket").agg(F.count("*").alias("raw"), F.count("good").alias("target"))
    raw, target = ({r.bucket: r[name] for r in found} for found in [counts.collect()] for name in ("raw", "target"))
    both = sum(raw.values()) + BUCKETS, sum(target.values()) + BUCKETS
    ratios = [math.log((target.get(b, 0) + 1) / both[1] * both[0] / (raw.get(b, 0) + 1)) if any(target.values()) else 0 for b in range(BUCKETS)]
    return F.split(F.lit(" ".join(f"{x:.5f}" for x in ratios)), " ").cast("array<double>")


def judge(docs: DataFrame, trusted: DataFrame, least: float = -0.08, most_trusted: int = MOST_TRUSTED) -> DataFrame:
    """Every document's statistics, ``ratio`` and verdict.

    ``trusted`` has the doc_id of trusted documents; of more than ``most_trusted``, as many
    are drawn by a hash. ``base_failed`` marks texts of fewer than ten words or with more
    than a fifth of them repeated; of the others, ``kept`` are those whose mean log-likelihood
    ratio is ``least`` or more. A null text has no words and fails; repeated rows each get
    their result; without trusted documents all ratios are 0.
    """
    configure(docs.sparkSession)
    rows = documents_of(docs).withColumn("words", words_of()).withColumn("h", F.transform("words", lambda w: F.xxhash64(w)))
    good = trusted.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("id")).distinct()
    ratios = log_ratios(rows.select("id", "h"), good.orderBy(F.xxhash64("id")).limit(most_trusted))
    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0)
    told = repeated_words(rows.withColumn("lines", lines).withColumn("grams", buckets_of()))
    ratio = F.aggregate("grams", F.lit(0.0), lambda total, bucket: total + F.get(ratios, bucket)) / F.greatest(F.size("grams"), F.lit(1))
    told = told.select(
        public_id(), F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), F.col("n_repeat_words").cast("long"), ratio.alias("ratio"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (told.withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & (F.col("ratio") >= least)).alias("kept"), "ratio"))
