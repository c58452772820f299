"""Prepares the table ``documents`` for training a language model, stage by stage.

Each stage takes (spark, docs, folder) and works on all rows that the stage before kept.
Its result is written as Parquet below the session's work folder and read again, so a lost
executor costs no earlier stage. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm import byte_bpe, decontaminate, language, near_duplicates, pii
from tripflow.session import fresh_path
from tripflow.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters or in no language of the labelled ones."""
    return language.in_known_language(docs, language.train(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_duplicates.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold passages of ``benchmark``."""
    return decontaminate.without_contaminated(docs, read_table(spark, folder, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    return pii.redact(docs, pii.train(docs))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, with the byte offsets that decoding needs."""
    return byte_bpe.encode(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", distinct_documents),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(path := fresh_path(spark, name))
        docs = spark.read.parquet(path)
    return docs
