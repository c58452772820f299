"""Runnable jobs: each applies one operator, with its production settings, to the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm import (byte_bpe, decontaminate, language, line_dedup, near_duplicates, passage_dedup, pii, quality_model,
                          quality_rules, ranked_search, suffix_dedup, toxicity)
from tripflow.session import fresh_path
from tripflow.sources.tables import read_table


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt from heuristic labellers."""
    docs = read_table(spark, folder, "documents")
    return quality_model.score(docs, quality_model.train(docs))


def repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is 100-byte strings that the corpus has earlier."""
    return suffix_dedup.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """The expected severity of toxic language in every document, learnt from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return toxicity.grade(docs, toxicity.train(docs, read_table(spark, folder, "labels")))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is 13-word windows that an earlier document has."""
    return passage_dedup.remove_repeats(read_table(spark, folder, "documents")).drop("kept")


def quality_rules_job(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether it reads like those labelled as good."""
    return quality_rules.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where("quality = 1"))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    return language.identified_with_held_out(read_table(spark, folder, "documents"))


def benchmark_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the alignment's score."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and checksums of every document's ids and decoded bytes."""
    return byte_bpe.round_trip_digests(read_table(spark, folder, "documents"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document."""
    return pii.found_by_rules_and_tagger(read_table(spark, folder, "documents"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    found = near_duplicates.link(read_table(spark, folder, "documents"), width=2)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of every document an earlier one has."""
    docs = read_table(spark, folder, "documents")
    return line_dedup.LineIndex(spark, fresh_path(spark, "line-index")).add(docs).clean(docs).drop("kept")


def ranked_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.search(ranked_search.index(read_table(spark, folder, "documents")), read_table(spark, folder, "benchmark"))
