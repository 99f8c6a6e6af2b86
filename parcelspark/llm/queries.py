"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm import (
    contamination,
    language,
    mixing,
    near_copies,
    passages,
    privacy,
    quality,
    repeats,
    scoring,
    token_counts,
    toxicity,
)
from parcelspark.llm.tables import in_training_part, read_table


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes of each document."""
    return mixing.mix_shares(read_table(spark, folder, "documents"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of each document, with a seventh of them held out from learning."""
    docs = read_table(spark, folder, "documents")
    return scoring.text_scores(docs, ~in_training_part("doc_id", 7, 2))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is 400-byte strings found elsewhere, and a digest of the rest."""
    found = repeats.without_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of each document and terms that reveal it."""
    return privacy.personal_data_report(read_table(spark, folder, "documents"))


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, with a quarter of them held out from learning."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(in_training_part("doc_id", 4, 2))
    docs = docs.withColumn("held_out", ~in_training_part("doc_id", 4, 2))
    return toxicity.toxicity_scores(docs, labels, ["doc_id", "held_out"])


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it passes the rules."""
    return quality.quality_report(read_table(spark, folder, "documents"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word shingles."""
    return near_copies.near_copies(read_table(spark, folder, "documents"), width=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in earlier documents' passages, and a digest of the rest."""
    found = passages.without_earlier_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, with a third of them held out from learning."""
    docs = read_table(spark, folder, "documents")
    learns = in_training_part("doc_id", 3, 1)
    return language.identify(docs.withColumn("held_out", ~learns), docs.where(learns), ["doc_id", "held_out"])


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, also with other numbers or names."""
    return contamination.benchmark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def text_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 1024."""
    return token_counts.token_counts(read_table(spark, folder, "documents"))
