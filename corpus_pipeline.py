"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that the one before has kept.  Its result is written as
Parquet to the shared folder and read again, so a later failure repeats no earlier stage.

Documents have doc_id, text, lang and source; further columns are kept, whatever their names.
The first stage drops null texts and texts without letters, and the second repeated rows.
Rows without doc_id or source take part like others, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelspark.llm import contamination, language, mixing, near_copies, privacy
from parcelspark.llm.tables import kept_table, read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language that the labelled ones have."""
    return language.in_known_languages(docs, docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.without_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return contamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark")).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, in every text."""
    return privacy.sanitised(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources meet their target weights."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_near_copies),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("mix", mixed_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept_table(stage(spark, docs, sf_dir), name)
    return docs
