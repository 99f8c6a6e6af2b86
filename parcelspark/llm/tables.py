"""Reading the corpus tables, and helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.session import kept as kept_table

__all__ = ["WORD_PATTERN", "in_training_part", "kept_table", "read_table"]

#: One word: a run of bytes other than the six ASCII blanks.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_training_part(key: str, modulus: int, held_out: int) -> F.Column:
    """True for rows whose crc32 of the key's text leaves another remainder than `held_out`."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % modulus != held_out, F.lit(True))
