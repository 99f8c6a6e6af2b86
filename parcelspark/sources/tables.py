"""Parquet readers for the three sale tables, with declared schemas.

Each reader takes the folder that holds the tables.  A declared schema keeps
the scan vectorised and lets Catalyst prune columns and push filters into it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from parcelspark.schema import (
    FEED_LINES_SCHEMA,
    HOME_SALES_SCHEMA,
    PRICE_PAID_SCHEMA,
    VALUATION_REQUESTS_SCHEMA,
)


def read_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; with a schema, no footer inference is needed."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_price_paid(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered sale records, one row per delivered record."""
    return read_table(spark, folder, "price_paid", PRICE_PAID_SCHEMA)


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Physical lines of delivered CSV files: file_name, line_no, line."""
    return read_table(spark, folder, "feed_lines", FEED_LINES_SCHEMA)


def read_valuation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests for a price estimate of a property."""
    return read_table(spark, folder, "valuation_requests", VALUATION_REQUESTS_SCHEMA)


def read_home_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of homes with their full address."""
    return read_table(spark, folder, "home_sales", HOME_SALES_SCHEMA)


def read_parquet_if_present(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A Parquet folder written by an earlier run, or None when none exists yet.

    Without ``schema`` the folder must hold at least one file to take it from.
    """
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
