"""Streaming jobs run over the tables of a folder, as published.

Each job streams a table's files in file order, which is publication order,
keeps its checkpoint and sink in a fresh folder under the shared folder, runs
until the available input is consumed, and returns the sink's contents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelspark.plans.experiment import fit_and_save_model
from parcelspark.plans.register import REGISTER_MERGE_SQL
from parcelspark.plans.reports import DROP_INCOMPLETE_SQL, YEARLY_TREND_SQL
from parcelspark.schema import PRICE_PAID_SCHEMA, VALUATION_REQUESTS_SCHEMA
from parcelspark.session import work_path
from parcelspark.sources.tables import read_price_paid
from parcelspark.streaming import jobs


def table_files(folder: str, name: str) -> str:
    """A glob matching exactly one table's file or folder.

    File stream sources take a folder or a glob, not a single file; the
    character class matches the name itself and nothing else.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_path(spark, name)
    return f"{base}/checkpoint", f"{base}/sink"


def streaming_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sale count and mean price kept current as sale records are published."""
    checkpoint, sink = _paths(spark, "stream-yearly")
    return jobs.streaming_yearly_trend(
        spark, table_files(folder, "price_paid"), PRICE_PAID_SCHEMA, checkpoint, sink
    )


def streaming_received_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per publication month and status; each month emitted once complete."""
    checkpoint, sink = _paths(spark, "stream-received")
    return jobs.streaming_received_month_counts(
        spark, table_files(folder, "price_paid"), PRICE_PAID_SCHEMA, checkpoint, sink
    )


def streaming_late_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per month of transfer as published, dropping records beyond the allowed lateness."""
    checkpoint, sink = _paths(spark, "stream-late")
    return jobs.streaming_late_window_counts(
        spark, table_files(folder, "price_paid"), PRICE_PAID_SCHEMA, checkpoint, sink
    )


def streaming_sale_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, never-seen-before sale records appended exactly once as they are published."""
    checkpoint, sink = _paths(spark, "stream-ingest")
    return jobs.streaming_sale_ingest(
        spark, table_files(folder, "price_paid"), PRICE_PAID_SCHEMA, checkpoint, sink
    )


def streaming_register_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The register of sales merged from each micro-batch of published records."""
    checkpoint, sink = _paths(spark, "stream-register")
    return jobs.streaming_register_upsert(
        spark, table_files(folder, "price_paid"), PRICE_PAID_SCHEMA, checkpoint, sink
    )


def valuation_scoring_stream(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score requests as a stream with the model saved at ``model_path``.

    Without a saved model, one is fitted on the folder's sales and saved first.
    """
    checkpoint, sink = _paths(spark, "stream-valuation")
    if model_path is None:
        model_path = work_path(spark, "stream-model")
        fit_and_save_model(read_price_paid(spark, folder), model_path)
    return jobs.streaming_valuation_scoring(
        spark,
        table_files(folder, "valuation_requests"),
        VALUATION_REQUESTS_SCHEMA,
        model_path,
        checkpoint,
        sink,
    )


# Reference SQL (DuckDB) for what each stream holds once all input is consumed:
# the same result as the batch job over the whole table.
STREAMING_YEARLY_TREND_SQL = YEARLY_TREND_SQL

STREAMING_RECEIVED_MONTH_COUNTS_SQL = """SELECT CAST(date_trunc('month', received_at) AS DATE)
       AS received_month, record_status, count(*) AS n_records
FROM price_paid GROUP BY 1, 2"""

STREAMING_SALE_INGEST_SQL = f"""SELECT DISTINCT * FROM ({DROP_INCOMPLETE_SQL})"""

STREAMING_REGISTER_UPSERT_SQL = REGISTER_MERGE_SQL
