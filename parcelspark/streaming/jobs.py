"""Streaming jobs: running totals, monthly counts, deduplicated ingest,
register upserts and valuation scoring.

Sources are file streams with declared schemas, read in file order.  Each job
takes the source path (a folder or glob of arriving files), a checkpoint path
and a sink path; ``run_available`` drives a query over everything available now
and stops, which is how both scheduled jobs and tests run them.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from parcelspark.functions.columns import all_present, row_key, sale_year
from parcelspark.operators import model, register, requests
from parcelspark.schema import REQUIRED_COLUMNS
from parcelspark.sources.tables import read_parquet_if_present


# Files read per micro-batch when a job is not told otherwise: a backlog is
# worked off in bounded batches rather than one batch of everything.
DEFAULT_FILES_PER_BATCH = 1000


def read_stream(
    spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A file stream of Parquet files in arrival order, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(files_per_batch or DEFAULT_FILES_PER_BATCH))
        .option("latestFirst", "false")
        .parquet(source)
    )


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process every file available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch_version(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's rows as version ``batch_id`` of a small results table.

    Each micro-batch owns its partition and writes it with dynamic partition
    overwrite, so a replayed batch rewrites only its own rows and a failure
    while writing never touches the versions already committed.
    """
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def latest_versions(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    """The newest version of each key in a table written by ``write_batch_version``.

    The table holds one row per key and micro-batch that changed it, which is
    small for the bounded results kept this way (one row per year or month).
    """
    versions = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (
        versions.withColumn("_newest", F.row_number().over(w))
        .filter(F.col("_newest") == 1)
        .drop("_newest", "batch_id")
    )


def yearly_trend_stream(stream: DataFrame) -> DataFrame:
    """Running sale count and price sum per year over clean rows.

    The mean is derived from the running sum and count when the totals are
    written, so state per year is two numbers.
    """
    clean = stream.filter(all_present(*REQUIRED_COLUMNS))
    return clean.groupBy(sale_year("transfer_date").alias("sale_year")).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum(F.col("price").cast("double")).alias("price_sum"),
    )


YEARLY_TOTALS_SCHEMA = "sale_year int, n_sales bigint, avg_price double"


def streaming_yearly_trend(spark: SparkSession, source: str, schema, checkpoint: str, sink: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Keep yearly totals current; no row is dropped for arriving late.

    Complete output mode hands every micro-batch the full totals (one row per
    year), written as that batch's version of the totals table; the newest
    version alone holds the current totals.
    """
    totals = yearly_trend_stream(read_stream(spark, source, schema, files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "sale_year", "n_sales", (F.col("price_sum") / F.col("n_sales")).alias("avg_price")
        )
        write_batch_version(rows, batch_id, sink)

    run_available(totals.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    versions = spark.read.schema(f"{YEARLY_TOTALS_SCHEMA}, batch_id bigint").parquet(sink)
    newest = versions.agg(F.max("batch_id")).first()[0]
    return versions.filter(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def _month_start(ts: str) -> F.Column:
    return F.trunc(F.col(ts), "month")


MONTH_COUNTS_SCHEMA = "received_month date, record_status string, n_records bigint"


def month_counts(records: DataFrame) -> DataFrame:
    """Record counts per publication month and status."""
    return records.groupBy(
        _month_start("received_at").alias("received_month"), "record_status"
    ).agg(F.count(F.lit(1)).alias("n_records"))


def streaming_received_month_counts(spark: SparkSession, source: str, schema, checkpoint: str,
                                    sink: str, files_per_batch: int | None = None) -> DataFrame:
    """Count records per publication month and status; publish each month once it is complete.

    Running counts are kept for all months, one row per month and status, so no
    record is lost however files are ordered or batched.  A month is complete when
    a later one has begun; its counts then go to ``sink``, and once more only if an
    older file still changes them.  Months still open are kept in ``<sink>_open``.
    The result is both together.
    """
    keys = ["received_month", "record_status"]
    open_path = f"{sink.rstrip('/')}_open"

    def write(batch: DataFrame, batch_id: int) -> None:
        last = F.lit(batch.agg(F.max("received_month")).first()[0])
        complete = batch.filter(F.col("received_month") < last)
        if read_parquet_if_present(batch.sparkSession, sink) is not None:
            complete = complete.exceptAll(latest_versions(batch.sparkSession, sink, keys, MONTH_COUNTS_SCHEMA))
        write_batch_version(complete, batch_id, sink)
        write_batch_version(batch.filter(F.col("received_month") >= last), batch_id, open_path)

    counts = month_counts(read_stream(spark, source, schema, files_per_batch))
    run_available(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    published = latest_versions(spark, sink, keys, MONTH_COUNTS_SCHEMA)
    still_open = latest_versions(spark, open_path, keys, MONTH_COUNTS_SCHEMA)
    return published.unionByName(still_open.join(published, keys, "left_anti"))


def late_window_counts_stream(stream: DataFrame, lateness_days: int) -> DataFrame:
    """Clean sales per month of transfer, without records published too late.

    A record is too late if it was published more than ``lateness_days`` whole days
    after the end of its transfer month.  That is decided row by row, so neither the
    order nor the number of files in a batch matters.
    """
    month_end = F.add_months(_month_start("transfer_date"), 1)
    in_time = F.date_diff("received_at", month_end) <= lateness_days
    clean = stream.filter(all_present(*REQUIRED_COLUMNS)).filter(in_time)
    return clean.groupBy(_month_start("transfer_date").alias("transfer_month")).agg(
        F.count(F.lit(1)).alias("n_sales")
    )


LATE_COUNTS_SCHEMA = "transfer_month date, n_sales bigint"


def streaming_late_window_counts(spark: SparkSession, source: str, schema, checkpoint: str,
                                 sink: str, lateness_days: int = 90,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Clean sales per month of transfer, dropping records beyond ``lateness_days``.

    Update mode hands each micro-batch the months it changed, written as that
    batch's version; the newest version of each month is its count.
    """
    counts = late_window_counts_stream(read_stream(spark, source, schema, files_per_batch), lateness_days)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_version(batch, batch_id, sink)

    run_available(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    return latest_versions(spark, sink, ["transfer_month"], LATE_COUNTS_SCHEMA)


def append_new_sales(batch: DataFrame, path: str) -> None:
    """Append the rows of ``batch`` that the sale table at ``path`` doesn't hold yet.

    A repeat equals an earlier row in every column, so also in ``received_at``: only stored
    rows of the months that the batch touches can be repeated, and of these only a digest is
    read.  Nothing is overwritten, and a batch that runs again after a failure adds just the
    rows that are still missing.
    """
    month = F.coalesce(F.trunc("received_at", "month"), F.lit("0001-01-01").cast("date"))
    fresh = batch.distinct().withColumn("row_digest", row_key(batch.columns)).withColumn("received_month", month)
    stored = read_parquet_if_present(batch.sparkSession, path, fresh.schema)
    if stored is not None:
        touched = [row[0] for row in batch.select(month.alias("month")).distinct().collect()]
        seen = stored.where(F.col("received_month").isin(touched)).select("row_digest")
        fresh = fresh.join(seen, "row_digest", "left_anti")
    fresh.hint("rebalance", "received_month").write.mode("append").partitionBy("received_month").parquet(path)


def streaming_sale_ingest(spark: SparkSession, source: str, schema, checkpoint: str, sink: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Append clean, never-seen-before rows to a sale table, exactly once.

    A repeat is dropped however late it comes.  What has been seen is looked up in the table
    itself, so the stream keeps no state that grows with it.
    """
    clean = read_stream(spark, source, schema, files_per_batch).filter(all_present(*REQUIRED_COLUMNS))

    def append(batch: DataFrame, _batch_id: int) -> None:
        append_new_sales(batch, sink)

    run_available(clean.writeStream.foreachBatch(append), checkpoint)
    stored = read_parquet_if_present(spark, sink, schema)
    return spark.createDataFrame([], schema) if stored is None else stored.select(*schema.names)


def streaming_register_upsert(spark: SparkSession, source: str, schema, checkpoint: str,
                              register_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Merge each micro-batch of records into the register by upsert and delete.

    Merges only append, so a failure never touches what is committed, and a batch
    replayed after a restart leaves the register unchanged.
    """
    stream = read_stream(spark, source, schema, files_per_batch)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        register.upsert_register(batch.sparkSession, batch, register_path)

    run_available(stream.writeStream.foreachBatch(merge), checkpoint)
    return register.read_register(spark, register_path)


def streaming_valuation_scoring(spark: SparkSession, source: str, schema, model_path: str,
                                checkpoint: str, sink: str,
                                files_per_batch: int | None = None) -> DataFrame:
    """Score requests as they arrive with a saved model, writing each estimate once.

    The model is loaded once when the stream starts; scoring is a stateless
    projection, and the file sink commits each batch exactly once.
    """
    fitted: PipelineModel = model.load_model(model_path)
    stream = read_stream(spark, source, schema, files_per_batch)
    scored = model.predict(fitted, requests.as_model_input(stream), ["request_id"])
    run_available(scored.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.parquet(sink)
