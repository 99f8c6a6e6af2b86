"""The current register of sales, kept from added, changed and deleted records.

Per transaction the record with the greatest ``received_at`` wins; at equal
times a delete wins, and remaining ties are broken by every other column at hand so the
outcome never depends on input order or partitioning.  A deleted transaction
is kept as a tombstone in the stored register state, so an older record that
arrives later cannot bring it back; the register itself shows live rows only.

Stored state is a Parquet table that only ever grows: a merge appends the winning
records of its batch, and reading picks the winner of each transaction.  Nothing
committed is overwritten, so a merge that fails half-way loses nothing, and merging
the batch again completes it.  ``compact_register`` writes the winners alone to a new
table when superseded records have piled up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelspark.functions.columns import all_present, sale_year
from parcelspark.schema import PRICE_PAID_COLUMNS, PRICE_PAID_SCHEMA, REQUIRED_COLUMNS

DELETE = "D"
REGISTER_COLUMNS = [c for c in PRICE_PAID_COLUMNS if c != "record_status"]


def _winner_order(columns: list[str]) -> list[F.Column]:
    tie_breakers = [
        F.col(c).asc_nulls_last()
        for c in PRICE_PAID_COLUMNS
        if c in columns and c not in ("transaction_id", "received_at", "record_status")
    ]
    return [
        F.col("received_at").desc_nulls_last(),
        (F.col("record_status") == F.lit(DELETE)).desc_nulls_last(),
        F.col("record_status").asc_nulls_last(),
        *tie_breakers,
    ]


def latest_records(records: DataFrame) -> DataFrame:
    """The winning record of each transaction, tombstones included.

    A row-number-equals-one filter over a window partitioned by transaction:
    Spark applies a partial group limit before the shuffle, so repeated
    deliveries and superseded records are dropped map-side.  ``records`` may lack
    columns that the caller does not need; they are then neither read nor shuffled.
    """
    w = Window.partitionBy("transaction_id").orderBy(*_winner_order(records.columns))
    return (
        records.withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def live_rows(state: DataFrame) -> DataFrame:
    """Register rows: the winning records that are not deletes, without status."""
    return state.filter(
        F.col("record_status").isNull() | (F.col("record_status") != F.lit(DELETE))
    ).select(*[c for c in REGISTER_COLUMNS if c in state.columns])


def register_merge(records: DataFrame) -> DataFrame:
    """The register from a whole set of records, one row per live transaction."""
    return live_rows(latest_records(records))


def upsert_register(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Merge a batch of records into the register state stored at ``path``.

    Appends the batch's winning records, deletes as tombstones; the cost depends on
    the batch alone.  Merging a batch again, or in another order, gives the same
    register, since a record cannot beat itself.
    """
    latest_records(batch.select(*PRICE_PAID_COLUMNS)).write.mode("append").parquet(path)


def register_state(spark: SparkSession, path: str) -> DataFrame:
    """The winning record of each transaction in stored state, tombstones included."""
    return latest_records(spark.read.schema(PRICE_PAID_SCHEMA).parquet(path))


def compact_register(spark: SparkSession, path: str, target: str) -> None:
    """Write the state at ``path`` to the new table ``target`` without superseded records.

    ``path`` stays as it is and in use until the caller turns to ``target``; fails if
    ``target`` exists.
    """
    register_state(spark, path).write.mode("errorifexists").parquet(target)


def read_register(spark: SparkSession, path: str) -> DataFrame:
    """Live register rows from stored state."""
    return live_rows(register_state(spark, path))


def _micros(ts: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))


def price_corrections(records: DataFrame) -> DataFrame:
    """Each distinct change record with the values it replaced.

    The previous values come from the same transaction's latest added or
    changed record strictly earlier in ``received_at`` (a range frame over
    microseconds), all null when there is none.  Repeated deliveries, equal in
    every column, are collapsed first by a partial aggregate, so a record
    delivered many times adds one row to its transaction's window.
    """
    prior = F.when(
        F.col("record_status").isin("A", "C"),
        F.struct(
            F.col("price").alias("p"),
            F.col("property_type").alias("t"),
            F.col("duration").alias("d"),
        ),
    )
    w = (
        Window.partitionBy("transaction_id")
        .orderBy(_micros("received_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    with_prev = records.dropDuplicates().select(
        "transaction_id",
        "received_at",
        "record_status",
        "price",
        "property_type",
        "duration",
        F.last(prior, ignorenulls=True).over(w).alias("prev"),
    )
    return (
        with_prev.filter(F.col("record_status") == F.lit("C"))
        .select(
            "transaction_id",
            "received_at",
            F.col("prev.p").alias("old_price"),
            F.col("price").alias("new_price"),
            F.col("prev.t").alias("old_property_type"),
            F.col("property_type").alias("new_property_type"),
            F.col("prev.d").alias("old_duration"),
            F.col("duration").alias("new_duration"),
        )
    )


def trend_history(records: DataFrame) -> DataFrame:
    """The yearly trend of the register as it stood after each month of publication.

    Per transaction only the winner of each month with records is kept, so a transaction has
    at most one row per month however often it was delivered.  A winner counts from its month
    until the next month in which its transaction has records.  These changes are added up by
    year of sale, and years are carried forward over the months without changes.  Among
    different records of one time, complete ones win, then the latest sale, then the highest
    price.  Records without ``received_at`` were never published and take no part.
    """
    complete = all_present(*REQUIRED_COLUMNS)
    deleted = F.coalesce(F.col("record_status") == DELETE, F.lit(False))
    published = records.where("received_at IS NOT NULL").withColumn("month", F.trunc("received_at", "month").cast("date"))
    rank = F.struct("received_at", deleted.alias("deleted"), complete.alias("complete"), "transfer_date", "price")
    winners = published.groupBy("transaction_id", "month").agg(F.max(rank).alias("winner"))
    following = F.lead("month").over(Window.partitionBy("transaction_id").orderBy("month"))
    counted = winners.withColumn("until", following).where("winner.complete AND NOT winner.deleted")

    price = F.col("winner.price").cast("decimal(20,0)")
    begins = F.struct("month", F.lit(1).alias("n"), price.alias("total"))
    ends = F.struct(F.col("until").alias("month"), F.lit(-1).alias("n"), (-price).alias("total"))
    changes = counted.select(sale_year("winner.transfer_date").alias("sale_year"), F.inline(F.array(begins, ends)))
    changes = changes.where("month IS NOT NULL").groupBy("sale_year", "month").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    by_year = Window.partitionBy("sale_year").orderBy("month")
    last_month = published.agg(F.max("month")).scalar()
    until = F.coalesce(F.add_months(F.lead("month").over(by_year), -1), last_month)
    standing = changes.select(
        "sale_year", "month", until.alias("until"), F.sum("n").over(by_year).alias("n_sales"), F.sum("total").over(by_year).alias("total")
    )
    return standing.where("n_sales > 0").select(
        F.explode(F.expr("sequence(month, until, interval 1 month)")).alias("published_month"),
        "sale_year",
        "n_sales",
        (F.col("total").cast("double") / F.col("n_sales")).alias("avg_price"),
    )
