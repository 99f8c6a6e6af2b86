"""Projections, null filters and exact-duplicate handling of sale records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.functions.columns import all_present
from parcelspark.schema import REQUIRED_COLUMNS


# Analysis column -> source column, in output order.  The sale date is the
# calendar day of the transfer timestamp.
ANALYSIS_COLUMNS = {
    "sale_id": "transaction_id",
    "price": "price",
    "sale_date": "transfer_date",
    "property_type": "property_type",
    "new_build": "old_new",
    "tenure": "duration",
    "town": "town_city",
    "county": "county",
}


def select_columns(sales: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Keep the seven analysis columns plus the sale reference, renamed.

    ``mapping`` maps output names to source columns.  A time-zone-free
    timestamp mapped to ``sale_date`` is cast to a date, which keeps its
    calendar day whatever the session time zone is.
    """
    cols = []
    for out, src in (mapping or ANALYSIS_COLUMNS).items():
        c = F.col(src)
        if out == "sale_date":
            c = c.cast("date")
        cols.append(c.alias(out))
    return sales.select(*cols)


def drop_incomplete(sales: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Drop rows missing any required value; every other row stays unchanged.

    Blank text, zero prices, repeats and change or delete records all stay.  The
    filter is a conjunction of ``isNotNull`` tests, which Parquet scans accept
    as pushed filters.
    """
    return sales.filter(all_present(*(required or REQUIRED_COLUMNS)))


def clean_sales(sales: DataFrame) -> DataFrame:
    """The rows every report and the model use: price, type, county and date present."""
    return drop_incomplete(sales)


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per distinct record; nulls compare equal.

    Spark plans this as a hash aggregate on every column with a map-side
    partial step, so a heavily repeated record collapses before the shuffle.
    """
    return records.dropDuplicates()


def repeated_records(records: DataFrame) -> DataFrame:
    """Records delivered more than once, with their number of identical copies."""
    cols = records.columns
    return (
        records.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )
