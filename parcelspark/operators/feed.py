"""Typing and validation of records parsed from delivered CSV files.

All checks are column expressions over the parsed lines, so a whole feed is one
narrow map over its lines; only the per-file audit aggregates, by file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.functions.columns import parse_price, parse_sale_date
from parcelspark.schema import FEED_HEADER
from parcelspark.sources.csv_feed import is_record_line, parse_feed_lines


def convert_types(
    scanned: DataFrame, price_col: str = "price", date_col: str = "sale_date"
) -> DataFrame:
    """Text price to bigint and text date to date; unconvertible values become null.

    Other columns are unchanged; both conversions run inside the JVM.
    """
    return scanned.withColumns(
        {price_col: parse_price(price_col), date_col: parse_sale_date(date_col)}
    )


# Checks a record must pass, in the order its first failure is reported.
REJECT_REASONS = ["field_count", "price", "date", "property_type", "county"]


def first_failure() -> F.Column:
    """Name of the first failing check of a parsed and typed record, or null."""
    return (
        F.when(~F.col("field_count_ok"), F.lit("field_count"))
        .when(F.col("price").isNull(), F.lit("price"))
        .when(F.col("sale_date").isNull(), F.lit("date"))
        .when(F.col("property_type").isNull(), F.lit("property_type"))
        .when(F.col("county").isNull(), F.lit("county"))
    )


def checked_records(feed_lines: DataFrame) -> DataFrame:
    """Every record line parsed, typed and given its rejection reason (null if valid).

    The finished record passes through a generator, so a filter on the reason stays
    above it and each line is parsed once.
    """
    records = feed_lines.filter(is_record_line(F.col("line")))
    typed = convert_types(parse_feed_lines(records)).withColumn("reason", first_failure())
    return typed.select(F.explode(F.array(F.struct("*"))).alias("record")).select("record.*")


def valid_sales(checked: DataFrame) -> DataFrame:
    """Valid records as typed sales, in the sale table's column names."""
    return checked.filter(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        "transaction_id",
        "price",
        F.col("sale_date").alias("transfer_date"),
        "property_type",
        "new_build",
        F.col("tenure").alias("duration"),
        F.col("town").alias("town_city"),
        "county",
        "postcode",
    )


def rejected_records(checked: DataFrame) -> DataFrame:
    """Records failing a check: file_name, line_no, the raw line and the reason."""
    return checked.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )


def feed_file_audit(feed_lines: DataFrame) -> DataFrame:
    """Lines, header lines, empty lines, records, valid and rejected records per file."""
    line = F.col("line")
    is_header = line == F.lit(FEED_HEADER)
    is_empty = line == F.lit("")
    is_record = is_record_line(line)
    typed = convert_types(parse_feed_lines(feed_lines))
    valid = is_record & first_failure().isNull()
    return typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(is_header).alias("n_header"),
        F.count_if(is_empty).alias("n_empty"),
        F.count_if(is_record).alias("n_records"),
        F.count_if(valid).alias("n_valid"),
        F.count_if(is_record & ~valid).alias("n_rejected"),
    )


def complete_records(typed: DataFrame) -> DataFrame:
    """Typed records with price, date, property type and county all present."""
    return typed.filter(
        F.col("price").isNotNull()
        & F.col("sale_date").isNotNull()
        & F.col("property_type").isNotNull()
        & F.col("county").isNotNull()
    )
