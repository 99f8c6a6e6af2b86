"""Readers for the sale tables and for delivered CSV files."""

from parcelspark.sources.tables import (
    read_feed_lines,
    read_home_sales,
    read_parquet_if_present,
    read_price_paid,
    read_table,
    read_valuation_requests,
)
from parcelspark.sources.csv_feed import (
    csv_scan,
    parse_feed_lines,
    read_feed_files,
    read_sales_csv,
)

__all__ = [
    "csv_scan",
    "parse_feed_lines",
    "read_feed_files",
    "read_feed_lines",
    "read_home_sales",
    "read_parquet_if_present",
    "read_price_paid",
    "read_sales_csv",
    "read_table",
    "read_valuation_requests",
]
