"""Jobs over delivered CSV files: scan, type, validate, ingest, audit and report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from parcelspark.operators import feed, profiling, reports
from parcelspark.session import work_path
from parcelspark.sources.csv_feed import csv_scan as scan_lines
from parcelspark.sources.tables import read_feed_lines, read_parquet_if_present

SALE_COLUMNS = [
    "file_name",
    "line_no",
    "transaction_id",
    "price",
    "transfer_date",
    "property_type",
    "new_build",
    "duration",
    "town_city",
    "county",
    "postcode",
]


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV records as nine text fields, one row per record line."""
    return scan_lines(read_feed_lines(spark, folder))


def convert_types(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned records with price and date typed; unconvertible values become null."""
    return feed.convert_types(scan_lines(read_feed_lines(spark, folder)))


def invalid_sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered records that fail validation, with the first failing check."""
    return feed.rejected_records(feed.checked_records(read_feed_lines(spark, folder)))


def feed_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, headers, empty lines, records, valid and rejected records per delivered file."""
    return feed.feed_file_audit(read_feed_lines(spark, folder))


def ingest_feed(
    spark: SparkSession,
    feed_lines: DataFrame,
    sale_path: str,
    quarantine_path: str,
    manifest_path: str | None = None,
) -> None:
    """Load delivered files into a sale table and a quarantine table.

    Files named in the manifest of loaded files are skipped.  The rest are
    parsed once (the checked records are persisted for the two writes) and
    written to both tables, partitioned by file name with dynamic partition
    overwrite; only then are their names appended to the manifest.  A run that
    fails part way leaves its files out of the manifest, and loading them again
    rewrites exactly their own partitions, so a rerun adds nothing twice.
    The manifest defaults to ``<sale_path>_files``.
    """
    manifest_path = manifest_path or f"{sale_path.rstrip('/')}_files"
    pending = feed_lines
    manifest = read_parquet_if_present(spark, manifest_path)
    if manifest is not None:
        pending = pending.join(manifest.select("file_name").distinct(), "file_name", "left_anti")
    checked = feed.checked_records(pending).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for rows, path in (
            (feed.valid_sales(checked), sale_path),
            (feed.rejected_records(checked), quarantine_path),
        ):
            (
                rows.hint("rebalance", "file_name")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("file_name")
                .parquet(path)
            )
    finally:
        checked.unpersist()
    pending.select("file_name").distinct().write.mode("append").parquet(manifest_path)


def price_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every delivered file; return the typed sale table as loaded."""
    base = work_path(spark, "price-feed")
    sale_path, quarantine_path = f"{base}/sales", f"{base}/quarantine"
    lines = read_feed_lines(spark, folder)
    ingest_feed(spark, lines, sale_path, quarantine_path)
    schema = feed.valid_sales(feed.checked_records(lines)).schema
    return spark.read.schema(schema).parquet(sale_path).select(*SALE_COLUMNS)


@dataclass
class ExplorationResult:
    shape: DataFrame
    report: DataFrame


def explore_feed(spark: SparkSession, feed_lines: DataFrame, out: str) -> ExplorationResult:
    """Scan, type and clean delivered records; write their shape and the report.

    ``out/shape`` holds the raw record and column counts of the scanned records
    (before typing or cleaning); ``out/report`` the sale count and mean price in
    millions per county and property type of the complete records.  Both are
    replaced if they exist.
    """
    scanned = scan_lines(feed_lines)
    profiling.table_shape(scanned.drop("file_name", "line_no")).write.mode("overwrite").parquet(
        f"{out}/shape"
    )
    typed = feed.complete_records(feed.convert_types(scanned))
    report = reports.county_type_summary(typed.withColumnRenamed("sale_date", "transfer_date"))
    report.write.mode("overwrite").parquet(f"{out}/report")
    return ExplorationResult(
        shape=spark.read.parquet(f"{out}/shape"), report=spark.read.parquet(f"{out}/report")
    )


def sales_exploration_etl(spark: SparkSession, folder: str) -> DataFrame:
    """Scan, type and clean delivered files; write and return the county-type report."""
    out = work_path(spark, "exploration")
    return explore_feed(spark, read_feed_lines(spark, folder), out).report


# Reference SQL (DuckDB) for the feed jobs.  Fields are split by a quote-aware
# pattern over ',' || line (every field then follows a comma), unquoted, and
# empty fields become null.
_FEED_RECORDS = """recs AS (
  SELECT file_name, line_no, line,
         regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM feed_lines
  WHERE line <> '' AND line <> 'TransactionId,Price,Date,PropertyType,NewBuild,Duration,TownCity,County,Postcode'),
unquoted AS (
  SELECT file_name, line_no, line, len(raw) AS n_fields,
         list_transform(raw, lambda x: CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[length(x)] = '"'
                                       THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                                       ELSE x END) AS v
  FROM recs),
fields AS (
  SELECT file_name, line_no, line, n_fields,
         nullif(v[1], '') AS transaction_id, nullif(v[2], '') AS price,
         nullif(v[3], '') AS sale_date, nullif(v[4], '') AS property_type,
         nullif(v[5], '') AS new_build, nullif(v[6], '') AS tenure, nullif(v[7], '') AS town,
         nullif(v[8], '') AS county, nullif(v[9], '') AS postcode
  FROM unquoted),
typed AS (
  SELECT file_name, line_no, line, n_fields, transaction_id,
         CASE WHEN regexp_full_match(price, '[0-9]+') THEN TRY_CAST(price AS BIGINT) END AS price,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(substr(sale_date, 1, 10) AS DATE) END AS sale_date,
         property_type, new_build, tenure, town, county, postcode
  FROM fields),
checked AS (
  SELECT *, CASE WHEN n_fields <> 9 THEN 'field_count'
                 WHEN price IS NULL THEN 'price'
                 WHEN sale_date IS NULL THEN 'date'
                 WHEN property_type IS NULL THEN 'property_type'
                 WHEN county IS NULL THEN 'county' END AS reason
  FROM typed)"""

CSV_SCAN_SQL = f"""WITH {_FEED_RECORDS}
SELECT file_name, line_no, transaction_id, price, sale_date, property_type, new_build, tenure,
       town, county, postcode
FROM fields"""

CONVERT_TYPES_SQL = f"""WITH {_FEED_RECORDS}
SELECT file_name, line_no, transaction_id, price, sale_date, property_type, new_build, tenure,
       town, county, postcode
FROM typed"""

INVALID_SALES_QUARANTINE_SQL = f"""WITH {_FEED_RECORDS}
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL"""

FEED_FILE_AUDIT_SQL = f"""WITH {_FEED_RECORDS}
SELECT l.file_name, count(*) AS n_lines,
       count(*) FILTER (WHERE l.line = 'TransactionId,Price,Date,PropertyType,NewBuild,Duration,TownCity,County,Postcode') AS n_header,
       count(*) FILTER (WHERE l.line = '') AS n_empty,
       count(c.line_no) AS n_records,
       count(c.line_no) FILTER (WHERE c.reason IS NULL) AS n_valid,
       count(c.line_no) FILTER (WHERE c.reason IS NOT NULL) AS n_rejected
FROM feed_lines l LEFT JOIN checked c ON l.file_name = c.file_name AND l.line_no = c.line_no
GROUP BY l.file_name"""

PRICE_FEED_INGEST_SQL = f"""WITH {_FEED_RECORDS}
SELECT file_name, line_no, transaction_id, price, sale_date AS transfer_date, property_type,
       new_build, tenure AS duration, town AS town_city, county, postcode
FROM checked WHERE reason IS NULL"""

SALES_EXPLORATION_ETL_SQL = f"""WITH {_FEED_RECORDS}
SELECT county, property_type, count(*) AS n_sales, avg(price) / 1000000.0 AS avg_price_millions
FROM typed
WHERE price IS NOT NULL AND sale_date IS NOT NULL AND property_type IS NOT NULL
  AND county IS NOT NULL
GROUP BY 1, 2"""
