"""Delivered CSV files: parse their lines into records of nine text fields.

A delivered file arrives either as files on storage (``read_sales_csv``) or as a
table of its physical lines (``csv_scan``).  Both parse with Spark's own CSV
parser and a declared schema of text fields, so nothing is inferred and a bad
value in one row cannot change the type of a column.  Typing is a separate step
(``parcelspark.operators.feed.convert_types``).

Parsing rules: fields split at commas outside double quotes; enclosing quotes are
removed and ``""`` inside quotes is one quote; an empty field, quoted or not, is
null; missing trailing fields are null; fields after the ninth are ignored;
nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parcelspark.schema import FEED_FIELDS, FEED_HEADER

# Name of the parser's malformed-record column; it is set when a line does not
# hold exactly nine fields.
_MALFORMED = "_malformed"

_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in FEED_FIELDS]
    + [T.StructField(_MALFORMED, T.StringType())]
)

# Reader options shared by the file reader and the per-line parser: a quote is
# escaped by doubling it, and nothing is trimmed.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "columnNameOfCorruptRecord": _MALFORMED,
}


def _null_if_empty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def parse_feed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every line of ``lines`` into the nine text fields.

    Adds the nine fields and ``field_count_ok`` (true when the line holds exactly
    nine fields).  Header and empty lines are not removed here.
    """
    parsed = F.from_csv(F.col(line_col), _TEXT_SCHEMA.simpleString(), CSV_OPTIONS)
    out = lines.withColumn("_fields", parsed)
    return out.select(
        *lines.columns,
        *[_null_if_empty(F.col(f"_fields.{name}")).alias(name) for name in FEED_FIELDS],
        F.col(f"_fields.{_MALFORMED}").isNull().alias("field_count_ok"),
    )


def is_record_line(line: Column) -> Column:
    """A line is a record unless it is empty or exactly the header text."""
    return (line != F.lit("")) & (line != F.lit(FEED_HEADER))


def csv_scan(feed_lines: DataFrame) -> DataFrame:
    """Records of delivered CSV files as text fields, one row per record line.

    Columns: file_name, line_no, then the nine header fields as text.  Each line
    is parsed on its own, so the scan is a narrow map over the lines table:
    no shuffle and no ordering of a file's lines is needed.
    """
    records = feed_lines.filter(is_record_line(F.col("line")))
    parsed = parse_feed_lines(records)
    return parsed.select("file_name", "line_no", *FEED_FIELDS)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivered CSV files on storage as (file_name, line_no, line) rows.

    Files are read in splits, so one file of any size is read by many tasks.  Lines are
    counted per split first; the counts of a file's earlier splits, added up in order, are
    where the next split's numbers go on.  Only these counts, one row per split, are shuffled.

    ``line_no`` counts from 1 and a carriage return before a break is dropped.  The break that
    ends the last line makes no extra empty line, and an empty file has no lines.  The files
    must not change while they are read.  The result feeds ``csv_scan`` and the feed jobs
    exactly like a table of delivered lines.
    """
    split = ["_file", "_start"]
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_name").alias("file_name"),
        # Rises by one from line to line within a split.
        F.monotonically_increasing_id().alias("_id"),
        "value",
    )
    counts = lines.groupBy(*split).agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*split, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return lines.join(starts, split).select(
        "file_name",
        (F.col("_id") + F.col("_shift") + 1).cast("int").alias("line_no"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )


def read_sales_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    infer: bool = False,
) -> DataFrame:
    """Read CSV files with a header line from storage.

    With ``schema`` the columns are declared (bound by position, as Spark does);
    without it, every header column is read as text unless ``infer`` asks Spark
    to infer types, which costs an extra pass over the files.
    """
    reader = spark.read.option("header", "true")
    for key, value in CSV_OPTIONS.items():
        if key != "columnNameOfCorruptRecord":
            reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true" if infer else "false")
    return reader.csv(path)
