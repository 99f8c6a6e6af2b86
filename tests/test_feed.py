"""Delivered CSV files: parsing, typing, validation, ingest and audit.

Expected values come from a brute-force parse of each line with Python's csv
module and plain Python date and number checks.
"""

from __future__ import annotations

import csv
import datetime
import os
import re

import pandas as pd
import pytest

from parcelspark.plans import feed as J
from parcelspark.schema import FEED_FIELDS, FEED_HEADER
from parcelspark.session import work_path
from parcelspark.sources.tables import read_feed_lines

from conftest import table_folder


def _lines(folder):
    return pd.read_parquet(os.path.join(folder, "feed_lines.parquet"))


def _fields(line):
    values = next(csv.reader([line]))
    count = len(values)
    values = (values + [None] * 9)[:9]
    return [v if v != "" else None for v in values], count


def _price(text):
    if text is None or not re.fullmatch(r"[0-9]+", text):
        return None
    v = int(text)
    return v if v < 2**63 else None


def _date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2})?", text):
        return None
    try:
        return datetime.date.fromisoformat(text[:10])
    except ValueError:
        return None


def _expected(folder):
    out = []
    for r in _lines(folder).itertuples(index=False):
        if r.line == "" or r.line == FEED_HEADER:
            continue
        fields, count = _fields(r.line)
        rec = dict(zip(FEED_FIELDS, fields))
        price, date = _price(rec["price"]), _date(rec["sale_date"])
        reason = None
        if count != 9:
            reason = "field_count"
        elif price is None:
            reason = "price"
        elif date is None:
            reason = "date"
        elif rec["property_type"] is None:
            reason = "property_type"
        elif rec["county"] is None:
            reason = "county"
        out.append((r.file_name, int(r.line_no), r.line, rec, price, date, reason))
    return out


FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", FOLDERS)
def test_csv_scan_and_types(spark, name):
    folder = table_folder(name)
    expected = {(f, n): (rec, p, d) for f, n, _, rec, p, d, _ in _expected(folder)}
    scanned = {(r["file_name"], r["line_no"]): r for r in J.csv_scan(spark, folder).collect()}
    assert scanned.keys() == expected.keys()
    for key, (rec, _, _) in expected.items():
        assert [scanned[key][c] for c in FEED_FIELDS] == [rec[c] for c in FEED_FIELDS], key
    typed = {(r["file_name"], r["line_no"]): r for r in J.convert_types(spark, folder).collect()}
    for key, (_, price, date) in expected.items():
        assert typed[key]["price"] == price, key
        assert typed[key]["sale_date"] == date, key


@pytest.mark.parametrize("name", FOLDERS)
def test_quarantine_reasons(spark, name):
    folder = table_folder(name)
    expected = {(f, n, line, reason) for f, n, line, _, _, _, reason in _expected(folder) if reason}
    got = {tuple(r) for r in J.invalid_sales_quarantine(spark, folder).collect()}
    assert got == expected


def test_audit_laws_and_counts(spark, sf01):
    rows = J.feed_file_audit(spark, sf01).collect()
    lines = _lines(sf01)
    exp = _expected(sf01)
    for r in rows:
        assert r.n_lines == r.n_header + r.n_empty + r.n_records
        assert r.n_records == r.n_valid + r.n_rejected
        mine = lines[lines.file_name == r.file_name]
        assert r.n_lines == len(mine)
        assert r.n_valid == sum(1 for e in exp if e[0] == r.file_name and e[6] is None)
    assert {r.file_name for r in rows} == set(lines.file_name)


def test_ingest_is_idempotent(spark, sf01):
    base = work_path(spark, "ingest-test")
    lines = read_feed_lines(spark, sf01)
    J.ingest_feed(spark, lines, f"{base}/s", f"{base}/q")
    first = sorted(tuple(r) for r in spark.read.parquet(f"{base}/s").collect())
    J.ingest_feed(spark, lines, f"{base}/s", f"{base}/q")
    again = sorted(tuple(r) for r in spark.read.parquet(f"{base}/s").collect())
    assert first == again
    n_valid = sum(1 for e in _expected(sf01) if e[6] is None)
    assert len(first) == n_valid
    n_rejected = spark.read.parquet(f"{base}/q").count()
    assert n_valid + n_rejected == len(_expected(sf01))


def test_exploration_report(spark, sf01):
    exp = {}
    for _, _, _, rec, price, date, _ in _expected(sf01):
        if price is None or date is None or rec["property_type"] is None or rec["county"] is None:
            continue
        k = (rec["county"], rec["property_type"])
        n, s = exp.get(k, (0, 0))
        exp[k] = (n + 1, s + price)
    got = {(r[0], r[1]): (r[2], r[3]) for r in J.sales_exploration_etl(spark, sf01).collect()}
    assert got.keys() == exp.keys()
    for k, (n, s) in exp.items():
        assert got[k][0] == n
        assert got[k][1] == pytest.approx(s / n / 1e6, rel=1e-12)


def test_feed_files_on_storage_give_the_same_lines(spark, sf01):
    """Write each delivered file to storage, read it back, and compare lines and ingest."""
    lines = _lines(sf01)
    folder = work_path(spark, "feed-files")
    os.makedirs(folder)
    for name, group in lines.groupby("file_name"):
        text = "\n".join(group.sort_values("line_no")["line"]) + "\n"
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    # Made up for the test: a file with Windows line breaks and an empty last line.
    with open(os.path.join(folder, "crlf.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(FEED_HEADER + "\r\n{X},100,2020-01-01,D,N,F,T,C,P\r\n\r\n")
    from parcelspark.sources.csv_feed import read_feed_files

    got = read_feed_files(spark, folder)
    rows = {(r.file_name, r.line_no): r.line for r in got.collect()}
    expected = {(r.file_name, int(r.line_no)): r.line for r in lines.itertuples(index=False)}
    expected.update({("crlf.csv", 1): FEED_HEADER, ("crlf.csv", 2): "{X},100,2020-01-01,D,N,F,T,C,P", ("crlf.csv", 3): ""})
    assert rows == expected


def test_exploration_writes_the_raw_shape(spark, sf01):
    from parcelspark.plans.feed import explore_feed

    out = work_path(spark, "exploration-test")
    result = explore_feed(spark, read_feed_lines(spark, sf01), out)
    shape = result.shape.collect()[0]
    assert shape.n_columns == 9
    assert shape.n_rows == len(_expected(sf01))


def test_ingest_recovers_a_half_finished_run(spark, sf01):
    """A run that wrote the sale table but died before the rest is completed by a rerun."""
    from parcelspark.operators import feed as ops

    base = work_path(spark, "ingest-crash")
    lines = read_feed_lines(spark, sf01)
    # the first step of an interrupted run: only the sale table was written
    (ops.valid_sales(ops.checked_records(lines)).write.mode("overwrite")
        .partitionBy("file_name").parquet(f"{base}/s"))
    J.ingest_feed(spark, lines, f"{base}/s", f"{base}/q")
    exp = _expected(sf01)
    assert spark.read.parquet(f"{base}/s").count() == sum(1 for e in exp if e[6] is None)
    assert spark.read.parquet(f"{base}/q").count() == sum(1 for e in exp if e[6] is not None)
    # a further rerun skips every file named in the manifest
    J.ingest_feed(spark, lines, f"{base}/s", f"{base}/q")
    assert spark.read.parquet(f"{base}/s").count() == sum(1 for e in exp if e[6] is None)


SQL_CASES = [
    (J.csv_scan, J.CSV_SCAN_SQL),
    (J.convert_types, J.CONVERT_TYPES_SQL),
    (J.invalid_sales_quarantine, J.INVALID_SALES_QUARANTINE_SQL),
    (J.feed_file_audit, J.FEED_FILE_AUDIT_SQL),
    (J.price_feed_ingest, J.PRICE_FEED_INGEST_SQL),
    (J.sales_exploration_etl, J.SALES_EXPLORATION_ETL_SQL),
]


@pytest.mark.parametrize("name", FOLDERS)
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, name, job, sql):
    from conftest import assert_same_rows, duckdb_frame, spark_frame, table_folder

    folder = table_folder(name)
    assert_same_rows(spark_frame(job(spark, folder)), duckdb_frame(folder, sql))


@pytest.mark.parametrize("price,n_sales", [("250000", 1), ("N/A", 0)])
def test_ingest_keeps_file_names_and_survives_feeds_without_sales(spark, tmp_path, price, n_sales):
    # Made up for the test: one delivered line in a file whose name looks like a number.
    line = f"{{A}},{price},2020-01-31 00:00,D,N,F,ALBY,NORTH,AB1 2CD"
    rows = spark.createDataFrame([("007", 1, line)], "file_name string, line_no int, line string")
    rows.write.parquet(f"{tmp_path}/feed_lines.parquet")
    loaded = J.price_feed_ingest(spark, str(tmp_path))
    assert [r.file_name for r in loaded.collect()] == ["007"] * n_sales


def test_quarantine_parses_each_line_once(spark, sf01):
    plan = J.invalid_sales_quarantine(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 1
