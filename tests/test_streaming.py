"""Streaming jobs: final results equal the batch jobs, across batches and restarts.

The table is cut into files in publication order and streamed one file per
micro-batch; the stream is stopped after the first files arrive and restarted
from its checkpoint after the rest arrive, with one file delivered twice.
"""

from __future__ import annotations

import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelspark.functions import row_key
from parcelspark.operators import cleaning, register, reports
from parcelspark.plans import streams as S
from parcelspark.schema import PRICE_PAID_SCHEMA, VALUATION_REQUESTS_SCHEMA
from parcelspark.session import work_path
from parcelspark.sources.tables import read_price_paid, read_valuation_requests
from parcelspark.streaming import jobs

from conftest import table_folder


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _cut(spark, df, order_col, out, n_files):
    """Write ``df`` as ``n_files`` Parquet files in ``order_col`` order; return their paths."""
    staged = f"{out}-staged"
    (df.repartitionByRange(n_files, order_col).sortWithinPartitions(order_col)
       .write.mode("overwrite").parquet(staged))
    parts = sorted(p for p in os.listdir(staged) if p.endswith(".parquet"))
    return [os.path.join(staged, p) for p in parts]


def _deliver(files, landing):
    """Copy files to ``landing``, each a second newer than the last: streams read them in that order."""
    os.makedirs(landing, exist_ok=True)
    for f in files:
        nth = len(os.listdir(landing))
        path = shutil.copy(f, os.path.join(landing, f"part-{nth:05d}.parquet"))
        os.utime(path, (1_700_000_000 + nth, 1_700_000_000 + nth))


@pytest.fixture(scope="module")
def published(spark):
    folder = table_folder("odd")
    records = read_price_paid(spark, folder)
    base = work_path(spark, "published")
    files = _cut(spark, records, "received_at", base, 5)
    return folder, records, files


def _run_twice(run, files, landing):
    _deliver(files[:2], landing)
    run()
    _deliver(files[2:] + files[1:2], landing)   # the rest, plus one file delivered again
    return run()


def test_streaming_yearly_trend(spark, published):
    folder, records, files = published
    base = work_path(spark, "s-yearly")
    landing = f"{base}/in"
    expected = _sorted(tuple(r) for r in reports.yearly_trend(cleaning.clean_sales(records)).collect())

    def run():
        return jobs.streaming_yearly_trend(spark, landing, PRICE_PAID_SCHEMA, f"{base}/cp", f"{base}/out", files_per_batch=1)

    _deliver(files[:2], landing)
    run()
    _deliver(files[2:], landing)
    got = _sorted(tuple(r) for r in run().collect())
    assert [g[:2] for g in got] == [e[:2] for e in expected]
    for g, e in zip(got, expected):
        assert g[2] == pytest.approx(e[2], rel=1e-12)


def test_streaming_received_month_counts(spark, published):
    folder, records, files = published
    base = work_path(spark, "s-received")
    landing = f"{base}/in"
    expected = _sorted(tuple(r) for r in records.groupBy(
        F.trunc("received_at", "month").alias("m"), "record_status").count().collect())

    def run():
        return jobs.streaming_received_month_counts(spark, landing, PRICE_PAID_SCHEMA, f"{base}/cp", f"{base}/out", files_per_batch=1)

    _deliver(files[:2], landing)
    run()
    _deliver(files[2:], landing)
    got = _sorted(tuple(r) for r in run().collect())
    assert got == expected
    # every closed month was written once, and most months are closed by the end
    closed = [tuple(r[:2]) for r in spark.read.parquet(f"{base}/out").collect()]
    assert len(closed) == len(set(closed))
    assert len(closed) >= len(expected) - 6


@pytest.mark.parametrize("files_per_batch", [1, 3, 1000])
@pytest.mark.parametrize("backwards", [False, True])
def test_month_counts_do_not_depend_on_file_order_or_batches(spark, published, files_per_batch, backwards):
    folder, records, files = published
    base = work_path(spark, "s-order")
    _deliver(files, f"{base}/in")
    landed = sorted(os.listdir(f"{base}/in"), reverse=backwards)
    for age, name in enumerate(landed):
        os.utime(f"{base}/in/{name}", (1_700_000_000 + 60 * age,) * 2)
    counts = jobs.streaming_received_month_counts(
        spark, f"{base}/in", PRICE_PAID_SCHEMA, f"{base}/cp", f"{base}/out", files_per_batch=files_per_batch)
    assert _sorted(map(tuple, counts.collect())) == _sorted(map(tuple, jobs.month_counts(records).collect()))
    late = jobs.streaming_late_window_counts(
        spark, f"{base}/in", PRICE_PAID_SCHEMA, f"{base}/cp2", f"{base}/out2", files_per_batch=files_per_batch)
    expected = jobs.late_window_counts_stream(records, 90)
    assert _sorted(map(tuple, late.collect())) == _sorted(map(tuple, expected.collect()))


def test_late_sales_are_dropped_by_whole_days(spark, sf01):
    counts = S.streaming_late_window_counts(spark, sf01)
    clean = cleaning.clean_sales(read_price_paid(spark, sf01)).toPandas()
    month_end = clean.transfer_date.dt.to_period("M").dt.end_time.dt.normalize() + pd.Timedelta(days=1)
    in_time = (clean.received_at.dt.normalize() - month_end).dt.days <= 90
    assert 0 < in_time.sum() < len(clean)
    assert counts.agg(F.sum("n_sales")).first()[0] == in_time.sum()


def test_streaming_sale_ingest_drops_repeats(spark, published):
    folder, records, files = published
    base = work_path(spark, "s-ingest")
    landing = f"{base}/in"
    expected = _sorted(tuple(r) for r in cleaning.dedupe_records(cleaning.clean_sales(records)).collect())

    def run():
        return jobs.streaming_sale_ingest(spark, landing, PRICE_PAID_SCHEMA, f"{base}/cp", f"{base}/out", files_per_batch=1)

    got = _sorted(tuple(r) for r in _run_twice(run, files, landing).collect())
    assert got == expected


def test_interrupted_ingest_batches_run_again(spark, published):
    folder, records, files = published
    path = work_path(spark, "ingest-again")
    clean = cleaning.clean_sales(records)
    half = clean.where("received_at < '2010-01-01'")
    jobs.append_new_sales(clean.where("price < 0"), path)       # nothing to append
    jobs.append_new_sales(half.where("price % 3 = 0"), path)    # as if the next batch had died half-way
    jobs.append_new_sales(half, path)
    jobs.append_new_sales(clean, path)                          # all older rows are delivered again
    stored = spark.read.parquet(path)
    got = _sorted(tuple(r) for r in stored.select(records.columns).collect())
    assert got == _sorted(tuple(r) for r in cleaning.dedupe_records(clean).collect())


def test_ingest_without_files_gives_no_rows(spark):
    base = work_path(spark, "ingest-none")
    os.makedirs(f"{base}/in")
    sales = jobs.streaming_sale_ingest(spark, f"{base}/in", PRICE_PAID_SCHEMA, f"{base}/cp", f"{base}/out")
    assert sales.columns == PRICE_PAID_SCHEMA.names and sales.isEmpty()


def test_streaming_register_upsert(spark, published):
    folder, records, files = published
    base = work_path(spark, "s-register")
    landing = f"{base}/in"
    expected = _sorted(tuple(r) for r in register.register_merge(records).collect())

    def run():
        return jobs.streaming_register_upsert(spark, landing, PRICE_PAID_SCHEMA, f"{base}/cp", f"{base}/reg", files_per_batch=1)

    got = _sorted(tuple(r) for r in _run_twice(run, files, landing).collect())
    assert got == expected


def test_streaming_late_window_counts_keeps_timely_rows(spark, published):
    folder, records, files = published
    base = work_path(spark, "s-late")
    landing = f"{base}/in"
    _deliver(files, landing)
    got = jobs.streaming_late_window_counts(spark, landing, PRICE_PAID_SCHEMA, f"{base}/cp", f"{base}/out",
                                            lateness_days=36500, files_per_batch=1)
    clean = cleaning.clean_sales(records)
    expected = _sorted(tuple(r) for r in clean.groupBy(F.trunc("transfer_date", "month")).count().collect())
    assert _sorted(tuple(r) for r in got.collect()) == expected
    # with no lateness allowed, some late rows are dropped but counts never exceed the batch counts
    base2 = work_path(spark, "s-late2")
    _deliver(files, f"{base2}/in")
    strict = {r[0]: r[1] for r in jobs.streaming_late_window_counts(
        spark, f"{base2}/in", PRICE_PAID_SCHEMA, f"{base2}/cp", f"{base2}/out", lateness_days=0, files_per_batch=1).collect()}
    full = dict(expected)
    assert all(strict[m] <= full[m] for m in strict)
    assert sum(strict.values()) < sum(full.values())


def test_valuation_scoring_stream_equals_batch(spark, sf01):
    from parcelspark.plans.experiment import run_price_study
    from parcelspark.plans.requests import score_requests

    study = run_price_study(spark, read_price_paid(spark, sf01), work_path(spark, "vs-study"))
    reqs = read_valuation_requests(spark, sf01)
    base = work_path(spark, "s-valuation")
    files = _cut(spark, reqs, "requested_at", base, 3)
    landing = f"{base}/in"

    def run():
        return jobs.streaming_valuation_scoring(spark, landing, VALUATION_REQUESTS_SCHEMA, study.model_path,
                                                f"{base}/cp", f"{base}/out", files_per_batch=1)

    _deliver(files[:1], landing)
    run()
    _deliver(files[1:], landing)
    got = _sorted(tuple(r) for r in run().collect())
    expected = _sorted(tuple(r) for r in score_requests(spark, reqs, study.model_path).collect())
    assert [g[0] for g in got] == [e[0] for e in expected]
    for g, e in zip(got, expected):
        assert (g[1] is None and e[1] is None) or g[1] == pytest.approx(e[1], rel=1e-12)


def test_table_jobs_run_on_single_file_tables(spark, sf001):
    out = S.streaming_yearly_trend(spark, sf001)
    batch = reports.yearly_trend(cleaning.clean_sales(read_price_paid(spark, sf001)))
    assert sorted(r[:2] for r in out.collect()) == sorted(r[:2] for r in batch.collect())


SQL_CASES = [
    (S.streaming_yearly_trend, S.STREAMING_YEARLY_TREND_SQL),
    (S.streaming_received_month_counts, S.STREAMING_RECEIVED_MONTH_COUNTS_SQL),
    (S.streaming_sale_ingest, S.STREAMING_SALE_INGEST_SQL),
    (S.streaming_register_upsert, S.STREAMING_REGISTER_UPSERT_SQL),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_table_streams_match_reference_sql(spark, name, job, sql):
    from conftest import assert_same_rows, duckdb_frame, spark_frame, table_folder

    folder = table_folder(name)
    assert_same_rows(spark_frame(job(spark, folder)), duckdb_frame(folder, sql))


def test_row_key_tells_apart_rows_a_microsecond_apart(spark):
    # Made up for the test: rows differing only in the last digit of a timestamp,
    # or in where a null sits, or in text that mimics a separator.
    import datetime

    from pyspark.sql import types as T

    schema = T.StructType([
        T.StructField("a", T.StringType()), T.StructField("b", T.StringType()),
        T.StructField("t", T.TimestampNTZType()),
    ])
    t0 = datetime.datetime(2024, 1, 1, 10, 0, 0, 123456)
    t1 = datetime.datetime(2024, 1, 1, 10, 0, 0, 123457)
    rows = [("x", None, t0), ("x", None, t1), (None, "x", t0), ("x", None, t0),
            ("a:1", "b", t0), ("a", ":1b", t0), ("N", None, t0), (None, "N", t0)]
    df = spark.createDataFrame(rows, schema)
    keys = [r[0] for r in df.select(row_key(["a", "b", "t"])).collect()]
    assert keys[0] == keys[3]
    assert len(set(keys)) == 7


def test_batch_versions_survive_replays(spark):
    path = work_path(spark, "versions")
    first = spark.createDataFrame([(1, 10), (2, 20)], "k int, v bigint")
    jobs.write_batch_version(first, 0, path)
    changed = spark.createDataFrame([(2, 25)], "k int, v bigint")
    jobs.write_batch_version(changed, 1, path)
    jobs.write_batch_version(changed, 1, path)  # the same batch replayed
    got = sorted(tuple(r) for r in jobs.latest_versions(spark, path, ["k"], "k int, v bigint").collect())
    assert got == [(1, 10), (2, 25)]
