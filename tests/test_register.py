"""The register of sales, change audit, valuation requests and the full study."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import Window
from pyspark.sql import functions as F

from parcelspark.operators import register
from parcelspark.plans import experiment as E
from parcelspark.plans import model as M
from parcelspark.plans import register as G
from parcelspark.plans import requests as Q
from parcelspark.schema import PRICE_PAID_SCHEMA
from parcelspark.session import work_path
from parcelspark.sources.tables import read_price_paid

from conftest import assert_same_rows, duckdb_frame, spark_frame, table_folder

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", FOLDERS)
@pytest.mark.parametrize(
    "job,sql",
    [
        (G.register_merge, G.REGISTER_MERGE_SQL),
        (G.register_yearly_trend, G.REGISTER_YEARLY_TREND_SQL),
        (G.published_trend_history, G.PUBLISHED_TREND_HISTORY_SQL),
        (Q.resubmitted_requests, Q.RESUBMITTED_REQUESTS_SQL),
        (Q.unseen_category_requests, Q.UNSEEN_CATEGORY_REQUESTS_SQL),
    ],
    ids=["register_merge", "register_yearly_trend", "published_trend_history", "resubmitted", "unseen"],
)
def test_matches_reference_sql(spark, name, job, sql):
    folder = table_folder(name)
    assert_same_rows(spark_frame(job(spark, folder)), duckdb_frame(folder, sql))


def test_upsert_in_batches_equals_whole(spark):
    folder = table_folder("odd")
    records = read_price_paid(spark, folder)
    whole = sorted(tuple(r) for r in register.register_merge(records).collect())
    # three batches by publication time, applied out of order, one replayed
    cuts = records.withColumn("b", F.ntile(3).over(Window.orderBy("received_at")))
    path = work_path(spark, "register-test")
    for b in [2, 1, 3, 2]:
        register.upsert_register(spark, cuts.filter(F.col("b") == b).drop("b"), path)
    merged = sorted(tuple(r) for r in register.read_register(spark, path).collect())
    assert merged == whole


def test_price_corrections_brute_force(spark):
    folder = table_folder("odd")
    pdf = pd.read_parquet(os.path.join(folder, "price_paid.parquet")).drop_duplicates()
    # Only transactions with a change record can have a correction.
    changed = pdf.loc[pdf.record_status == "C", "transaction_id"]
    expected = set()
    for tid, g in pdf[pdf.transaction_id.isin(changed)].groupby("transaction_id"):
        for r in g[g.record_status == "C"].itertuples():
            prior = g[(g.received_at < r.received_at) & g.record_status.isin(["A", "C"])]
            if len(prior):
                last = prior[prior.received_at == prior.received_at.max()]
                olds = {(None if pd.isna(p.price) else int(p.price), p.property_type, p.duration) for p in last.itertuples()}
            else:
                olds = {(None, None, None)}
            expected.add((tid, r.received_at.to_pydatetime(), frozenset(olds),
                          None if pd.isna(r.price) else int(r.price), r.property_type, r.duration))
    got = G.price_corrections(spark, folder).collect()
    assert len(got) == len(expected)
    index = {(e[0], e[1], e[3], e[4], e[5]): e[2] for e in expected}
    for row in got:
        key = (row.transaction_id, row.received_at, row.new_price, row.new_property_type, row.new_duration)
        assert key in index
        assert (row.old_price, row.old_property_type, row.old_duration) in index[key]


def test_changes_that_differ_in_another_column_are_kept_apart(spark):
    # Made up for the test: two change records of one time that differ only in street.
    rows = spark.read.schema(PRICE_PAID_SCHEMA).parquet(os.path.join(table_folder("odd"), "price_paid.parquet"))
    change = rows.filter("record_status = 'C'").limit(1)
    other = change.withColumn("street", F.lit("ANOTHER STREET"))
    assert register.price_corrections(change.union(other).union(change)).count() == 2


def test_study_and_valuation(spark, sf01):
    out = work_path(spark, "study-test")
    result = E.run_price_study(spark, read_price_paid(spark, sf01), out)
    metrics = {r["split"]: r for r in result.metrics.collect()}
    direct = {r["split"]: r for r in M.regression_metrics(spark, sf01).collect()}
    for k in ["train", "test"]:
        assert metrics[k]["n_rows"] == direct[k]["n_rows"]
        assert metrics[k]["rmse"] == pytest.approx(direct[k]["rmse"], rel=1e-9)
    assert spark.read.parquet(f"{out}/preview").count() == 20
    shape = result.shape.collect()[0]
    assert shape.n_columns == 17

    # score requests by hand from coefficients and dictionaries
    coef = {r["term"]: r["coefficient"] for r in M.fit_price_model(spark, sf01).collect()}
    dictionary = {(r[0], r[1]): r[2] for r in M.category_dictionary(spark, sf01).collect()}
    sizes = {}
    for (c, _), _ in dictionary.items():
        sizes[c] = sizes.get(c, 0) + 1
    requests = pd.read_parquet(os.path.join(sf01, "valuation_requests.parquet"))
    scored = {r[0]: r[1] for r in Q.score_requests(spark, spark.read.parquet(os.path.join(sf01, "valuation_requests.parquet")), result.model_path).collect()}
    assert len(scored) == len(requests)
    for r in requests.itertuples():
        if pd.isna(r.valuation_date):
            assert scored[r.request_id] is None
            continue

        def idx(col, value):
            if value is None or (isinstance(value, float) and pd.isna(value)):
                return sizes[col]
            return dictionary.get((col, value), sizes[col])

        x = [idx("property_type", r.property_type), idx("old_new", r.new_build),
             idx("duration", r.duration), idx("county", r.county),
             r.valuation_date.year, r.valuation_date.month]
        names = ["property_type_index", "new_build_index", "tenure_index", "county_index", "sale_year", "sale_month"]
        expect = coef["intercept"] + sum(coef[n] * v for n, v in zip(names, x))
        assert scored[r.request_id] == pytest.approx(expect, rel=1e-9, abs=1e-3)


def test_register_rules_on_odd_records(spark):
    # Made up for the test: six transactions exercising ties, repeats and deletes.
    import datetime

    def rec(tid, price, status, hour):
        at = datetime.datetime(2024, 1, 1, hour)
        return (tid, price, datetime.datetime(2023, 12, 1), "P1", "D", "N", "F", None, None,
                "ST", None, "TOWN", "DIST", "COUNTY", "A", status, at)

    from parcelspark.schema import PRICE_PAID_SCHEMA

    rows = (
        [rec("t1", 100, "A", 10), rec("t1", 150, "C", 11), rec("t1", 150, "D", 11)]
        + [rec("t2", 200, "A", 10)] * 50
        + [rec("t3", 300, "A", 10), rec("t3", 350, "C", 12), rec("t3", 350, "C", 12)]
        + [rec("t4", 400, "D", 9), rec("t4", 410, "A", 10)]
        + [rec("t5", 520, "A", 10), rec("t5", 510, "A", 10)]
        + [rec("t6", None, "A", 10)]
    )
    records = spark.createDataFrame(rows, PRICE_PAID_SCHEMA)
    live = {r.transaction_id: r.price for r in register.register_merge(records).collect()}
    assert live == {"t2": 200, "t3": 350, "t4": 410, "t5": 510, "t6": None}

    path = work_path(spark, "register-odd")
    later = spark.createDataFrame([rec("t1", 100, "A", 10), rec("t3", 300, "A", 10)], PRICE_PAID_SCHEMA)
    register.upsert_register(spark, records, path)
    register.upsert_register(spark, later, path)  # older records arrive late
    again = {r.transaction_id: r.price for r in register.read_register(spark, path).collect()}
    assert again == live


def test_interrupted_merge_and_compaction_lose_nothing(spark, sf001):
    records = read_price_paid(spark, sf001)
    whole = sorted(map(str, register.register_merge(records).collect()))
    older, newer = records.filter("year(received_at) < 2010"), records.filter("year(received_at) >= 2010")
    path = work_path(spark, "register-interrupted")
    register.upsert_register(spark, older, path)
    before = set(os.listdir(path.removeprefix("file:")))
    # As if the merge had died after publishing a part of its files, and then ran again.
    register.upsert_register(spark, newer.filter("price % 3 = 0"), path)
    register.upsert_register(spark, newer, path)
    assert before - {"_SUCCESS"} <= set(os.listdir(path.removeprefix("file:")))
    assert sorted(map(str, register.read_register(spark, path).collect())) == whole

    register.compact_register(spark, path, f"{path}-compact")
    assert sorted(map(str, register.read_register(spark, f"{path}-compact").collect())) == whole
    stored = spark.read.parquet(f"{path}-compact")
    assert stored.count() == stored.select("transaction_id").distinct().count()
    with pytest.raises(AnalysisException):
        register.compact_register(spark, path, f"{path}-compact")


def test_yearly_trend_reads_only_what_it_needs(spark, sf001):
    plan = G.register_yearly_trend(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "price" in plan and "street" not in plan and "paon" not in plan


def test_study_reports_equal_the_report_jobs(spark):
    from parcelspark.plans import reports as R

    folder = table_folder("odd")
    out = work_path(spark, "study-reports")
    E.run_price_study(spark, read_price_paid(spark, folder), out)
    for name, job in [("yearly_trend", R.yearly_trend), ("county_summary", R.county_summary)]:
        written = sorted(map(str, spark.read.parquet(f"{out}/{name}").collect()))
        assert written == sorted(map(str, job(spark, folder).collect()))
    preview = spark.read.parquet(f"{out}/preview").collect()
    assert [tuple(r) for r in preview] == [tuple(r) for r in M.prediction_preview(spark, folder).collect()]


def test_trend_history_follows_a_sale_through_its_records(spark):
    # Made up for the test: a sale is added, corrected to another year, deleted and restored.
    import datetime

    def rec(tid, price, year, status, *at):
        return (tid, price, datetime.datetime(year, 6, 1), "P1", "D", "N", "F", None, None, "ST", None, "TOWN", "DIST",
                "COUNTY", "A", status, datetime.datetime(*at))

    rows = [rec("t1", 100, 2019, "A", 2020, 1, 31, 23), rec("t1", 300, 2018, "C", 2020, 3, 1), rec("t1", 300, 2018, "D", 2020, 4, 5),
            rec("t1", 500, 2018, "A", 2020, 6, 1), rec("t2", 200, 2018, "A", 2020, 3, 9), rec("t3", None, 2018, "A", 2020, 7, 1)]
    history = register.trend_history(spark.createDataFrame(rows * 3, PRICE_PAID_SCHEMA)).collect()
    assert sorted((r[0].month, *r[1:]) for r in history) == [
        (1, 2019, 1, 100.0), (2, 2019, 1, 100.0), (3, 2018, 2, 250.0), (4, 2018, 1, 200.0), (5, 2018, 1, 200.0),
        (6, 2018, 2, 350.0), (7, 2018, 2, 350.0)]
    assert register.trend_history(spark.createDataFrame([], PRICE_PAID_SCHEMA)).collect() == []
