"""Hand-checkable cases: a dirty CSV file, a planted price signal, a hot group."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from parcelspark.functions.columns import parse_price, parse_sale_date
from parcelspark.operators import cleaning, features, model, reports
from parcelspark.operators.requests import resubmitted_requests
from parcelspark.plans.model import fit_study, prepare_study, scored_rows
from parcelspark.session import work_path
from parcelspark.sources.csv_feed import read_sales_csv
from parcelspark.sources.tables import read_price_paid

# Made up for the test: thirteen sales with one defect each from row 4 on.
DIRTY_CSV = """Id,Price,Date,PropertyType,NewBuild,Duration,TownCity,County,Note
1,100000,2020-01-15,D,N,F,Alby,NORTH,plain
2,200000,2020-02-29 00:00,D,Y,F,"Alby, Upper",NORTH,quoted comma and time of day
3,300000,2020-12-31,F,N,L,Bexton,SOUTH,year end
4,400000,2021-01-01,F,N,L,,SOUTH,null town
5,500000,2021-06-30,S,,F,Corley,EAST,null feature
6,3000000000,2021-07-01,S,N,F,Dunmere,WEST,above int32
7,0,2021-08-01,D,N,F,Dunmere,WEST,zero price
8,,2021-03-01,D,N,F,Alby,NORTH,null price
9,150000,,D,N,F,Alby,NORTH,null date
10,150000,2021-03-01,,N,F,Alby,NORTH,null type
11,150000,2021-03-01,D,N,F,Alby,"",empty county
12,abc,2021-03-01,D,N,F,Alby,NORTH,bad price
13,150000,2021-02-30,D,N,F,Alby,NORTH,bad date
"""


@pytest.fixture(scope="module")
def dirty(spark):
    folder = work_path(spark, "dirty-csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "sales.csv"), "w") as fh:
        fh.write(DIRTY_CSV)
    raw = read_sales_csv(spark, folder)
    typed = raw.select(
        F.col("Id").cast("int").alias("id"),
        F.col("Id").alias("transaction_id"),
        parse_price("Price").alias("price"),
        parse_sale_date("Date").alias("transfer_date"),
        F.col("PropertyType").alias("property_type"),
        F.col("NewBuild").alias("old_new"),
        F.col("Duration").alias("duration"),
        F.col("TownCity").alias("town_city"),
        F.col("County").alias("county"),
    )
    return raw, typed


def test_dirty_csv_shape_and_survivors(spark, dirty):
    raw, typed = dirty
    assert raw.count() == 13 and len(raw.columns) == 9
    assert all(t == "string" for _, t in raw.dtypes)
    survivors = sorted(r.id for r in cleaning.clean_sales(typed).collect())
    assert survivors == [1, 2, 3, 4, 5, 6, 7]


def test_dirty_csv_reports(spark, dirty):
    _, typed = dirty
    clean = cleaning.clean_sales(typed)
    yearly = [tuple(r) for r in reports.yearly_trend(clean).collect()]
    assert yearly == [(2020, 3, 200000.0), (2021, 4, 750225000.0)]
    top = [(r.county, r.n_sales) for r in reports.top_counties(clean, 10).collect()]
    assert top == [("NORTH", 2), ("SOUTH", 2), ("WEST", 2), ("EAST", 1)]


def test_dirty_csv_dictionaries_and_features(spark, dirty):
    _, typed = dirty
    clean = cleaning.clean_sales(typed)
    study = prepare_study(clean)
    order = {}
    for r in study.dictionary.collect():
        order.setdefault(r.column_name, []).append((r.label_index, r.label))
    assert [l for _, l in sorted(order["property_type"])] == ["D", "F", "S"]
    assert [l for _, l in sorted(order["old_new"])] == ["N", "Y"]
    assert [l for _, l in sorted(order["county"])] == ["NORTH", "SOUTH", "WEST", "EAST"]
    row5 = features.assemble_features(study.indexer.transform(study.rows)).filter("price = 500000").collect()[0]
    assert list(row5)[1:7] == [2.0, 2.0, 0.0, 3.0, 2021.0, 6.0]


def test_planted_signal_is_recovered(spark, sf01):
    records = read_price_paid(spark, sf01).filter(
        F.col("old_new").isin("Y", "N") & F.col("duration").isin("F", "L")
    )
    planted = records.withColumn(
        "price",
        (F.lit(100000) + 8000 * (F.year("transfer_date") - 1995) + 500 * F.month("transfer_date")
         + F.when(F.col("old_new") == "Y", 30000).otherwise(0)
         - F.when(F.col("duration") == "L", 20000).otherwise(0)).cast("bigint"),
    )
    study = prepare_study(cleaning.clean_sales(planted))
    fitted = fit_study(study)
    reg = model.regression_of(fitted)
    coef = list(reg.coefficients)
    assert coef[0] == pytest.approx(0, abs=0.01)
    assert coef[1] == pytest.approx(30000, abs=0.01)
    assert coef[2] == pytest.approx(-20000, abs=0.01)
    assert coef[3] == pytest.approx(0, abs=0.01)
    assert coef[4] == pytest.approx(8000, abs=0.01)
    assert coef[5] == pytest.approx(500, abs=0.01)
    assert reg.intercept == pytest.approx(100000 - 8000 * 1995, abs=1)
    metrics = {r.split: r for r in model.regression_metrics(scored_rows(fitted, study)).collect()}
    assert metrics["test"].rmse < 0.01


def test_resubmissions_with_a_hot_group(spark):
    # Made up for the test: a third of all requests repeat one property, some keys are null.
    rows = []
    for i in range(300):
        hot = i % 3 == 0
        rows.append((
            i, f"2024-01-01 00:{i // 60:02d}:{i % 60:02d}", "2024-05-01",
            "D" if hot else ("S" if i % 2 else None), "N", "F", "TOWN",
            "HOT COUNTY" if hot else f"C{i % 7}", None if hot else f"P{i % 11}",
        ))
    df = spark.createDataFrame(rows, "request_id long, requested_at string, valuation_date string, property_type string, new_build string, duration string, town_city string, county string, postcode string").select(
        "request_id", F.col("requested_at").cast("timestamp_ntz").alias("requested_at"),
        F.col("valuation_date").cast("date").alias("valuation_date"),
        "property_type", "new_build", "duration", "town_city", "county", "postcode")
    got = {r.request_id: (r.first_request_id, r.n_in_group) for r in resubmitted_requests(df).collect()}
    groups = {}
    for r in rows:
        groups.setdefault(r[2:], []).append(r)
    expected = {}
    for members in groups.values():
        if len(members) > 1:
            first = min(members, key=lambda m: (m[1], m[0]))
            for m in members:
                if m[0] != first[0]:
                    expected[m[0]] = (first[0], len(members))
    assert got == expected
    assert sum(1 for v in got.values() if v[1] == 100) == 99


def test_dirty_csv_with_inferred_types(spark, dirty):
    raw, _ = dirty
    folder = os.path.dirname(raw.inputFiles()[0].replace("file://", ""))
    inferred = read_sales_csv(spark, folder, infer=True)
    types = dict(inferred.dtypes)
    assert types["Id"] == "int"
    assert types["Price"] == "string"  # 'abc' keeps the column as text
    assert inferred.count() == 13


def test_csv_to_saved_model_end_to_end(spark, sf01):
    """Sales written as CSV text, read back, typed, cleaned, studied, saved and reloaded."""
    from parcelspark.operators import model as ops
    from parcelspark.plans.experiment import run_price_study
    from parcelspark.schema import PRICE_PAID_COLUMNS

    records = read_price_paid(spark, sf01)
    folder = work_path(spark, "sales-csv")
    (records.write.option("header", "true").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .csv(folder))
    text = read_sales_csv(spark, folder)
    assert all(t == "string" for _, t in text.dtypes) and text.columns == PRICE_PAID_COLUMNS
    typed = text.select(
        *[
            parse_price(c).alias(c) if c == "price"
            else F.col(c).cast("timestamp_ntz").alias(c) if c in ("transfer_date", "received_at")
            else F.col(c)
            for c in PRICE_PAID_COLUMNS
        ]
    )
    from_csv = run_price_study(spark, typed, work_path(spark, "csv-study"))
    from_parquet = run_price_study(spark, records, work_path(spark, "parquet-study"))
    a = {r.split: r for r in from_csv.metrics.collect()}
    b = {r.split: r for r in from_parquet.metrics.collect()}
    assert a.keys() == b.keys() == {"train", "test"}
    for k in a:
        assert a[k].n_rows == b[k].n_rows
        assert a[k].rmse == pytest.approx(b[k].rmse, rel=1e-9)
    reloaded = ops.load_model(from_csv.model_path)
    study = prepare_study(cleaning.clean_sales(records))
    direct = scored_rows(from_parquet.model, study, "test").select("transaction_id", "price", "prediction")
    again = scored_rows(reloaded, study, "test").select("transaction_id", "price", "prediction")
    assert sorted(direct.collect()) == sorted(again.collect())
