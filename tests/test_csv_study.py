"""The price study from delivered CSV files, and reading files that span several splits."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
import pytest

from parcelspark.operators import cleaning
from parcelspark.plans import experiment
from parcelspark.plans.model import prediction_preview
from parcelspark.schema import FEED_HEADER
from parcelspark.session import work_path
from parcelspark.sources.csv_feed import read_feed_files
from parcelspark.sources.tables import read_price_paid

from conftest import table_folder
from test_comparison import indexes
from test_feed import _expected


def least_squares_metrics(folder: str) -> dict[str, tuple]:
    rows = []
    for _, _, _, record, price, date, _ in _expected(folder):
        if None not in (price, date, record["property_type"], record["county"]):
            rows.append((record["transaction_id"] or "", price, date, *[record[c] for c in ("property_type", "new_build", "tenure", "county")]))
    sales = pd.DataFrame(rows, columns=["transaction_id", "price", "transfer_date", "property_type", "old_new", "duration", "county"])
    sales["transfer_date"] = pd.to_datetime(sales["transfer_date"])
    x, y = indexes(sales, sales), sales["price"].to_numpy(float)
    train = np.array([hashlib.md5(f"42:{t}".encode()).hexdigest()[:8] < "cccccccc" for t in sales["transaction_id"]])
    error = x @ np.linalg.lstsq(x[train], y[train], rcond=None)[0] - y
    found = {}
    for name, part in (("train", train), ("test", ~train)):
        spread = np.sum((y[part] - y[part].mean()) ** 2)
        found[name] = (int(part.sum()), float(np.sqrt(np.mean(error[part] ** 2))), float(1 - np.sum(error[part] ** 2) / spread))
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_study_from_delivered_lines_matches_numpy(spark, name):
    folder = table_folder(name)
    got = {row["split"]: tuple(row)[1:] for row in experiment.csv_price_study(spark, folder).collect()}
    expected = least_squares_metrics(folder)
    assert got.keys() == expected.keys()
    for split, values in expected.items():
        assert got[split] == pytest.approx(values, rel=1e-6, abs=1e-9)


@pytest.fixture(scope="module")
def csv_file(spark, sf001) -> str:
    """Sales under other header names, in another order, as one CSV file."""
    path = work_path(spark, "renamed-csv").removeprefix("file:")
    os.makedirs(path)
    sales = cleaning.clean_sales(read_price_paid(spark, sf001)).toPandas()
    names = {"county": "Area", "price": "Paid", "transfer_date": "Sold on", "property_type": "Kind"}
    names |= {"old_new": "New?", "duration": "Tenure", "transaction_id": "Ref.No"}
    sales["transfer_date"] = sales["transfer_date"].dt.strftime("%Y-%m-%d %H:%M")
    sales[list(names)].rename(columns=names).to_csv(f"{path}/sales.csv", index=False)
    return path, names


def test_one_call_from_a_csv_file_to_the_study(spark, sf001, csv_file):
    path, names = csv_file
    result = experiment.study_from_csv(spark, path, work_path(spark, "named-study"), names)
    direct = {r["split"]: tuple(r)[1:] for r in experiment.sale_price_experiment(spark, sf001).collect()}
    for row in result.metrics.collect():
        assert tuple(row)[1:] == pytest.approx(direct[row["split"]], rel=1e-9)
    assert result.shape.first()["n_columns"] == 7
    preview = spark.read.parquet(result.model_path.replace("/model", "/preview")).collect()
    assert [r["transaction_id"] for r in preview] == [r["transaction_id"] for r in prediction_preview(spark, sf001).collect()]


def test_header_names_must_exist_and_cover_the_study(spark, csv_file):
    path, names = csv_file
    with pytest.raises(ValueError, match="Absent"):
        experiment.study_from_csv(spark, path, "unused", names | {"county": "Absent"})
    with pytest.raises(ValueError, match="duration"):
        experiment.study_from_csv(spark, path, "unused", {k: v for k, v in names.items() if k != "duration"})


def test_missing_and_unknown_labels_fail_on_request(spark, sf001):
    records = read_price_paid(spark, sf001)
    with pytest.raises(ValueError, match="duration|old_new"):
        experiment.run_price_study(spark, records, work_path(spark, "strict"), unknown_labels="error")
    complete = records.where("old_new IS NOT NULL AND duration IS NOT NULL")
    strict = experiment.run_price_study(spark, complete, work_path(spark, "strict"), unknown_labels="error")
    # Made up for the test: a county that no sale has.
    unknown = experiment.prepare_study(cleaning.clean_sales(complete)).rows.limit(1).selectExpr("* EXCEPT (county)", "'NOWHERE' AS county")
    with pytest.raises(Exception, match="NOWHERE|[Uu]nseen"):
        strict.model.transform(unknown).collect()


def test_a_file_over_several_splits_keeps_its_line_numbers(spark):
    folder = work_path(spark, "split-files").removeprefix("file:")
    os.makedirs(folder)
    lines = {name: [FEED_HEADER, *[f"{name}-{i}," + "é" * (i * 7 % 90) for i in range(n)]] for name, n in (("a.csv", 9000), ("b.csv", 10), ("c.csv", 3000))}
    for name, text in lines.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write("\r\n".join(text) if name == "c.csv" else "\n".join(text) + "\n")
    open(f"{folder}/empty.csv", "w").close()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        read = read_feed_files(spark, folder)
        n_splits = spark.read.text(folder).rdd.getNumPartitions()
        got = {(r.file_name, r.line_no): r.line for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert n_splits > 10
    assert got == {(name, i): line for name, text in lines.items() for i, line in enumerate(text, 1)}
