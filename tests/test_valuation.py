"""Prediction intervals of valuation requests against numpy."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pandas as pd
import pytest

from parcelspark.operators.requests import prediction_intervals
from parcelspark.plans import experiment, model, requests
from parcelspark.session import work_path
from parcelspark.sources.tables import read_price_paid

from conftest import table_folder


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_intervals_match_numpy(spark, name):
    folder = table_folder(name)
    test = model.predict_prices(spark, folder).toPandas()
    sales = pd.read_parquet(os.path.join(folder, "price_paid.parquet"))
    sales = sales.dropna(subset=["price", "property_type", "county", "transfer_date"])
    # Rows of one transaction may differ in county or type, so peers are found from the raw rows.
    ids = set(test["transaction_id"])
    sales = sales[sales["transaction_id"].isin(ids)].reset_index(drop=True)
    estimates = {r.request_id: r.prediction for r in requests.valuation_scoring(spark, folder).collect()}
    fitted = {r["term"]: r["coefficient"] for r in model.fit_price_model(spark, folder).collect()}
    labels = {(r[0], r[1]): r[2] for r in model.category_dictionary(spark, folder).collect()}
    prediction = np.full(len(sales), fitted["intercept"])
    for column, term in zip(["property_type", "old_new", "duration", "county"], list(fitted)[1:5]):
        size = sum(c == column for c, _ in labels)
        prediction += fitted[term] * np.array([labels.get((column, v), size) for v in sales[column]], float)
    prediction += fitted["sale_year"] * sales["transfer_date"].dt.year + fitted["sale_month"] * sales["transfer_date"].dt.month
    residual = sales["price"] - prediction
    groups = {key: values.to_numpy() for key, values in residual.groupby([sales["county"], sales["property_type"]])}
    asked = pd.read_parquet(os.path.join(folder, "valuation_requests.parquet")).set_index("request_id")
    got = requests.valuation_confidence(spark, folder).collect()
    assert len(got) == len(asked)
    for row in got:
        own = groups.get((asked.at[row.request_id, "county"], asked.at[row.request_id, "property_type"]), [])
        own = own if len(own) >= 20 else residual.to_numpy()
        assert row.n_residuals == len(own)
        estimate = estimates[row.request_id]
        if estimate is None:
            assert row.prediction is None and row.lower_bound is None and row.upper_bound is None
            continue
        assert row.prediction == pytest.approx(estimate, rel=1e-9)
        assert row.lower_bound == pytest.approx(estimate + np.quantile(own, 0.05), rel=1e-6, abs=0.01)
        assert row.upper_bound == pytest.approx(estimate + np.quantile(own, 0.95), rel=1e-6, abs=0.01)


def test_intervals_without_held_out_sales(spark):
    scored = spark.createDataFrame([(1, None, "D", 5.0)], "request_id long, county string, property_type string, prediction double")
    none = spark.createDataFrame([], "county string, property_type string, residual double")
    assert [tuple(r) for r in prediction_intervals(scored, none).collect()] == [(1, 5.0, 0, None, None)]


def test_scoring_with_a_saved_model_reads_no_sales(spark, sf001):
    path = work_path(spark, "given-model")
    experiment.fit_and_save_model(read_price_paid(spark, sf001), path)
    folder = work_path(spark, "requests-only").removeprefix("file:")
    os.makedirs(folder)
    shutil.copy(os.path.join(sf001, "valuation_requests.parquet"), folder)
    got = {r.request_id: r.prediction for r in requests.valuation_scoring(spark, folder, path).collect()}
    assert got == pytest.approx({r.request_id: r.prediction for r in requests.valuation_scoring(spark, sf001).collect()})
