"""Dictionaries, split, least-squares fit and metrics of the price model."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelspark.operators import features, model, summaries
from parcelspark.plans import model as M
from parcelspark.plans.register import register_merge, register_price_model

from conftest import assert_same_rows, duckdb_frame, spark_frame, table_folder

SQL_CASES = [
    (M.category_dictionary, M.CATEGORY_DICTIONARY_SQL),
    (M.encode_categories, M.ENCODE_CATEGORIES_SQL),
    (M.assemble_features, M.ASSEMBLE_FEATURES_SQL),
    (M.train_test_split, M.TRAIN_TEST_SPLIT_SQL),
    (M.labelled_examples_export, M.LABELLED_EXAMPLES_EXPORT_SQL),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference_sql(spark, name, job, sql):
    folder = table_folder(name)
    assert_same_rows(spark_frame(job(spark, folder)), duckdb_frame(folder, sql))


def _least_squares(spark, folder):
    """Brute force: solve the least-squares problem in numpy on collected rows."""
    sql = M.ASSEMBLE_FEATURES_SQL.replace(
        "SELECT c.transaction_id,",
        "SELECT c.transaction_id, CASE WHEN substr(md5('42:' || c.transaction_id), 1, 8) "
        "< 'cccccccc' THEN 'train' ELSE 'test' END AS split,",
    )
    ex = duckdb_frame(folder, sql)
    split = ex[["split"]]
    train = ex[split["split"].values == "train"]
    cols = ["property_type_index", "new_build_index", "tenure_index", "county_index", "sale_year", "sale_month"]
    x = np.column_stack([np.ones(len(train))] + [train[c].astype(float).values for c in cols])
    y = train["price"].astype(float).values
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    return beta, ex, split, cols


def test_fit_matches_numpy_least_squares(spark, sf01):
    beta, *_ = _least_squares(spark, sf01)
    got = {r["term"]: r["coefficient"] for r in M.fit_price_model(spark, sf01).collect()}
    assert list(got) == [
        "intercept", "property_type_index", "new_build_index", "tenure_index",
        "county_index", "sale_year", "sale_month",
    ]
    values = np.array(list(got.values()))
    assert np.allclose(values[1:], beta[1:], rtol=1e-6, atol=1e-3)
    assert abs(values[0] - beta[0]) < 1e-3 * max(1.0, abs(beta[0]))


def test_metrics_match_brute_force(spark, sf01):
    beta, ex, split, cols = _least_squares(spark, sf01)
    x = np.column_stack([np.ones(len(ex))] + [ex[c].astype(float).values for c in cols])
    pred = x @ beta
    y = ex["price"].astype(float).values
    got = {r["split"]: r for r in M.regression_metrics(spark, sf01).collect()}
    for name in ["train", "test"]:
        m = split["split"].values == name
        err = pred[m] - y[m]
        rmse = np.sqrt(np.mean(err**2))
        r2 = 1 - np.sum(err**2) / np.sum((y[m] - y[m].mean()) ** 2)
        assert got[name]["n_rows"] == m.sum()
        assert got[name]["rmse"] == pytest.approx(rmse, rel=1e-6)
        assert got[name]["r2"] == pytest.approx(r2, rel=1e-6, abs=1e-9)


def test_six_point_fixture(spark):
    """Slope 1.4, intercept 0.9, training R-squared 0.7 and test RMSE 1.0."""
    rows = [(0.0, 1.0, "train"), (1.0, 3.0, "train"), (2.0, 2.0, "train"), (3.0, 6.0, "train"),
            (4.0, 7.5, "test"), (5.0, 6.9, "test")]
    df = spark.createDataFrame(rows, "x double, price double, split string")
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    assembled = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    reg = LinearRegression(solver="normal", labelCol="price").fit(assembled.filter("split = 'train'"))
    assert reg.coefficients[0] == pytest.approx(1.4)
    assert reg.intercept == pytest.approx(0.9)
    metrics = {r["split"]: r for r in model.regression_metrics(reg.transform(assembled)).collect()}
    assert metrics["train"]["r2"] == pytest.approx(0.7)
    assert metrics["test"]["rmse"] == pytest.approx(1.0)
    assert metrics["test"]["r2"] == pytest.approx(-10.11, abs=0.01)


def test_constant_label_gives_null_r2(spark):
    df = spark.createDataFrame([(1.0, 5.0, "test"), (2.0, 5.0, "test")], "prediction double, price double, split string")
    row = model.regression_metrics(df).collect()[0]
    assert row["r2"] is None and row["rmse"] == pytest.approx(np.sqrt((16 + 9) / 2))


def test_split_ignores_partitioning(spark, sf01):
    a = M.train_test_split(spark, sf01)
    b = a.repartition(7, "split")
    assert sorted(a.collect()) == sorted(b.collect())


def test_saved_model_scores_like_fitted(spark, sf01):
    direct = {(r[0], r[1]): r[2] for r in M.predict_prices(spark, sf01).collect()}
    reloaded = {(r[0], r[1]): r[2] for r in M.saved_model_scoring(spark, sf01).collect()}
    assert direct.keys() == reloaded.keys()
    for k, v in direct.items():
        assert reloaded[k] == pytest.approx(v, rel=1e-12)


def test_preview_is_top_twenty(spark, sf01):
    preview = [tuple(r) for r in M.prediction_preview(spark, sf01).collect()]
    full = sorted(tuple(r) for r in M.predict_prices(spark, sf01).collect())
    assert preview == full[:20]


def test_dictionary_tie_break_binary(spark):
    rows = [("a", 1), ("Z", 2), ("b", 3), ("b", 4)]
    df = spark.createDataFrame(rows, "property_type string, n int").withColumns(
        {"old_new": F.lit("N"), "duration": F.lit("F"), "county": F.lit("C")}
    )
    d = {(r[0], r[1]): r[2] for r in features.category_dictionary(df).collect()}
    assert d[("property_type", "b")] == 0.0
    assert d[("property_type", "Z")] == 1.0
    assert d[("property_type", "a")] == 2.0


def test_saved_model_keeps_the_learned_dictionary(spark, sf01):
    """Exact round trip: dictionary learned -> saved with the model -> reloaded."""
    from parcelspark.operators import cleaning
    from parcelspark.session import work_path
    from parcelspark.sources.tables import read_price_paid

    study = M.prepare_study(cleaning.clean_sales(read_price_paid(spark, sf01)))
    fitted = M.fit_study(study)
    path = work_path(spark, "dictionary-round-trip")
    model.save_model(fitted, path)
    encoder_stages = model.load_model(path).stages[:4]
    from pyspark.ml import PipelineModel

    reloaded = features.dictionary_frame(spark, PipelineModel(stages=encoder_stages))
    learned = sorted(tuple(r) for r in study.dictionary.collect())
    assert sorted(tuple(r) for r in reloaded.collect()) == learned


def test_metrics_agree_with_mllib_evaluator(spark, sf01):
    from pyspark.ml.evaluation import RegressionEvaluator

    from parcelspark.operators import cleaning
    from parcelspark.sources.tables import read_price_paid

    study = M.prepare_study(cleaning.clean_sales(read_price_paid(spark, sf01)))
    fitted = M.fit_study(study)
    scored = M.scored_rows(fitted, study)
    ours = {r.split: r for r in model.regression_metrics(scored).collect()}
    from_cells = {r.split: r for r in summaries.metrics_of_cells(M.scored_cells(fitted, study)).collect()}
    for split in ["train", "test"]:
        rows = scored.filter(F.col("split") == split).withColumn("price", F.col("price").cast("double"))
        for metric in ["rmse", "r2"]:
            value = RegressionEvaluator(labelCol="price", metricName=metric).evaluate(rows)
            assert ours[split][metric] == pytest.approx(value, rel=1e-9, abs=1e-12)
            assert from_cells[split][metric] == pytest.approx(value, rel=1e-9, abs=1e-12)


def test_fit_accepts_mllib_parameters(spark):
    from pyspark.ml.feature import VectorAssembler

    rows = [(0.0, 1.0), (1.0, 3.0), (2.0, 2.0), (3.0, 6.0)]
    df = spark.createDataFrame(rows, "x double, price double")
    assembled = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    ols = model.fit_regression(assembled)
    ridge = model.fit_regression(assembled, regParam=1.0)
    assert ols.coefficients[0] == pytest.approx(1.4)
    assert 0 < ridge.coefficients[0] < 1.4


@pytest.mark.parametrize("by", ["county", "sale_year"])
def test_errors_by_group_match_brute_force(spark, sf01, by):
    sales = pd.read_parquet(os.path.join(sf01, "price_paid.parquet"))
    sales = sales.dropna(subset=["price", "property_type", "county", "transfer_date"])
    sales["sale_year"] = sales["transfer_date"].dt.year
    group = sales.drop_duplicates("transaction_id").set_index("transaction_id")[by]
    found = M.predict_prices(spark, sf01).toPandas()
    error = (found["prediction"] - found["price"]).groupby(found["transaction_id"].map(group))
    job = M.residuals_by_county if by == "county" else M.prediction_error_by_year
    got = {r[by]: r for r in job(spark, sf01).collect()}
    assert set(got) == set(error.groups)
    for key, errors in error:
        assert got[key]["n_rows"] == len(errors)
        assert got[key]["mean_error"] == pytest.approx(errors.mean(), rel=1e-6, abs=1e-3)
        assert got[key]["rmse"] == pytest.approx(np.sqrt((errors**2).mean()), rel=1e-6)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_model_over_the_register_matches_least_squares(spark, name):
    folder = table_folder(name)
    live = register_merge(spark, folder).toPandas().dropna(subset=["price", "property_type", "county", "transfer_date"])
    columns = [np.ones(len(live))]
    for column in ["property_type", "old_new", "duration", "county"]:
        counts = live[column].dropna().value_counts()
        labels = sorted(counts.index, key=lambda label: (-counts[label], label.encode()))
        columns.append(live[column].map({label: i for i, label in enumerate(labels)}).fillna(len(labels)))
    x = np.column_stack([*columns, live["transfer_date"].dt.year, live["transfer_date"].dt.month]).astype(float)
    y = live["price"].to_numpy(float)
    train = np.array([hashlib.md5(f"42:{t}".encode()).hexdigest()[:8] < "cccccccc" for t in live["transaction_id"]])
    beta = np.linalg.lstsq(x[train], y[train], rcond=None)[0]
    got = {r["split"]: r for r in register_price_model(spark, folder).collect()}
    for split, rows in [("train", train), ("test", ~train)]:
        assert got[split]["n_rows"] == rows.sum()
        assert got[split]["rmse"] == pytest.approx(np.sqrt(np.mean((x[rows] @ beta - y[rows]) ** 2)), rel=1e-6)
