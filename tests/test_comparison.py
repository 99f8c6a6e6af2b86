"""Model comparison against numpy least squares."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pandas as pd
import pytest

from parcelspark.operators import model
from parcelspark.plans import comparison
from parcelspark.session import work_path
from parcelspark.sources.tables import read_price_paid

from conftest import table_folder

LABELS = ["property_type", "old_new", "duration", "county"]


def clean_rows(folder: str) -> pd.DataFrame:
    sales = pd.read_parquet(os.path.join(folder, "price_paid.parquet"))
    sales = sales.dropna(subset=["price", "property_type", "county", "transfer_date"])
    return sales[sales["price"] > 0].reset_index(drop=True)


def is_training(sales: pd.DataFrame) -> np.ndarray:
    return np.array([hashlib.md5(f"42:{t}".encode()).hexdigest()[:8] < "cccccccc" for t in sales["transaction_id"]])


def indexes(sales: pd.DataFrame, learned: pd.DataFrame) -> np.ndarray:
    """Intercept, the four label indexes as learned, year and month."""
    columns = [np.ones(len(sales))]
    for column in LABELS:
        counts = learned[column].dropna().value_counts()
        ranked = sorted(counts.index, key=lambda label: (-counts[label], label.encode()))
        columns.append(sales[column].map({label: i for i, label in enumerate(ranked)}).astype(float).fillna(len(ranked)))
    return np.column_stack([*columns, sales["transfer_date"].dt.year, sales["transfer_date"].dt.month]).astype(float)


def brute_force(sales: pd.DataFrame) -> dict[str, tuple]:
    train, price = is_training(sales), sales["price"].to_numpy(float)
    tidy = sales[LABELS].apply(lambda column: column.str.upper().str.strip(" ")).fillna("(null)")
    used = ~train & np.all([tidy[c].isin(set(tidy[c][train])) for c in LABELS], axis=0)
    x = indexes(sales, sales)
    one_hot = [(tidy[c] == label).to_numpy(float) for c in LABELS for label in sorted(set(tidy[c][train]))]
    by_label = np.column_stack([np.ones(len(sales)), x[:, 5] - 2010, x[:, 6], *one_hot])
    fit = lambda a, y: a[used] @ np.linalg.lstsq(a[train], y[train], rcond=None)[0]
    found = {
        "mean": np.full(used.sum(), price[train].mean()),
        "indexed": fit(x, price),
        "categories": np.exp(fit(by_label, np.log(price))),
    }
    error = {name: predicted - price[used] for name, predicted in found.items()}
    pct = {name: float(np.median(100 * np.abs(e) / price[used])) for name, e in error.items()}
    best = min(pct, key=lambda name: (pct[name], name))
    return {n: (int(used.sum()), float(np.sqrt(np.mean(e**2))), pct[n], n == best) for n, e in error.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_comparison_matches_numpy(spark, name):
    folder = table_folder(name)
    expected = brute_force(clean_rows(folder))
    got = {row["model"]: tuple(row)[1:] for row in comparison.price_model_comparison(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, rel=1e-6)


def planted(spark, sf01: str):
    """Made up for the test: each county has a price level that has nothing to do with its size."""
    sales = clean_rows(sf01).head(4000)
    level = {c: 1 + int(hashlib.md5(c.strip().upper().encode()).hexdigest()[:4], 16) % 50 for c in set(sales["county"])}
    sales["price"] = sales["county"].map(level) * 20_000 + (sales.index % 7) * 100
    schema = read_price_paid(spark, sf01).schema
    return spark.createDataFrame(sales, schema=schema), sales


def test_label_effects_win_where_they_exist_and_the_winner_is_saved(spark, sf01):
    records, sales = planted(spark, sf01)
    path = work_path(spark, "winner")
    got = {row["model"]: row for row in comparison.compare_price_models(records, path).collect()}
    assert [name for name, row in got.items() if row["is_best"]] == ["categories"]
    assert got["categories"]["median_pct_error"] < 1 < 20 < got["indexed"]["median_pct_error"]
    scored = model.load_model(path).transform(records).select("price", "prediction").toPandas()
    assert len(scored) == len(sales)
    assert np.median(np.abs(scored["prediction"] / scored["price"] - 1)) < 0.01


def test_no_held_out_sales_give_no_rows(spark, sf01):
    records, sales = planted(spark, sf01)
    only = sales["transaction_id"][is_training(sales)].iloc[:50].tolist()
    few = records.where(records["transaction_id"].isin(only))
    assert comparison.compare_price_models(few, work_path(spark, "none")).collect() == []


def separate_fits(sales: pd.DataFrame) -> dict[int, tuple]:
    """A fit of its own for every year, on all earlier rows."""
    year, price = sales["transfer_date"].dt.year.to_numpy(), sales["price"].to_numpy(float)
    found = {}
    for y in sorted(set(year))[1:]:
        before, now = year < y, year == y
        x = indexes(sales, sales[before])
        constant = x[before].std(axis=0) == 0
        constant[0] = False
        x[:, constant] = 0
        error = x[now] @ np.linalg.lstsq(x[before], price[before], rcond=None)[0] - price[now]
        above = price[now] > 0
        pct = np.median(100 * np.abs(error[above]) / price[now][above]) if above.any() else None
        found[int(y)] = (int(before.sum()), int(now.sum()), float(np.sqrt(np.mean(error**2))), pct)
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_forward_test_equals_separate_fits(spark, name):
    folder = table_folder(name)
    sales = pd.read_parquet(os.path.join(folder, "price_paid.parquet"))
    expected = separate_fits(sales.dropna(subset=["price", "property_type", "county", "transfer_date"]))
    got = {row["sale_year"]: tuple(row)[1:] for row in comparison.price_model_forward_test(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for year, values in expected.items():
        assert got[year] == pytest.approx(values, rel=1e-6), year
