"""Laws and odd inputs: parsing, idempotence, count sums, tie-breaks, empty data."""

from __future__ import annotations

import datetime
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelspark.functions.columns import parse_price, parse_sale_date, train_flag
from parcelspark.operators import cleaning, model, reports
from parcelspark.sources.tables import read_price_paid

_PIECES = st.sampled_from(
    ["2010", "-", "02", "30", "13", "01", " ", "00:00", "12:30", "/", "250000", "£", ",",
     ".00", "abc", "9223372036854775807", "9223372036854775808", "0", "", "1995-01-01",
     "2024-02-29", "2023-02-29", "31/01/2010", " ", "N/A", "\r", "\n", "\t"]
)
_TEXT = st.lists(_PIECES, min_size=0, max_size=4).map("".join)


def _py_price(t):
    if t is None or not re.fullmatch(r"[0-9]+", t, flags=re.ASCII):
        return None
    v = int(t)
    return v if v <= 2**63 - 1 else None


def _py_date(t):
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2})?", t, flags=re.ASCII):
        return None
    try:
        return datetime.date.fromisoformat(t[:10])
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), _TEXT), min_size=1, max_size=300))
def test_parsing_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", parse_price("t").alias("p"), parse_sale_date("t").alias("d")).collect()
    for r in rows:
        assert r.p == _py_price(texts[r.i]), texts[r.i]
        assert r.d == _py_date(texts[r.i]), texts[r.i]


def test_cleaning_and_dedupe_are_idempotent(spark, sf001):
    raw = read_price_paid(spark, sf001)
    once = cleaning.drop_incomplete(raw)
    assert once.count() == cleaning.drop_incomplete(once).count()
    d1 = cleaning.dedupe_records(raw)
    assert sorted(map(str, d1.collect())) == sorted(map(str, cleaning.dedupe_records(d1).collect()))


def test_group_counts_sum_to_clean_rows(spark, sf01):
    clean = cleaning.clean_sales(read_price_paid(spark, sf01))
    n = clean.count()
    assert sum(r.n_sales for r in reports.yearly_trend(clean).collect()) == n
    assert sum(r.n_sales for r in reports.monthly_trend(clean).collect()) == n
    rollup = reports.county_type_rollup(clean).collect()
    for level in ["county_type", "county", "all"]:
        assert sum(r.n_sales for r in rollup if r.level == level) == n


def test_top_counties_breaks_ties_in_binary_order(spark):
    rows = [("b", 1), ("B", 1), ("a", 1), ("a ", 1), ("c", 1), ("c", 1)]
    df = spark.createDataFrame(rows, "county string, price long")
    got = [r.county for r in reports.top_counties(df, n=4).collect()]
    assert got == ["c", "B", "a", "a "]


def test_split_is_stable_for_equal_keys_and_rows_with_odd_keys(spark):
    # Made up for the test: keys with spaces, non-ASCII text and an empty string.
    keys = ["{A}", "{A}", " x", "é", "", "42"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    flags = [r[0] for r in df.select(train_flag("k")).collect()]
    assert flags[0] == flags[1]
    import hashlib
    expected = [hashlib.md5(f"42:{k}".encode()).hexdigest()[:8] < "cccccccc" for k in keys]
    assert flags == expected


def test_fit_fails_clearly_without_training_rows(spark):
    from pyspark.ml.linalg import VectorUDT
    from pyspark.sql.types import DoubleType, StructField, StructType

    schema = StructType([StructField("features", VectorUDT()), StructField("price", DoubleType())])
    empty = spark.createDataFrame([], schema)
    with pytest.raises(ValueError, match="no training rows"):
        model.fit_regression(empty)


def test_stddev_is_null_for_a_single_sale(spark):
    df = spark.createDataFrame(
        [("D", 100), ("S", 5), ("S", 7)], "property_type string, price long"
    )
    got = {r.property_type: r.stddev_price for r in reports.price_statistics(df).collect()}
    assert got["D"] is None and got["S"] == pytest.approx(2 ** 0.5)


def test_price_bands_floor_and_open_band(spark):
    df = spark.createDataFrame([(0,), (49999,), (50000,), (999999,), (1000000,), (8370006727,), (-1,)], "price long")
    got = sorted(tuple(r) for r in reports.price_band_histogram(df).collect())
    assert got == [(-50000, 1), (0, 2), (50000, 1), (950000, 1), (1000000, 2)]


def test_sketch_distinct_towns_within_five_percent(spark, sf01):
    clean = cleaning.clean_sales(read_price_paid(spark, sf01))
    exact = {r.county: r.n_towns for r in reports.distinct_towns_by_county(clean).collect()}
    approx = {r.county: r.n_towns for r in reports.distinct_towns_by_county(clean, exact=False).collect()}
    assert exact.keys() == approx.keys()
    for county, n in exact.items():
        assert abs(approx[county] - n) <= 0.05 * n + 1


def _rank_ok(sorted_prices, value, q):
    """True when ``value`` is a price whose rank span meets q * n within 0.01 * n.

    A value held by the prices at positions first..last (1-based) covers the
    ranks from first - 1 (prices below it) to last (prices at or below it).
    """
    import bisect

    n = len(sorted_prices)
    below = bisect.bisect_left(sorted_prices, value)
    at_or_below = bisect.bisect_right(sorted_prices, value)
    if below == at_or_below:
        return False
    lo, hi = q * n - 0.01 * n, q * n + 0.01 * n
    return below <= hi and at_or_below >= lo


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_medians_and_quantiles_within_rank_error(spark, name):
    import os

    import pandas as pd

    from conftest import table_folder

    folder = table_folder(name)
    pdf = pd.read_parquet(os.path.join(folder, "price_paid.parquet"))
    pdf = pdf.dropna(subset=["price", "property_type", "county", "transfer_date"])
    clean = cleaning.clean_sales(read_price_paid(spark, folder))
    by_county = {c: sorted(g["price"].astype(int)) for c, g in pdf.groupby("county")}
    for r in reports.median_price_by_county(clean).collect():
        assert r.n_sales == len(by_county[r.county])
        assert _rank_ok(by_county[r.county], r.median_price, 0.5), r
    by_year = {y: sorted(g["price"].astype(int)) for y, g in pdf.groupby(pdf["transfer_date"].dt.year)}
    for r in reports.price_quantiles_by_year(clean).collect():
        prices = by_year[r.sale_year]
        assert r.n_sales == len(prices)
        values = [r.p10, r.p25, r.p50, r.p75, r.p90]
        assert values == sorted(values)
        for q, v in zip([0.1, 0.25, 0.5, 0.75, 0.9], values):
            assert _rank_ok(prices, v, q), (r.sale_year, q, v)
