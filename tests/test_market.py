"""Market jobs against their reference SQL, and cases small enough to check by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from parcelspark.operators import market
from parcelspark.plans import market as M
from parcelspark.plans.model import keyless_split
from parcelspark.schema import HOME_SALES_SCHEMA

from conftest import assert_same_rows, duckdb_frame, spark_frame, table_folder

CASES = [
    (M.county_price_index, M.COUNTY_PRICE_INDEX_SQL),
    (M.home_value_estimates, M.HOME_VALUE_ESTIMATES_SQL),
    (M.price_outliers, M.PRICE_OUTLIERS_SQL),
    (M.comparable_sales, M.COMPARABLE_SALES_SQL),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, name, job, sql):
    folder = table_folder(name)
    assert_same_rows(spark_frame(job(spark, folder)), duckdb_frame(folder, sql))


def test_index_of_one_home(spark):
    def sale(sale_id, price, month, paon="1"):
        return (sale_id, price, dt.datetime(2020, month, 9), "T", paon, None, "HIGH ST", "AB1 2CD", "X", "Kent")

    # Made-up sales: one home doubles within two months, another is sold once.
    rows = [sale(1, 100, 1), sale(2, 200, 3), sale(3, 500, 2, "2")]
    found = market.county_price_index(spark.createDataFrame(rows, HOME_SALES_SCHEMA)).orderBy("index_month").collect()
    assert [(r.county, r.index_month.month, r.n_pairs) for r in found] == [("KENT", 1, 0), ("KENT", 2, 1), ("KENT", 3, 1)]
    assert [r.price_index for r in found] == pytest.approx([100, 100 * 2**0.5, 200])


def test_random_split_keeps_all_rows(spark, sf01):
    rows = keyless_split(spark, sf01).collect()
    share = sum(r.split == "train" for r in rows) / len(rows)
    assert abs(share - 0.8) <= 2 / len(rows) ** 0.5
    kept = duckdb_frame(sf01, """SELECT price, property_type, county FROM price_paid WHERE price IS NOT NULL
        AND property_type IS NOT NULL AND county IS NOT NULL AND transfer_date IS NOT NULL""")
    assert Counter((r.price, r.property_type, r.county) for r in rows) == Counter(kept.itertuples(index=False, name=None))
