"""Exact quantiles against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from parcelspark.operators import quantiles

WANTED = {"low": 0.05, "middle": 0.5, "high": 0.95, "top": 1.0}


@pytest.mark.parametrize("parts", [4096, 3])
def test_quantiles_equal_numpy(spark, monkeypatch, parts):
    monkeypatch.setattr(quantiles, "PARTS", parts)
    draw = np.random.default_rng(parts)
    groups = {
        "prices": np.exp(draw.normal(12, 1, 1000 if parts > 3 else 40)),
        "ties": draw.integers(0, 4, 301) * 0.1,
        "far apart": np.array([-1e300, 1e-300, 2e-300, 3.0, 1e300]) if parts > 3 else np.array([1.0, 2.0]),
        "equal": np.full(7, -2.5),
        "single": np.array([4.0]),
        "two": np.array([1.0, 2.0]),
    }
    rows = [(name, "x", float(v)) for name, values in groups.items() for v in values]
    rows += [("ties", "x", None), (None, "x", 1.0), ("nothing", "x", None)]
    frame = spark.createDataFrame(rows, "name string, kind string, value double").repartition(3)
    got = {row["name"]: row for row in quantiles.exact_quantiles(frame, ["name", "kind"], "value", WANTED).collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        assert got[name]["n"] == len(values)
        for column, p in WANTED.items():
            assert got[name][column] == pytest.approx(np.quantile(values, p), rel=1e-12), (name, column)


def test_quantiles_of_a_whole_table(spark):
    got = quantiles.exact_quantiles(spark.range(1001), [], "id", {"p": 0.25}).collect()
    assert [tuple(row) for row in got] == [(1001, 250.0)]
    assert quantiles.exact_quantiles(spark.range(0), [], "id", {"p": 0.25}).collect() == []
