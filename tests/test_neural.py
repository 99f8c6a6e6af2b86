"""The neural price model: its gradient, its accuracy on held-out sales, and its saved form."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelspark.operators import cleaning, model, neural
from parcelspark.plans import comparison
from parcelspark.plans.model import prepare_study
from parcelspark.session import work_path
from parcelspark.sources.tables import read_price_paid


def test_gradient_equals_finite_differences():
    draw = np.random.default_rng(1)
    layers = neural.Layers.start(labels=6, units=3, seed=2)
    labels, calendar = draw.integers(0, 6, (9, 4)), np.column_stack([draw.normal(size=(9, 2)), np.ones(9)])
    target, weight = draw.normal(size=9), draw.integers(1, 5, 9).astype(float)

    def half_loss(flat: np.ndarray) -> float:
        at = neural.Layers.of(flat, 3)
        active = np.maximum(at.hidden[labels].sum(axis=1) + calendar @ at.hidden[-3:], 0)
        return float((weight * (active @ at.output[:-1] + at.output[-1] - target) ** 2).sum() / weight.sum() / 2)

    flat = layers.flat()
    steps = np.eye(len(flat)) * 1e-6
    expected = [(half_loss(flat + step) - half_loss(flat - step)) / 2e-6 for step in steps]
    assert layers.gradient(labels, calendar, target, weight) == pytest.approx(expected, abs=1e-6)


def median_error(priced) -> float:
    return float((100 * (priced["prediction"] / priced["price"] - 1).abs()).median())


def test_network_is_as_good_as_label_effects_and_can_be_reloaded(spark, sf01):
    records, path = read_price_paid(spark, sf01), work_path(spark, "network")
    priced = comparison.predict_with_network(records, path).toPandas()
    others = {row["model"]: row for row in comparison.price_model_comparison(spark, sf01).collect()}
    assert len(priced) >= others["categories"]["n_rows"] and not priced["prediction"].isna().any()
    assert median_error(priced) <= 1.1 * others["categories"]["median_pct_error"]

    again = comparison.predict_with_network(records.repartition(5), path).toPandas()
    order = ["transaction_id", "price", "prediction"]
    assert np.allclose(priced.sort_values(order)["prediction"], again.sort_values(order)["prediction"])

    # Made up for the test: labels that no sale has, and none at all.
    odd = cleaning.clean_sales(records).limit(5).withColumns({"county": F.lit("ATLANTIS"), "duration": F.lit(None).cast("string")})
    scored = model.load_model(path).transform(odd)
    assert scored.columns == [*odd.columns, "prediction"]
    assert all(row["prediction"] > 0 for row in scored.collect())


def test_shards_learn_together(spark, sf01):
    study = prepare_study(cleaning.clean_sales(read_price_paid(spark, sf01)).where("price > 0"), avg_log_price=F.avg(F.log("price")))
    network = neural.fit_network(study.cells.where("split = 'train'"), shard_cells=4000)
    priced = network.transform(study.rows.where("split = 'test'")).select("price", "prediction").toPandas()
    assert median_error(priced) < 32


def test_no_sales_give_no_predictions(spark, sf01):
    none = read_price_paid(spark, sf01).where("price < 0")
    priced = comparison.predict_with_network(none, work_path(spark, "no-network"))
    assert priced.columns == ["transaction_id", "price", "prediction"] and priced.isEmpty()
