"""A neural network that predicts prices from a sale's labels, year and month.

One hidden layer of rectified linear units takes a vector per label and the calendar, and a
linear output gives the logarithm of the price.  Sales with equal labels and month look alike
to the network, so it learns from cells of sales.  They are dealt into shards of bounded size.
In each round every shard improves the current weights by gradient descent on its own cells,
and the weights are averaged by the number of sales behind them.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.operators.effects import label_of, label_sql, text_sql
from parcelspark.schema import CATEGORY_COLUMNS
from parcelspark.session import kept

INDEXES = [f"{column}_index" for column in CATEGORY_COLUMNS]


@dataclass
class Layers:
    """Weights: one row per label, then year, month and bias; and the output's weights, bias last."""

    hidden: np.ndarray
    output: np.ndarray

    @staticmethod
    def start(labels: int, units: int, seed: int) -> Layers:
        draw = np.random.default_rng(seed)
        hidden = draw.normal(0, 0.1, (labels + 3, units))
        hidden[-1] = 0.5
        return Layers(hidden, np.append(draw.normal(0, units**-0.5, units), 0.0))

    def flat(self) -> np.ndarray:
        return np.concatenate([self.hidden.ravel(), self.output])

    @staticmethod
    def of(flat: np.ndarray, units: int) -> Layers:
        return Layers(flat[: -units - 1].reshape(-1, units).copy(), flat[-units - 1 :].copy())

    def gradient(self, labels: np.ndarray, calendar: np.ndarray, target: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Gradient of the weighted mean squared error."""
        active = np.maximum(self.hidden[labels].sum(axis=1) + calendar @ self.hidden[-3:], 0)
        error = (active @ self.output[:-1] + self.output[-1] - target) * weight / weight.sum()
        back = np.outer(error, self.output[:-1]) * (active > 0)
        hidden = np.zeros_like(self.hidden)
        np.add.at(hidden, labels, back[:, None, :])
        hidden[-3:] = calendar.T @ back
        return np.concatenate([hidden.ravel(), error @ active, [error.sum()]])


def descend(
    layers: Layers, cells: pd.DataFrame, rate: float, epochs: int, seed: int, batch: int = 256, decay: float = 1e-4
) -> Layers:
    """Gradient descent with momentum and a step size per weight (Adam), in small batches."""
    units = len(layers.output) - 1
    labels = cells[INDEXES].to_numpy(int)
    calendar = np.column_stack([cells["year"], cells["month"], np.ones(len(cells))])
    target, weight = cells["target"].to_numpy(float), cells["n_sales"].to_numpy(float)
    draw, flat, step = np.random.default_rng(seed), layers.flat(), 0
    mean, square = np.zeros_like(flat), np.zeros_like(flat)
    for _ in range(epochs):
        order = draw.permutation(len(cells))
        for at in range(0, len(order), batch):
            rows, step = order[at : at + batch], step + 1
            found = Layers.of(flat, units).gradient(labels[rows], calendar[rows], target[rows], weight[rows]) + decay * flat
            mean, square = 0.9 * mean + 0.1 * found, 0.99 * square + 0.01 * found**2
            flat = flat - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Layers.of(flat, units)


def _learner(layers: Layers, rate: float, epochs: int, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Improves ``layers`` on one shard; rows are put in order first, so that runs agree."""

    def learn(shard: pd.DataFrame) -> pd.DataFrame:
        ordered = shard.sort_values([*INDEXES, "year", "month", "target"])
        better = descend(layers, ordered, rate, epochs, seed)
        return pd.DataFrame({"n": [float(shard["n_sales"].sum())], "weights": [better.flat()]})

    return learn


def fit_network(
    training: DataFrame, units: int = 16, rounds: int = 8, epochs: int = 3, shard_cells: int = 50_000, seed: int = 7
) -> PipelineModel:
    """Learn from cells of sales with n_sales and avg_log_price; returns a model for raw sales.

    Missing labels are labels of their own.  A label that was never learned counts as the mean
    of its column's labels, so every dated sale gets a prediction.
    """
    names = [f"{column}_label" for column in CATEGORY_COLUMNS]
    cells = training.select("*", *[label_of(c).alias(name) for c, name in zip(CATEGORY_COLUMNS, names)])
    indexer = StringIndexer(inputCols=names, outputCols=INDEXES, stringOrderType="alphabetAsc").fit(cells)
    known = [list(labels) for labels in indexer.labelsArray]
    first = np.cumsum([0, *map(len, known)])

    n, log_price, year = F.col("n_sales"), F.col("avg_log_price"), F.col("sale_year")
    mean = lambda column: F.sum(n * column) / F.sum(n)
    sums = cells.agg(
        F.count(F.lit(1)).alias("cells"), mean(log_price).alias("price"), mean(log_price**2).alias("price2"),
        mean(year).alias("year"), mean(year**2).alias("year2"),
    ).first()
    spread = math.sqrt(max(sums["price2"] - sums["price"] ** 2, 0)) or 1.0
    years = math.sqrt(max(sums["year2"] - sums["year"] ** 2, 0)) or 1.0
    shards = math.ceil(sums["cells"] / shard_cells)
    dealt = indexer.transform(cells).select(
        F.pmod(F.xxhash64(*names, "sale_year", "sale_month"), F.lit(shards)).alias("shard"),
        *[(F.col(index) + int(start)).cast("int").alias(index) for index, start in zip(INDEXES, first)],
        ((year - sums["year"]) / years).alias("year"),
        ((F.col("sale_month") - 6.5) / 6).alias("month"),
        ((log_price - sums["price"]) / spread).alias("target"),
        "n_sales",
    )
    dealt = kept(dealt, "network-cells")

    layers = Layers.start(int(first[-1]), units, seed)
    for turn in range(rounds):
        learn = _learner(layers, 0.02 * 0.6**turn, epochs, seed + turn)
        improved = dealt.groupBy("shard").applyInPandas(learn, "n double, weights array<double>")
        average = improved.select(Summarizer.mean(array_to_vector("weights"), F.col("n"))).first()[0]
        layers = Layers.of(average.toArray(), units)
    return _scoring_model(layers, known, first, (sums["price"], spread), (sums["year"], years))


def _scoring_model(layers: Layers, known: list, first: np.ndarray, price: tuple, year: tuple) -> PipelineModel:
    """The network as SQL over raw sales, which is saved, reloaded and applied like every price model."""
    vector = lambda row: f"cast(split('{' '.join(map(repr, row.tolist()))}', ' ') AS array<double>)"
    parts = []
    for column, labels, start in zip(CATEGORY_COLUMNS, known, first):
        rows = layers.hidden[start : start + len(labels)]
        pairs = ", ".join(f"{text_sql(label)}, {vector(row)}" for label, row in zip(labels, rows))
        parts.append(f"coalesce(try_element_at(map({pairs}), {label_sql(column)}), {vector(rows.mean(axis=0))})")
    by_year, by_month, bias = map(vector, layers.hidden[-3:])
    units = len(layers.output) - 1
    unit = " + ".join(f"label_vectors[{i}][i]" for i in range(len(parts)))
    unit += f" + {bias}[i] + {by_year}[i] * (year(transfer_date) - double({year[0]!r})) / double({year[1]!r})"
    unit += f" + {by_month}[i] * (month(transfer_date) - 6.5D) / 6"
    total = f"aggregate(sequence(0, {units - 1}), 0D, (s, i) -> s + {vector(layers.output[:-1])}[i] * greatest(0D, {unit}))"
    scaled = f"double({price[0]!r}) + double({price[1]!r}) * ({total} + double({float(layers.output[-1])!r}))"
    return PipelineModel(stages=[
        SQLTransformer(statement=f"SELECT *, array({', '.join(parts)}) AS label_vectors FROM __THIS__"),
        SQLTransformer(statement=f"SELECT * EXCEPT (label_vectors), exp({scaled}) AS prediction FROM __THIS__"),
    ])
