"""The price model tested forwards in time: each year predicted from all earlier ones.

Sums of the model's features and prices up to each year are running totals over the cells of
one scan, so every year's model is fitted without reading its training sales again.  There is
one running total per combination of labels and year, however many sales there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.operators.features import INDEX_COLUMNS
from parcelspark.operators.quantiles import exact_quantiles
from parcelspark.operators.summaries import squared_error
from parcelspark.schema import CATEGORY_COLUMNS, FEATURE_COLUMNS
from parcelspark.session import kept

#: Years are counted from here in sums of squares, which keeps them exact.
FIRST_YEAR = 1995


def earlier_dictionaries(cells: DataFrame, years: list[int]) -> DataFrame:
    """One row per year: for each category column, a map from the labels of earlier years to their indexes."""
    later = F.explode(F.filter(F.array(*map(F.lit, years)), lambda year: year > F.col("sale_year"))).alias("year")
    labels = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("label")) for c in CATEGORY_COLUMNS]))
    by_year = cells.select("sale_year", "n_sales", labels).where("label IS NOT NULL")
    by_year = by_year.groupBy("column", "label", "sale_year").agg(F.sum("n_sales").alias("n"))
    counts = by_year.select("column", "label", "n", later).groupBy("year", "column", "label").agg(F.sum("n").alias("n"))
    most_frequent = Window.partitionBy("year", "column").orderBy(F.desc("n"), "label")
    ranked = counts.withColumn("entry", F.struct("label", (F.row_number().over(most_frequent) - 1).cast("double")))
    maps = [F.collect_list(F.when(F.col("column") == c, F.col("entry"))).alias(c) for c in CATEGORY_COLUMNS]
    return ranked.groupBy("year").agg(*maps).select("year", *[F.map_from_entries(c).alias(f"{c}_indexes") for c in CATEGORY_COLUMNS])


def label_index(column: str) -> Column:
    """Index of a label in its year's dictionary; a missing or new label comes after all others."""
    indexes = F.col(f"{column}_indexes")
    return F.coalesce(F.try_element_at(indexes, F.col(column)), F.size(indexes).cast("double"))


def earlier_sums(cells: DataFrame, dictionaries: DataFrame, years: list[int]) -> DataFrame:
    """One row per year: sums of products of the features and the price over all earlier sales.

    Column ``i_j`` sums the product of variables i and j; 0 is the constant 1, then come the
    features in model order, and last the price.
    """
    n, year, month = F.col("n_sales"), F.col("sale_year") - FIRST_YEAR, F.col("sale_month")
    price = F.col("total_price")
    parts = {
        "n": n, "y": n * year, "m": n * month, "p": price, "yy": n * year * year,
        "ym": n * year * month, "mm": n * month * month, "yp": year * price, "mp": month * price,
    }
    yearly = cells.groupBy(*CATEGORY_COLUMNS, "sale_year").agg(*[F.sum(part).alias(name) for name, part in parts.items()])
    of_labels = Window.partitionBy(*CATEGORY_COLUMNS).orderBy("sale_year")
    so_far = of_labels.rowsBetween(Window.unboundedPreceding, 0)
    running = yearly.select(
        *CATEGORY_COLUMNS,
        "sale_year",
        F.lead("sale_year").over(of_labels).alias("next_year"),
        *[F.sum(name).over(so_far).alias(name) for name in parts],
    )
    # A total holds for the years after it, up to the next year with such sales.
    holds = lambda year: (year > F.col("sale_year")) & (year <= F.coalesce("next_year", F.lit(max(years))))
    held = running.withColumn("year", F.explode(F.filter(F.array(*map(F.lit, years)), holds)))
    held = held.join(dictionaries, "year")
    indexes = [label_index(c) for c in CATEGORY_COLUMNS]
    variables = [("", F.lit(1.0)), *[("", index) for index in indexes], ("y", F.lit(1.0)), ("m", F.lit(1.0)), ("p", F.lit(1.0))]
    sums = []
    for i, (one, by) in enumerate(variables):
        for j, (other, also_by) in enumerate(variables[i:], i):
            part = (one + other) or "n"
            if part in parts:
                sums.append(F.sum(F.col(part) * by * also_by).alias(f"{i}_{j}"))
    return held.groupBy("year").agg(*sums)


def least_squares(sums: dict[str, float]) -> list[float]:
    """Intercept and coefficients from sums of products; a constant feature gets 0."""
    n = len(FEATURE_COLUMNS)
    products = np.array([[sums[f"{min(i, j)}_{max(i, j)}"] for j in range(n + 2)] for i in range(n + 1)])
    means = products[0] / products[0, 0]
    covariance = products[1:, 1:] / products[0, 0] - np.outer(means[1:-1], means[1:])
    squares = np.diag(products[1:, 1:]) / products[0, 0]
    varies = np.diag(covariance) > 1e-10 * squares
    scale = np.sqrt(np.diag(covariance)[varies])
    found = np.zeros(n)
    correlation = covariance[:, :-1][np.ix_(varies, varies)] / np.outer(scale, scale)
    found[varies] = np.linalg.lstsq(correlation, covariance[varies, -1] / scale, rcond=1e-10)[0] / scale
    intercept = means[-1] - means[1:-1] @ found - found[FEATURE_COLUMNS.index("sale_year")] * FIRST_YEAR
    return [float(intercept), *map(float, found)]


def forward_models(cells: DataFrame) -> DataFrame | None:
    """One row per year but the first: the dictionaries and coefficients learned from earlier years.

    ``cells`` are those of all sales.  None if the sales span less than two years.
    """
    years = sorted(int(row[0]) for row in cells.select("sale_year").distinct().collect())
    if len(years) < 2:
        return None
    dictionaries = kept(earlier_dictionaries(cells, years), "earlier-dictionaries")
    fits = []
    for row in earlier_sums(cells, dictionaries, years).collect():
        sums = row.asDict()
        fits.append((sums.pop("year"), int(sums["0_0"]), *least_squares(sums)))
    names = ["intercept", *[f"by_{feature}" for feature in FEATURE_COLUMNS]]
    columns = ", ".join(f"{name} double" for name in names)
    return dictionaries.join(dictionaries.sparkSession.createDataFrame(fits, f"year int, n_train long, {columns}"), "year")


def forward_predictions(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Rows, or cells, of the years that have a model, with n_train and prediction."""
    features = {INDEX_COLUMNS[c]: label_index(c) for c in CATEGORY_COLUMNS}
    features |= {name: F.col(name) for name in ("sale_year", "sale_month")}
    prediction = F.col("intercept")
    for name, value in features.items():
        prediction = prediction + F.col(f"by_{name}") * value
    found = rows.join(models, F.col("sale_year").cast("int") == F.col("year"))
    return found.select(*rows.columns, "n_train", prediction.alias("prediction"))


def forward_errors(rows: DataFrame, cells: DataFrame, models: DataFrame) -> DataFrame:
    """Per predicted year: n_train, n_test, rmse, and the median error in % of prices above 0."""
    by_year = (
        forward_predictions(cells, models)
        .groupBy(F.col("sale_year").cast("int").alias("sale_year"))
        .agg(
            F.max("n_train").alias("n_train"),
            F.sum("n_sales").alias("n_test"),
            F.sqrt(F.sum(squared_error()) / F.sum("n_sales")).alias("rmse"),
        )
    )
    predicted = forward_predictions(rows.where("price > 0"), models)
    pct = (100 * F.abs(F.col("prediction") - F.col("price")) / F.col("price")).alias("pct")
    errors = kept(predicted.select(F.col("sale_year").cast("int").alias("sale_year"), pct), "forward-errors")
    medians = exact_quantiles(errors, ["sale_year"], "pct", {"median_pct_error": 0.5}).drop("n")
    return by_year.join(medians, "sale_year", "left")
