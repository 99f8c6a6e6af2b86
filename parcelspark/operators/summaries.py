"""Sales summed up by what the price model sees of them.

Sales that share a split, their four category labels, year and month have equal features, so
one row per such cell, with the number, mean and spread of its prices, holds all that is
needed to learn the dictionaries, fit the model and measure its errors.  Cells of different
inputs can be merged by summing.  There are at most as many as combinations of labels and
months, however many sales there are, and a scan sums them up before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.schema import CATEGORY_COLUMNS

CELL_COLUMNS = ["split", *CATEGORY_COLUMNS, "sale_year", "sale_month"]


def sale_cells(rows: DataFrame, **more: Column) -> DataFrame:
    """One row per cell: n_sales, total_price, avg_price, and spread, the sum of squares around the mean.

    Further aggregates can be named, for example ``avg_log_price=F.avg(F.log("price"))``.
    """
    price = F.col("price").cast("double")
    return rows.groupBy(*CELL_COLUMNS).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.sum(price).alias("total_price"),
        F.avg(price).alias("avg_price"),
        (F.var_pop(price) * F.count(F.lit(1))).alias("spread"),
        *[column.alias(name) for name, column in more.items()],
    )


def trend_of_cells(cells: DataFrame, by: str) -> DataFrame:
    """Sales count and mean price per value of ``by``."""
    return cells.groupBy(by).agg(F.sum("n_sales").alias("n_sales"), (F.sum("total_price") / F.sum("n_sales")).alias("avg_price"))


def squared_error() -> Column:
    """Sum of squared errors of a cell's sales, which all have the same prediction."""
    error = F.col("prediction") - F.col("avg_price")
    return F.col("spread") + F.col("n_sales") * error * error


def metrics_of_cells(scored: DataFrame) -> DataFrame:
    """Per split: sales, RMSE, and R-squared around that split's own mean.

    R-squared is null if all prices of the split are equal.
    """
    n, total = F.col("n_sales"), F.col("total_price")
    around_zero = F.sum(total * F.col("avg_price")) - F.sum(total) * F.sum(total) / F.sum(n)
    agg = scored.groupBy("split").agg(
        F.sum("n_sales").alias("n_rows"),
        F.sum(squared_error()).alias("sse"),
        (F.sum("spread") + around_zero).alias("sst"),
        ((F.sum("spread") > 0) | (F.min("avg_price") < F.max("avg_price"))).alias("varies"),
    )
    return agg.select(
        "split",
        "n_rows",
        F.sqrt(F.col("sse") / F.col("n_rows")).alias("rmse"),
        F.when(F.col("varies"), 1.0 - F.col("sse") / F.col("sst")).alias("r2"),
    )


def errors_of_cells(scored: DataFrame, by: str) -> DataFrame:
    """Sales, mean error (prediction - price) and RMSE per value of ``by``."""
    n = F.sum("n_sales")
    return scored.groupBy(by).agg(
        n.alias("n_rows"),
        (F.sum(F.col("n_sales") * (F.col("prediction") - F.col("avg_price"))) / n).alias("mean_error"),
        F.sqrt(F.sum(squared_error()) / n).alias("rmse"),
    )
