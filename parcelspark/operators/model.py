"""The linear price model: fit, score, evaluate, save and reload.

Ordinary least squares of price on six features with an intercept, fitted by
MLlib's normal-equation solver: executors tree-aggregate the 7 x 7 normal
equations in one pass over the training rows and the driver solves the small
system.  The fitted model is an MLlib ``PipelineModel`` of the category
encoder, the feature assembler and the regression, so a saved model scores
rows from their raw category text, year and month.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.schema import FEATURE_COLUMNS

FEATURES_VECTOR = "features"


def feature_assembler() -> VectorAssembler:
    """Pack the six features into one vector; a null feature becomes NaN."""
    return VectorAssembler(
        inputCols=FEATURE_COLUMNS, outputCol=FEATURES_VECTOR, handleInvalid="keep"
    )


# Ordinary least squares with an intercept: no penalty, solved from the
# normal equations in one pass over the training rows.
OLS_PARAMS = {"solver": "normal", "regParam": 0.0, "elasticNetParam": 0.0, "fitIntercept": True}


def fit_regression(
    training: DataFrame, label: str = "price", **params
) -> LinearRegressionModel:
    """Least squares on assembled training rows; ordinary least squares by default.

    Keyword arguments override MLlib ``LinearRegression`` parameters (for
    example ``regParam`` for a ridge fit).  With the defaults a feature constant
    over the training rows gets coefficient 0.
    """
    if training.isEmpty():
        raise ValueError("no training rows: cannot fit the price model")
    regression = LinearRegression(
        featuresCol=FEATURES_VECTOR,
        labelCol=label,
        predictionCol="prediction",
        **{**OLS_PARAMS, **params},
    )
    return regression.fit(training)


def price_model(encoder: PipelineModel, regression: LinearRegressionModel) -> PipelineModel:
    """The whole scoring model: encode categories, assemble features, regress."""
    return PipelineModel(stages=[*encoder.stages, feature_assembler(), regression])


def coefficients_frame(spark: SparkSession, regression: LinearRegressionModel) -> DataFrame:
    """(term, coefficient): the intercept, then one row per feature in model order."""
    rows = [("intercept", float(regression.intercept))] + [
        (name, float(value)) for name, value in zip(FEATURE_COLUMNS, regression.coefficients)
    ]
    return spark.createDataFrame(rows, "term string, coefficient double")


def regression_of(model: PipelineModel) -> LinearRegressionModel:
    return model.stages[-1]


def predict(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Score rows that hold the raw category columns, sale_year and sale_month.

    Rows whose year or month is missing get a null prediction.
    """
    scored = model.transform(rows)
    complete = F.col("sale_year").isNotNull() & F.col("sale_month").isNotNull()
    return scored.select(*keep, F.when(complete, F.col("prediction")).alias("prediction"))


def regression_metrics(scored: DataFrame, label: str = "price") -> DataFrame:
    """Per split: rows, RMSE, and R-squared around that split's own mean.

    One aggregation over the scored rows.  SST is n times the population
    variance, which Spark computes with a numerically stable update.
    """
    err = F.col("prediction") - F.col(label).cast("double")
    agg = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(err * err).alias("sse"),
        (F.var_pop(F.col(label).cast("double")) * F.count(F.lit(1))).alias("sst"),
    )
    return agg.select(
        "split",
        "n_rows",
        F.sqrt(F.col("sse") / F.col("n_rows")).alias("rmse"),
        F.when(F.col("sst") != 0, F.lit(1.0) - F.col("sse") / F.col("sst")).alias("r2"),
    )


def error_summary(scored: DataFrame, by: str, label: str = "price") -> DataFrame:
    """Rows, mean error (prediction - price) and RMSE per value of ``by``."""
    err = F.col("prediction") - F.col(label).cast("double")
    return scored.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(err).alias("mean_error"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def prediction_preview(scored: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` scored rows by transaction_id, price, prediction (a top-k)."""
    return (
        scored.select("transaction_id", "price", "prediction")
        .orderBy("transaction_id", "price", "prediction")
        .limit(n)
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Write the whole scoring model, replacing any model saved at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
