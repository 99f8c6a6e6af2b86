"""Which price model predicts held-out sales best, now and forwards in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.operators import cleaning, effects, features, forward, model, neural, summaries
from parcelspark.operators.quantiles import exact_quantiles
from parcelspark.plans.model import STUDY_COLUMNS, fit_study, prepare_study
from parcelspark.session import kept, work_path
from parcelspark.sources.tables import read_price_paid


def compare_price_models(records: DataFrame, path: str) -> DataFrame:
    """Errors of three models on held-out sales; the best one is saved at ``path``.

    'mean' predicts the mean price, 'indexed' is the study's regression on label indexes, and
    'categories' gives each label an effect of its own.  Sales without a price above 0 take no
    part, nor do held-out sales with a label that no training sale has.  The best model has the
    smallest median error in % of the price.  Returns model, n_rows, rmse, median_pct_error and
    is_best; without held-out sales there are no rows and nothing is saved.
    """
    study = prepare_study(
        cleaning.clean_sales(records).where("price > 0"), avg_log_price=F.avg(F.log(F.col("price").cast("double")))
    )
    training = study.cells.where("split = 'train'")
    mean = training.agg(F.sum("total_price") / F.sum("n_sales")).first()[0]
    by_label, learned = effects.fit_label_effects(training)
    models = {
        "mean": effects.mean_model(mean),
        "indexed": effects.on_raw_sales(fit_study(study)),
        "categories": by_label,
    }
    scored = study.rows.where("split = 'test'").select(STUDY_COLUMNS)
    for column, labels in learned.items():
        scored = scored.where(effects.label_of(column).isin(list(labels)))
    for name, fitted in models.items():
        scored = fitted.transform(scored).select(*scored.columns, F.col("prediction").alias(name))
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("model"), F.col(name).alias("prediction")) for name in models]))
    errors = kept(scored.select("price", each.alias("_")).select("_.model", (F.col("_.prediction") - F.col("price")).alias("error"), "price"), "model-errors")
    errors = errors.withColumn("pct", 100 * F.abs("error") / F.col("price"))
    totals = errors.groupBy("model").agg(F.count(F.lit(1)).alias("n_rows"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"))
    medians = exact_quantiles(errors, ["model"], "pct", {"median_pct_error": 0.5}).drop("n")
    result = kept(totals.join(medians, "model"), "model-comparison")
    best = result.orderBy("median_pct_error", "model").first()
    if best is not None:
        model.save_model(models[best["model"]], path)
    return result.withColumn("is_best", F.col("model") == (best["model"] if best else None))


def price_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of the mean, indexed and per-label price models on held-out sales."""
    return compare_price_models(read_price_paid(spark, folder), work_path(spark, "best-price-model"))


def predict_with_network(records: DataFrame, path: str) -> DataFrame:
    """Train a neural network on the training sales, save it at ``path`` and price the held-out ones.

    Sales without a price above 0 take no part.  Returns transaction_id, price and prediction;
    without training sales there are no rows and nothing is saved.
    """
    study = prepare_study(
        cleaning.clean_sales(records).where("price > 0"), avg_log_price=F.avg(F.log(F.col("price").cast("double")))
    )
    training = study.cells.where("split = 'train'")
    held_out = study.rows.where("split = 'test'").select(STUDY_COLUMNS)
    if training.isEmpty():
        return held_out.where(F.lit(False)).select("transaction_id", "price", F.lit(0.0).alias("prediction"))
    network = neural.fit_network(training)
    model.save_model(network, path)
    return network.transform(held_out).select("transaction_id", "price", "prediction")


def neural_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out sales with the price that a neural network, trained on all others, predicts."""
    return predict_with_network(read_price_paid(spark, folder), work_path(spark, "price-network"))


def price_model_forward_test(spark: SparkSession, folder: str) -> DataFrame:
    """Errors of each year's predictions by a price model that knows only the years before."""
    clean = cleaning.clean_sales(read_price_paid(spark, folder)).select(STUDY_COLUMNS)
    rows = features.with_calendar(clean).withColumn("split", F.lit("all"))
    cells = kept(summaries.sale_cells(rows), "sale-cells")
    models = forward.forward_models(cells)
    if models is None:
        return spark.createDataFrame([], "sale_year int, n_train long, n_test long, rmse double, median_pct_error double")
    return forward.forward_errors(rows, cells, models)
