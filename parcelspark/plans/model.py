"""Price-model jobs: dictionaries, features, split, fit, scoring and evaluation.

``prepare_study`` scans the clean sale rows once and keeps their cells (see
``operators.summaries``).  The ranked dictionaries (learned on all clean rows), the fit on
training rows and all errors follow from the cells; only jobs that return single sales scan
the rows again to score, save or export them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.operators import cleaning, features, model, summaries
from parcelspark.schema import CATEGORY_COLUMNS, FEATURE_COLUMNS
from parcelspark.session import kept, work_path
from parcelspark.sources.tables import read_price_paid


@dataclass
class Study:
    """Clean rows with calendar features and split, their cells, and the fitted dictionaries."""

    rows: DataFrame
    cells: DataFrame
    dictionary: DataFrame
    indexer: PipelineModel


# Columns of clean rows the model and its evaluations use.
STUDY_COLUMNS = ["transaction_id", "price", "transfer_date", *CATEGORY_COLUMNS]


def prepare_study(
    clean: DataFrame, seed: int = 42, fraction: float = 0.8, unknown_labels: str = "keep", **more: Column
) -> Study:
    """Add sale_year, sale_month and split; sum up the rows in one scan; learn dictionaries.

    ``unknown_labels`` says what encoding does with missing and unlearned labels: "keep" gives
    them an index of their own, "error" fails.  Missing labels fail here already.
    Further named aggregates are added to the cells.
    """
    narrow = clean.select(*STUDY_COLUMNS)
    rows = features.train_test_split(features.with_calendar(narrow), seed=seed, fraction=fraction)
    cells = kept(summaries.sale_cells(rows, **more), "sale-cells")
    if unknown_labels == "error":
        features.require_labels(cells, weight="n_sales")
    dictionary = features.category_dictionary(cells, weight="n_sales")
    return Study(rows, cells, dictionary, features.indexer_from_dictionary(dictionary, unknown_labels=unknown_labels))


def fit_study(study: Study) -> PipelineModel:
    """Fit the regression on the cells of training rows; return the whole scoring model.

    Least squares on the mean prices of cells, each weighted by its sales, has the same
    solution as on the sales themselves.
    """
    encoded = study.indexer.transform(study.cells.filter(F.col("split") == "train"))
    training = model.feature_assembler().transform(encoded)
    regression = model.fit_regression(training, label="avg_price", weightCol="n_sales")
    return model.price_model(study.indexer, regression)


def scored_cells(fitted: PipelineModel, study: Study) -> DataFrame:
    """The study's cells with the prediction that all sales of a cell share."""
    return model.predict(fitted, study.cells, study.cells.columns)


def scored_rows(fitted: PipelineModel, study: Study, split: str | None = None) -> DataFrame:
    """Score study rows (all, or one split), keeping what evaluations group by."""
    rows = study.rows if split is None else study.rows.filter(F.col("split") == split)
    keep = ["transaction_id", "price", "split", "county", "sale_year"]
    return model.predict(fitted, rows, keep)


def _study(spark: SparkSession, folder: str) -> Study:
    return prepare_study(cleaning.clean_sales(read_price_paid(spark, folder)))


def category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked label dictionaries of the four category columns over clean sale records."""
    return features.category_dictionary(cleaning.clean_sales(read_price_paid(spark, folder)))


def encode_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean sale's category values replaced by their dictionary indexes."""
    study = _study(spark, folder)
    return features.encode_categories(study.rows, study.indexer).select(
        "transaction_id", "price", *FEATURE_COLUMNS[:4]
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean sale's six model features, in model order, and its price."""
    study = _study(spark, folder)
    return features.assemble_features(features.encode_categories(study.rows, study.indexer))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean sale's seeded 'train' or 'test' label."""
    clean = cleaning.clean_sales(read_price_paid(spark, folder))
    return features.train_test_split(clean).select("transaction_id", "split")


def keyless_split(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales without their key, split at random into about 80% training and 20% test rows."""
    rows = cleaning.clean_sales(read_price_paid(spark, folder)).select(
        "price", "transfer_date", "property_type", "old_new", "duration", "town_city", "county"
    )
    return features.random_split(rows)


def fit_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the price model on training rows; its intercept and six coefficients."""
    fitted = fit_study(_study(spark, folder))
    return model.coefficients_frame(spark, model.regression_of(fitted))


def predict_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted prices of the held-out (test) sales."""
    study = _study(spark, folder)
    fitted = fit_study(study)
    return scored_rows(fitted, study, "test").select("transaction_id", "price", "prediction")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """RMSE and R-squared of the price model on the training and test rows."""
    study = _study(spark, folder)
    return summaries.metrics_of_cells(scored_cells(fit_study(study), study))


def prediction_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty held-out sales with actual and predicted price, in a repeatable order."""
    study = _study(spark, folder)
    return model.prediction_preview(scored_rows(fit_study(study), study, "test"), n=20)


def residuals_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Mean error and RMSE of test predictions per county: where the model errs."""
    study = _study(spark, folder)
    return summaries.errors_of_cells(scored_cells(fit_study(study), study).where("split = 'test'"), "county")


def prediction_error_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean error and RMSE of test predictions per year of transfer."""
    study = _study(spark, folder)
    scored = scored_cells(fit_study(study), study).where("split = 'test'")
    return summaries.errors_of_cells(scored.withColumn("sale_year", F.col("sale_year").cast("int")), "sale_year")


def saved_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save the scoring model, reload it, and score test rows from raw columns."""
    study = _study(spark, folder)
    path = work_path(spark, "price-model")
    model.save_model(fit_study(study), path)
    reloaded = model.load_model(path)
    return scored_rows(reloaded, study, "test").select("transaction_id", "price", "prediction")


EXAMPLE_COLUMNS = ["transaction_id", "split", *FEATURE_COLUMNS, "price"]


def export_labelled_examples(study: Study, path: str) -> None:
    """Write every clean row's split, six features and price, replacing ``path``.

    The folder is partitioned by split, so a later training run reads only
    the ``split=train`` files.
    """
    encoded = features.encode_categories(study.rows, study.indexer)
    examples = encoded.select(
        "transaction_id",
        "split",
        *[F.col(c).cast("double").alias(c) for c in FEATURE_COLUMNS],
        "price",
    )
    examples.write.mode("overwrite").partitionBy("split").parquet(path)


def labelled_examples_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write every clean sale's split, features and price to a new folder; read it back."""
    path = work_path(spark, "labelled-examples")
    export_labelled_examples(_study(spark, folder), path)
    return spark.read.parquet(path).select(*EXAMPLE_COLUMNS)



# Reference SQL (DuckDB) for the dictionary, encoding, features and split.
_CLEAN = """clean AS (
  SELECT * FROM price_paid
  WHERE price IS NOT NULL AND property_type IS NOT NULL
    AND county IS NOT NULL AND transfer_date IS NOT NULL)"""

_DICTIONARY = """pairs AS (
  SELECT 'property_type' AS column_name, property_type AS label FROM clean
  UNION ALL SELECT 'old_new', old_new FROM clean
  UNION ALL SELECT 'duration', duration FROM clean
  UNION ALL SELECT 'county', county FROM clean),
dict AS (
  SELECT column_name, label,
         CAST(row_number() OVER (PARTITION BY column_name
              ORDER BY count(*) DESC, label COLLATE "binary") - 1 AS DOUBLE) AS label_index
  FROM pairs WHERE label IS NOT NULL GROUP BY column_name, label),
sizes AS (SELECT column_name, CAST(count(*) AS DOUBLE) AS n_labels FROM dict GROUP BY 1)"""

CATEGORY_DICTIONARY_SQL = f"""WITH {_CLEAN}, {_DICTIONARY}
SELECT column_name, label, label_index FROM dict"""


def _index_expr(column: str, alias: str) -> str:
    return (
        f"coalesce((SELECT label_index FROM dict WHERE column_name = '{column}' "
        f"AND label = c.{column}), (SELECT n_labels FROM sizes WHERE column_name = '{column}')) "
        f"AS {alias}"
    )


_ENCODED = ",\n       ".join(
    _index_expr(col, alias)
    for col, alias in zip(CATEGORY_COLUMNS, FEATURE_COLUMNS[:4])
)

ENCODE_CATEGORIES_SQL = f"""WITH {_CLEAN}, {_DICTIONARY}
SELECT c.transaction_id, c.price,
       {_ENCODED}
FROM clean c"""

ASSEMBLE_FEATURES_SQL = f"""WITH {_CLEAN}, {_DICTIONARY}
SELECT c.transaction_id,
       {_ENCODED},
       CAST(year(c.transfer_date) AS DOUBLE) AS sale_year,
       CAST(month(c.transfer_date) AS DOUBLE) AS sale_month,
       c.price
FROM clean c"""

TRAIN_TEST_SPLIT_SQL = f"""WITH {_CLEAN}
SELECT transaction_id,
       CASE WHEN substr(md5('42:' || transaction_id), 1, 8) < 'cccccccc'
            THEN 'train' ELSE 'test' END AS split
FROM clean"""

LABELLED_EXAMPLES_EXPORT_SQL = f"""WITH {_CLEAN}, {_DICTIONARY}
SELECT c.transaction_id,
       CASE WHEN substr(md5('42:' || c.transaction_id), 1, 8) < 'cccccccc'
            THEN 'train' ELSE 'test' END AS split,
       {_ENCODED},
       CAST(year(c.transfer_date) AS DOUBLE) AS sale_year,
       CAST(month(c.transfer_date) AS DOUBLE) AS sale_month,
       c.price
FROM clean c"""
