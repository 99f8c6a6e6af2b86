"""Valuation request jobs: resubmissions, unknown categories and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.operators import cleaning, features, model, requests
from parcelspark.plans.experiment import fit_and_save_model
from parcelspark.plans.model import fit_study, prepare_study
from parcelspark.session import kept, work_path
from parcelspark.sources.tables import read_price_paid, read_valuation_requests


def resubmitted_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Valuation requests repeating an earlier request for the same property and date."""
    return requests.resubmitted_requests(read_valuation_requests(spark, folder))


def unseen_category_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Request category values that are null or unknown to the dictionaries learned on sales."""
    dictionary = features.category_dictionary(
        cleaning.clean_sales(read_price_paid(spark, folder))
    )
    return requests.unseen_category_requests(read_valuation_requests(spark, folder), dictionary)


def score_requests(spark: SparkSession, pending: DataFrame, model_path: str) -> DataFrame:
    """Score requests with a saved model: (request_id, prediction).

    The model is loaded, not refitted; a request without a valuation date
    gets a null prediction.
    """
    fitted = model.load_model(model_path)
    return model.predict(fitted, requests.as_model_input(pending), ["request_id"])


def valuation_scoring(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score every request with the model saved at ``model_path``; write and return the estimates.

    Without a saved model, one is fitted on the folder's sales and saved first.
    """
    if model_path is None:
        model_path = work_path(spark, "valuation-model")
        fit_and_save_model(read_price_paid(spark, folder), model_path)
    return kept(score_requests(spark, read_valuation_requests(spark, folder), model_path), "estimates")


def valuation_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's estimate with the range that holds 90% of prices, judged by held-out sales."""
    study = prepare_study(cleaning.clean_sales(read_price_paid(spark, folder)))
    fitted = fit_study(study)
    test = model.predict(fitted, study.rows.where("split = 'test'"), ["county", "property_type", "price"])
    residual = (F.col("price") - F.col("prediction")).alias("residual")
    residuals = kept(test.select("county", "property_type", residual), "residuals")
    pending = requests.as_model_input(read_valuation_requests(spark, folder))
    scored = model.predict(fitted, pending, ["request_id", "county", "property_type"])
    return requests.prediction_intervals(scored, residuals)


RESUBMITTED_REQUESTS_SQL = """WITH g AS (
  SELECT request_id,
         row_number() OVER w AS pos,
         first_value(request_id) OVER w AS first_request_id,
         count(*) OVER (PARTITION BY valuation_date, property_type, new_build, duration,
                        town_city, county, postcode) AS n_in_group
  FROM valuation_requests
  WINDOW w AS (PARTITION BY valuation_date, property_type, new_build, duration,
               town_city, county, postcode ORDER BY requested_at, request_id))
SELECT request_id, first_request_id, n_in_group FROM g WHERE pos > 1"""

UNSEEN_CATEGORY_REQUESTS_SQL = """WITH clean AS (
  SELECT * FROM price_paid
  WHERE price IS NOT NULL AND property_type IS NOT NULL
    AND county IS NOT NULL AND transfer_date IS NOT NULL),
labels AS (
  SELECT DISTINCT 'property_type' AS c, property_type AS label FROM clean
  UNION SELECT 'new_build', old_new FROM clean
  UNION SELECT 'duration', duration FROM clean
  UNION SELECT 'county', county FROM clean),
pairs AS (
  SELECT request_id, 'property_type' AS column_name, property_type AS value FROM valuation_requests
  UNION ALL SELECT request_id, 'new_build', new_build FROM valuation_requests
  UNION ALL SELECT request_id, 'duration', duration FROM valuation_requests
  UNION ALL SELECT request_id, 'county', county FROM valuation_requests)
SELECT request_id, column_name, value FROM pairs p
WHERE value IS NULL OR NOT EXISTS (
  SELECT 1 FROM labels l WHERE l.c = p.column_name AND l.label = p.value)"""
