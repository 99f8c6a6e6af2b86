"""Register jobs: keep, report on, audit and model the current register of sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelspark.operators import cleaning, model, register, reports, summaries
from parcelspark.plans.model import fit_study, prepare_study, scored_cells
from parcelspark.schema import REQUIRED_COLUMNS
from parcelspark.session import work_path
from parcelspark.sources.tables import read_price_paid


def build_register(spark: SparkSession, folder: str) -> str:
    """Merge every delivered record into a new register table; return its path."""
    path = work_path(spark, "register")
    register.upsert_register(spark, read_price_paid(spark, folder), path)
    return path


def register_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Write the register keyed by transaction and return its live rows."""
    return register.read_register(spark, build_register(spark, folder))


def register_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sales count and mean price per year over clean rows of the current register."""
    needed = ["transaction_id", "received_at", "record_status", *REQUIRED_COLUMNS]
    live = register.register_merge(read_price_paid(spark, folder).select(*needed))
    return reports.yearly_trend(cleaning.clean_sales(live))


def published_trend_history(spark: SparkSession, folder: str) -> DataFrame:
    """How each year's sales count and mean price stood after every month of publication."""
    return register.trend_history(read_price_paid(spark, folder))


def price_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Each change record with the price, type and tenure it replaced."""
    return register.price_corrections(read_price_paid(spark, folder))


def register_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and evaluate the price model on clean register rows; save the model."""
    live = register.read_register(spark, build_register(spark, folder))
    study = prepare_study(cleaning.clean_sales(live))
    fitted = fit_study(study)
    model.save_model(fitted, work_path(spark, "register-price-model"))
    return summaries.metrics_of_cells(scored_cells(fitted, study))


# Reference SQL (DuckDB).  The register: per transaction the latest record,
# absent when a delete is among the latest.
REGISTER_MERGE_SQL = """WITH latest AS (
  SELECT *, max(received_at) OVER (PARTITION BY transaction_id) AS last_at
  FROM price_paid),
top AS (SELECT * FROM latest WHERE received_at = last_at),
gone AS (SELECT DISTINCT transaction_id FROM top WHERE record_status = 'D')
SELECT DISTINCT ON (transaction_id) transaction_id, price, transfer_date, postcode,
       property_type, old_new, duration, paon, saon, street, locality, town_city,
       district, county, ppd_category, received_at
FROM top WHERE transaction_id NOT IN (SELECT transaction_id FROM gone)
ORDER BY transaction_id, record_status, price, transfer_date, postcode, property_type, old_new,
         duration, paon, saon, street, locality, town_city, district, county, ppd_category"""

REGISTER_YEARLY_TREND_SQL = f"""WITH reg AS ({REGISTER_MERGE_SQL})
SELECT CAST(year(transfer_date) AS INTEGER) AS sale_year, count(*) AS n_sales,
       avg(price) AS avg_price
FROM reg WHERE price IS NOT NULL AND property_type IS NOT NULL
  AND county IS NOT NULL AND transfer_date IS NOT NULL
GROUP BY 1"""

# For every month, the register built anew from what was published by its end.
PUBLISHED_TREND_HISTORY_SQL = """WITH span AS (
  SELECT date_trunc('month', min(received_at)) AS first, date_trunc('month', max(received_at)) AS last
  FROM price_paid),
months AS (SELECT unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS month FROM span),
known AS (
  SELECT month, price, property_type, county, transfer_date, record_status,
         row_number() OVER (PARTITION BY month, transaction_id ORDER BY received_at DESC,
           record_status IS NOT DISTINCT FROM 'D' DESC,
           price IS NOT NULL AND property_type IS NOT NULL AND county IS NOT NULL AND transfer_date IS NOT NULL DESC,
           transfer_date DESC NULLS LAST, price DESC NULLS LAST) AS place
  FROM months JOIN price_paid ON received_at < month + INTERVAL 1 MONTH)
SELECT CAST(month AS DATE) AS published_month, CAST(year(transfer_date) AS INTEGER) AS sale_year,
       count(*) AS n_sales, avg(price) AS avg_price
FROM known WHERE place = 1 AND record_status IS DISTINCT FROM 'D' AND price IS NOT NULL
  AND property_type IS NOT NULL AND county IS NOT NULL AND transfer_date IS NOT NULL
GROUP BY 1, 2"""
