"""The whole price study, end to end.

Clean the delivered sale records, report them, learn category dictionaries,
split, fit the linear price model, evaluate it on both splits, save it with its
dictionaries, and keep twenty test predictions.  Reports, the preview and the
model are written under one output folder so a study run leaves a record.

The records may come from tables of sales or from delivered CSV files, whose header
names are mapped to the study's columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions.columns import parse_price, parse_sale_date
from parcelspark.operators import cleaning, model, profiling, summaries
from parcelspark.plans.model import fit_study, prepare_study, scored_cells, scored_rows
from parcelspark.schema import CATEGORY_COLUMNS, FEED_FIELDS, FEED_HEADER
from parcelspark.session import work_path
from parcelspark.sources.csv_feed import csv_scan, read_sales_csv
from parcelspark.sources.tables import read_feed_lines, read_price_paid


@dataclass
class StudyResult:
    shape: DataFrame
    metrics: DataFrame
    model: PipelineModel
    model_path: str


def run_price_study(
    spark: SparkSession, records: DataFrame, out: str, unknown_labels: str = "keep"
) -> StudyResult:
    """Run the study over raw records; write its outputs under ``out``.

    ``out/shape``, ``out/yearly_trend``, ``out/county_summary``,
    ``out/preview`` and ``out/metrics`` are Parquet tables; ``out/model`` is the
    saved scoring model.  Each is replaced if it exists.

    With ``unknown_labels="error"`` the study fails if a clean record lacks one of the four
    category labels, and the saved model fails on labels that it has not learned; by default
    both count as one further label.
    """
    profiling.table_shape(records).write.mode("overwrite").parquet(f"{out}/shape")
    study = prepare_study(cleaning.clean_sales(records), unknown_labels=unknown_labels)
    by_year = summaries.trend_of_cells(study.cells, "sale_year")
    by_year = by_year.withColumn("sale_year", F.col("sale_year").cast("int")).orderBy("sale_year")
    by_year.write.mode("overwrite").parquet(f"{out}/yearly_trend")
    by_county = summaries.trend_of_cells(study.cells, "county").select("county", "avg_price", "n_sales")
    by_county.write.mode("overwrite").parquet(f"{out}/county_summary")
    fitted = fit_study(study)
    model_path = f"{out}/model"
    model.save_model(fitted, model_path)
    preview = model.prediction_preview(scored_rows(fitted, study, "test"), n=20)
    preview.write.mode("overwrite").parquet(f"{out}/preview")
    metrics = summaries.metrics_of_cells(scored_cells(fitted, study))
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return StudyResult(
        shape=spark.read.parquet(f"{out}/shape"),
        metrics=spark.read.parquet(f"{out}/metrics"),
        model=fitted,
        model_path=model_path,
    )


def fit_and_save_model(records: DataFrame, path: str) -> PipelineModel:
    """Fit the study's model (dictionaries on all clean rows, regression on
    training rows) and save it with its dictionaries, replacing ``path``."""
    fitted = fit_study(prepare_study(cleaning.clean_sales(records)))
    model.save_model(fitted, path)
    return fitted


def sale_price_experiment(spark: SparkSession, folder: str) -> DataFrame:
    """The whole study over the delivered sale records; its metrics per split."""
    out = work_path(spark, "price-study")
    return run_price_study(spark, read_price_paid(spark, folder), out).metrics


#: Study column -> header name in delivered CSV files.
CSV_HEADER_NAMES = {
    "transaction_id": "TransactionId",
    "price": "Price",
    "transfer_date": "Date",
    "property_type": "PropertyType",
    "old_new": "NewBuild",
    "duration": "Duration",
    "town_city": "TownCity",
    "county": "County",
    "postcode": "Postcode",
}


def as_sale_records(text: DataFrame, header_names: dict[str, str] | None = None) -> DataFrame:
    """Sale records from the text columns of a CSV file: renamed, price and date typed.

    ``header_names`` maps study columns to the names in the file.  Text that is no price or no
    date becomes null; a missing transaction_id becomes empty text, so that it has a split.
    """
    names = header_names or CSV_HEADER_NAMES
    missing = [name for name in names.values() if name not in text.columns]
    required = [c for c in ["transaction_id", "price", "transfer_date", *CATEGORY_COLUMNS] if c not in names]
    if missing or required:
        raise ValueError(f"header names not in the file: {missing}; study columns without one: {required}")
    typed = {"price": parse_price, "transfer_date": parse_sale_date}
    typed["transaction_id"] = lambda column: F.coalesce(column, F.lit(""))
    quoted = {column: F.col(f"`{name}`") for column, name in names.items()}
    return text.select(*[typed.get(column, lambda c: c)(name).alias(column) for column, name in quoted.items()])


def study_from_csv(
    spark: SparkSession,
    path: str,
    out: str,
    header_names: dict[str, str] | None = None,
    unknown_labels: str = "keep",
) -> StudyResult:
    """The whole study from CSV files with a header line, as ``run_price_study`` describes it."""
    return run_price_study(spark, as_sale_records(read_sales_csv(spark, path), header_names), out, unknown_labels)


def csv_price_study(spark: SparkSession, folder: str) -> DataFrame:
    """The whole study over the lines of all delivered CSV files; its metrics per split."""
    scanned = csv_scan(read_feed_lines(spark, folder)).select(*FEED_FIELDS).toDF(*FEED_HEADER.split(","))
    return run_price_study(spark, as_sale_records(scanned), work_path(spark, "csv-study")).metrics
