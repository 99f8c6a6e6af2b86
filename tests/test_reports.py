"""Report and profiling jobs against their DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from parcelspark.plans import reports as R

from conftest import assert_same_rows, data_root, duckdb_frame, spark_frame

CASES = [
    (R.yearly_trend, R.YEARLY_TREND_SQL, True),
    (R.earliest_years, R.EARLIEST_YEARS_SQL, True),
    (R.county_summary, R.COUNTY_SUMMARY_SQL, False),
    (R.top_counties, R.TOP_COUNTIES_SQL, True),
    (R.county_type_summary, R.COUNTY_TYPE_SUMMARY_SQL, False),
    (R.monthly_trend, R.MONTHLY_TREND_SQL, False),
    (R.type_year_trend, R.TYPE_YEAR_TREND_SQL, False),
    (R.county_year_trend, R.COUNTY_YEAR_TREND_SQL, False),
    (R.county_yoy_change, R.COUNTY_YOY_CHANGE_SQL, False),
    (R.new_build_premium, R.NEW_BUILD_PREMIUM_SQL, False),
    (R.month_of_year_profile, R.MONTH_OF_YEAR_PROFILE_SQL, False),
    (R.tenure_mix_by_county, R.TENURE_MIX_BY_COUNTY_SQL, False),
    (R.town_summary, R.TOWN_SUMMARY_SQL, False),
    (R.top_towns_per_county, R.TOP_TOWNS_PER_COUNTY_SQL, False),
    (R.price_band_histogram, R.PRICE_BAND_HISTOGRAM_SQL, False),
    (R.price_statistics, R.PRICE_STATISTICS_SQL, False),
    (R.county_type_rollup, R.COUNTY_TYPE_ROLLUP_SQL, False),
    (R.distinct_towns_by_county, R.DISTINCT_TOWNS_BY_COUNTY_SQL, False),
    (R.registration_lag_summary, R.REGISTRATION_LAG_SUMMARY_SQL, False),
    (R.postcode_area_summary, R.POSTCODE_AREA_SUMMARY_SQL, False),
    (R.sale_category_mix, R.SALE_CATEGORY_MIX_SQL, False),
    (R.table_shape, R.TABLE_SHAPE_SQL, False),
    (R.column_profile, R.COLUMN_PROFILE_SQL, False),
    (R.quality_rule_counts, R.QUALITY_RULE_COUNTS_SQL, False),
    (R.category_frequency, R.CATEGORY_FREQUENCY_SQL, False),
    (R.select_columns, R.SELECT_COLUMNS_SQL, False),
    (R.drop_incomplete, R.DROP_INCOMPLETE_SQL, False),
    (R.dedupe_records, R.DEDUPE_RECORDS_SQL, False),
    (R.repeated_records, R.REPEATED_RECORDS_SQL, False),
    (R.sale_year, R.SALE_YEAR_SQL, False),
    (R.sale_month, R.SALE_MONTH_SQL, False),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql, ordered):
    path = os.path.join(data_root(), folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    actual = spark_frame(job(spark, path))
    expected = duckdb_frame(path, sql)
    assert_same_rows(actual, expected, ordered=ordered)
