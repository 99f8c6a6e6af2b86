"""Report and profiling jobs over the delivered sale records of a folder.

Clean sale records are those with price, property type, county and transfer
date all present; repeated deliveries and change or delete records each count,
and text is compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelspark.functions import columns as fn
from parcelspark.operators import cleaning, profiling, reports
from parcelspark.sources.tables import read_price_paid


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_sales(read_price_paid(spark, folder))


def yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sales count and mean price per calendar year of transfer, by year. Over clean sale
    records of the folder."""
    return reports.yearly_trend(_clean(spark, folder))


def earliest_years(spark: SparkSession, folder: str) -> DataFrame:
    """The ten earliest years of the yearly trend, in year order. Over clean sale records of
    the folder."""
    return reports.earliest_years(_clean(spark, folder), n=10)


def county_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price and sales count per county, county text compared exactly. Over clean sale
    records of the folder."""
    return reports.county_summary(_clean(spark, folder))


def top_counties(spark: SparkSession, folder: str) -> DataFrame:
    """The ten counties with most sales; ties by county in binary order. Over clean sale
    records of the folder."""
    return reports.top_counties(_clean(spark, folder), n=10)


def county_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales count and mean price in millions per county and property type. Over clean sale
    records of the folder."""
    return reports.county_type_summary(_clean(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sales count and mean price per calendar month of transfer. Over clean sale records of
    the folder."""
    return reports.monthly_trend(_clean(spark, folder))


def type_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sales count and mean price per year and property type. Over clean sale records of the
    folder."""
    return reports.type_year_trend(_clean(spark, folder))


def county_year_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sales count and mean price per county and year. Over clean sale records of the folder."""
    return reports.county_year_trend(_clean(spark, folder))


def county_yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each county's mean price against the same county's previous calendar year. Over clean
    sale records of the folder."""
    return reports.county_yoy_change(_clean(spark, folder))


def new_build_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price of new-build ('Y') against established ('N') homes per year. Over clean sale
    records of the folder."""
    return reports.new_build_premium(_clean(spark, folder))


def month_of_year_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonality: sales count, mean price and share of sales per month of year. Over clean
    sale records of the folder."""
    return reports.month_of_year_profile(_clean(spark, folder))


def tenure_mix_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Share of leasehold ('L') sales in each county. Over clean sale records of the folder."""
    return reports.tenure_mix_by_county(_clean(spark, folder))


def town_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales count and mean price per town within its county. Over clean sale records of the
    folder."""
    return reports.town_summary(_clean(spark, folder))


def top_towns_per_county(spark: SparkSession, folder: str) -> DataFrame:
    """The three towns with most sales in each county; ties by town in binary order. Over clean
    sale records of the folder."""
    return reports.top_towns_per_county(_clean(spark, folder), n=3)


def price_band_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sales count per price band; every price from ``open_band_from`` up is one band. Over
    clean sale records of the folder."""
    return reports.price_band_histogram(_clean(spark, folder))


def price_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of price per type. Over clean sale
    records of the folder."""
    return reports.price_statistics(_clean(spark, folder))


def county_type_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and mean prices per county and type, county subtotals and a total. Over clean
    sale records of the folder."""
    return reports.county_type_rollup(_clean(spark, folder))


def median_price_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median price per county with an exact sales count. Over clean sale records
    of the folder."""
    return reports.median_price_by_county(_clean(spark, folder))


def price_quantiles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price deciles and quartiles per year from one sketch per year. Over clean
    sale records of the folder."""
    return reports.price_quantiles_by_year(_clean(spark, folder))


def distinct_towns_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Sales count and distinct towns per county over clean sale records of the folder."""
    return reports.distinct_towns_by_county(_clean(spark, folder))


def postcode_area_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales count and mean price per postcode area, over rows with a postcode area. Over clean
    sale records of the folder."""
    return reports.postcode_area_summary(_clean(spark, folder))


def sale_category_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, standard full-price sales ('A') against other sales ('B'). Over clean sale
    records of the folder."""
    return reports.sale_category_mix(_clean(spark, folder))


def registration_lag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Days from transfer to publication of added ('A') records, per transfer year. Over all
    delivered records of the folder."""
    return reports.registration_lag_summary(read_price_paid(spark, folder))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the number of rows and of columns, before any cleaning. Over all delivered
    records of the folder."""
    return profiling.table_shape(read_price_paid(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Type, row count and null count of every column, in one pass. Over all delivered records
    of the folder."""
    return profiling.column_profile(read_price_paid(spark, folder))


def quality_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each basic rule; every rule is reported, zero included. Over all delivered
    records of the folder."""
    return profiling.quality_rule_counts(read_price_paid(spark, folder))


def category_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """How often each value, null included, occurs in each category column. Over clean sale
    records of the folder."""
    return profiling.category_frequency(_clean(spark, folder))


def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the seven analysis columns plus the sale reference, renamed. Over all delivered
    records of the folder."""
    return cleaning.select_columns(read_price_paid(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Drop rows missing any required value; every other row stays unchanged. Over all
    delivered records of the folder."""
    return cleaning.drop_incomplete(read_price_paid(spark, folder))


def dedupe_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct record; nulls compare equal. Over all delivered records of the
    folder."""
    return cleaning.dedupe_records(read_price_paid(spark, folder))


def repeated_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once, with their number of identical copies. Over all
    delivered records of the folder."""
    return cleaning.repeated_records(read_price_paid(spark, folder))


def sale_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's calendar year of transfer (null when the date is missing). Over all
    delivered records of the folder."""
    return read_price_paid(spark, folder).select(
        "transaction_id", "transfer_date", fn.sale_year("transfer_date").alias("sale_year")
    )


def sale_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's month of transfer, 1 to 12 (null when the date is missing). Over all
    delivered records of the folder."""
    return read_price_paid(spark, folder).select(
        "transaction_id", "transfer_date", fn.sale_month("transfer_date").alias("sale_month")
    )


# Reference SQL (DuckDB) for the report jobs above.  ``price_paid`` is a view
# over the Parquet table of the same name.
_CLEAN = """clean AS (
  SELECT * FROM price_paid
  WHERE price IS NOT NULL AND property_type IS NOT NULL
    AND county IS NOT NULL AND transfer_date IS NOT NULL)"""

YEARLY_TREND_SQL = f"""WITH {_CLEAN}
SELECT CAST(year(transfer_date) AS INTEGER) AS sale_year, count(*) AS n_sales,
       avg(price) AS avg_price
FROM clean GROUP BY 1 ORDER BY 1"""

EARLIEST_YEARS_SQL = f"""WITH {_CLEAN}
SELECT CAST(year(transfer_date) AS INTEGER) AS sale_year, count(*) AS n_sales,
       avg(price) AS avg_price
FROM clean GROUP BY 1 ORDER BY 1 LIMIT 10"""

COUNTY_SUMMARY_SQL = f"""WITH {_CLEAN}
SELECT county, avg(price) AS avg_price, count(*) AS n_sales FROM clean GROUP BY 1"""

TOP_COUNTIES_SQL = f"""WITH {_CLEAN}
SELECT county, avg(price) AS avg_price, count(*) AS n_sales FROM clean GROUP BY 1
ORDER BY n_sales DESC, county COLLATE "binary" ASC LIMIT 10"""

COUNTY_TYPE_SUMMARY_SQL = f"""WITH {_CLEAN}
SELECT county, property_type, count(*) AS n_sales,
       avg(price) / 1000000.0 AS avg_price_millions
FROM clean GROUP BY 1, 2"""

MONTHLY_TREND_SQL = f"""WITH {_CLEAN}
SELECT CAST(year(transfer_date) AS INTEGER) AS sale_year,
       CAST(month(transfer_date) AS INTEGER) AS sale_month,
       count(*) AS n_sales, avg(price) AS avg_price
FROM clean GROUP BY 1, 2"""

TYPE_YEAR_TREND_SQL = f"""WITH {_CLEAN}
SELECT CAST(year(transfer_date) AS INTEGER) AS sale_year, property_type,
       count(*) AS n_sales, avg(price) AS avg_price
FROM clean GROUP BY 1, 2"""

COUNTY_YEAR_TREND_SQL = f"""WITH {_CLEAN}
SELECT county, CAST(year(transfer_date) AS INTEGER) AS sale_year,
       count(*) AS n_sales, avg(price) AS avg_price
FROM clean GROUP BY 1, 2"""

COUNTY_YOY_CHANGE_SQL = f"""WITH {_CLEAN},
cy AS (SELECT county, CAST(year(transfer_date) AS INTEGER) AS sale_year,
              avg(price) AS avg_price FROM clean GROUP BY 1, 2)
SELECT a.county, a.sale_year, a.avg_price, b.avg_price AS prev_avg_price,
       CASE WHEN b.avg_price <> 0 THEN 100.0 * (a.avg_price / b.avg_price - 1) END AS pct_change
FROM cy a LEFT JOIN cy b ON a.county = b.county AND b.sale_year = a.sale_year - 1"""

NEW_BUILD_PREMIUM_SQL = f"""WITH {_CLEAN}
SELECT CAST(year(transfer_date) AS INTEGER) AS sale_year,
       count(*) FILTER (WHERE old_new = 'Y') AS n_new,
       avg(price) FILTER (WHERE old_new = 'Y') AS avg_new,
       count(*) FILTER (WHERE old_new = 'N') AS n_established,
       avg(price) FILTER (WHERE old_new = 'N') AS avg_established,
       CASE WHEN avg(price) FILTER (WHERE old_new = 'N') <> 0
            THEN avg(price) FILTER (WHERE old_new = 'Y')
               / avg(price) FILTER (WHERE old_new = 'N') END AS premium_ratio
FROM clean WHERE old_new IN ('Y', 'N') GROUP BY 1"""

MONTH_OF_YEAR_PROFILE_SQL = f"""WITH {_CLEAN}
SELECT CAST(month(transfer_date) AS INTEGER) AS sale_month, count(*) AS n_sales,
       avg(price) AS avg_price,
       count(*) / (SELECT count(*) FROM clean) AS share_of_sales
FROM clean GROUP BY 1"""

TENURE_MIX_BY_COUNTY_SQL = f"""WITH {_CLEAN}
SELECT county, count(*) AS n_sales, count(*) FILTER (WHERE duration = 'L') AS n_leasehold,
       count(*) FILTER (WHERE duration = 'L') / count(*) AS leasehold_share
FROM clean GROUP BY 1"""

TOWN_SUMMARY_SQL = f"""WITH {_CLEAN}
SELECT county, town_city, count(*) AS n_sales, avg(price) AS avg_price
FROM clean GROUP BY 1, 2"""

TOP_TOWNS_PER_COUNTY_SQL = f"""WITH {_CLEAN},
t AS (SELECT county, town_city, count(*) AS n_sales FROM clean GROUP BY 1, 2),
r AS (SELECT county, CAST(row_number() OVER (PARTITION BY county
        ORDER BY n_sales DESC, town_city COLLATE "binary") AS INTEGER) AS town_rank,
        town_city, n_sales FROM t)
SELECT * FROM r WHERE town_rank <= 3"""

PRICE_BAND_HISTOGRAM_SQL = f"""WITH {_CLEAN}
SELECT CASE WHEN price >= 1000000 THEN 1000000
            ELSE CAST(50000 * floor(price / 50000.0) AS BIGINT) END AS band_lower,
       count(*) AS n_sales
FROM clean GROUP BY 1"""

PRICE_STATISTICS_SQL = f"""WITH {_CLEAN}
SELECT property_type, count(*) AS n_sales, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS avg_price, stddev_samp(price) AS stddev_price
FROM clean GROUP BY 1"""

COUNTY_TYPE_ROLLUP_SQL = f"""WITH {_CLEAN}
SELECT CASE grouping(county, property_type) WHEN 0 THEN 'county_type'
            WHEN 1 THEN 'county' ELSE 'all' END AS level,
       county, property_type, count(*) AS n_sales, avg(price) AS avg_price
FROM clean GROUP BY ROLLUP (county, property_type)"""

REGISTRATION_LAG_SUMMARY_SQL = """WITH a AS (
  SELECT CAST(year(transfer_date) AS INTEGER) AS sale_year,
         (epoch_us(received_at) - epoch_us(transfer_date)) / 86400000000.0 AS lag_days
  FROM price_paid WHERE record_status = 'A' AND transfer_date IS NOT NULL)
SELECT sale_year, count(*) AS n_records, avg(lag_days) AS avg_lag_days,
       max(lag_days) AS max_lag_days, count(*) FILTER (WHERE lag_days > 365) AS n_late
FROM a GROUP BY 1"""

TABLE_SHAPE_SQL = """SELECT count(*) AS n_rows, CAST(17 AS INTEGER) AS n_columns FROM price_paid"""

COLUMN_PROFILE_SQL = """SELECT column_name, data_type, n_rows, n_missing FROM (
  SELECT 'transaction_id' AS column_name, 'string' AS data_type, count(*) AS n_rows,
         count(*) - count(transaction_id) AS n_missing FROM price_paid
  UNION ALL SELECT 'price', 'bigint', count(*), count(*) - count(price) FROM price_paid
  UNION ALL SELECT 'transfer_date', 'timestamp_ntz', count(*), count(*) - count(transfer_date) FROM price_paid
  UNION ALL SELECT 'postcode', 'string', count(*), count(*) - count(postcode) FROM price_paid
  UNION ALL SELECT 'property_type', 'string', count(*), count(*) - count(property_type) FROM price_paid
  UNION ALL SELECT 'old_new', 'string', count(*), count(*) - count(old_new) FROM price_paid
  UNION ALL SELECT 'duration', 'string', count(*), count(*) - count(duration) FROM price_paid
  UNION ALL SELECT 'paon', 'string', count(*), count(*) - count(paon) FROM price_paid
  UNION ALL SELECT 'saon', 'string', count(*), count(*) - count(saon) FROM price_paid
  UNION ALL SELECT 'street', 'string', count(*), count(*) - count(street) FROM price_paid
  UNION ALL SELECT 'locality', 'string', count(*), count(*) - count(locality) FROM price_paid
  UNION ALL SELECT 'town_city', 'string', count(*), count(*) - count(town_city) FROM price_paid
  UNION ALL SELECT 'district', 'string', count(*), count(*) - count(district) FROM price_paid
  UNION ALL SELECT 'county', 'string', count(*), count(*) - count(county) FROM price_paid
  UNION ALL SELECT 'ppd_category', 'string', count(*), count(*) - count(ppd_category) FROM price_paid
  UNION ALL SELECT 'record_status', 'string', count(*), count(*) - count(record_status) FROM price_paid
  UNION ALL SELECT 'received_at', 'timestamp_ntz', count(*), count(*) - count(received_at) FROM price_paid)"""

QUALITY_RULE_COUNTS_SQL = """SELECT * FROM (
  SELECT 'price_missing' AS rule, count(*) FILTER (WHERE price IS NULL) AS n_rows FROM price_paid
  UNION ALL SELECT 'price_not_positive', count(*) FILTER (WHERE price <= 0) FROM price_paid
  UNION ALL SELECT 'date_missing', count(*) FILTER (WHERE transfer_date IS NULL) FROM price_paid
  UNION ALL SELECT 'property_type_missing', count(*) FILTER (WHERE property_type IS NULL) FROM price_paid
  UNION ALL SELECT 'property_type_unknown', count(*) FILTER (WHERE property_type IS NOT NULL
      AND property_type NOT IN ('D', 'S', 'T', 'F', 'O')) FROM price_paid
  UNION ALL SELECT 'old_new_unknown', count(*) FILTER (WHERE old_new IS NOT NULL
      AND old_new NOT IN ('Y', 'N')) FROM price_paid
  UNION ALL SELECT 'duration_unknown', count(*) FILTER (WHERE duration IS NOT NULL
      AND duration NOT IN ('F', 'L')) FROM price_paid
  UNION ALL SELECT 'county_missing', count(*) FILTER (WHERE county IS NULL) FROM price_paid
  UNION ALL SELECT 'county_untidy', count(*) FILTER (WHERE county IS NOT NULL
      AND county <> trim(upper(county))) FROM price_paid
  UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM price_paid)
      - (SELECT count(*) FROM (SELECT DISTINCT * FROM price_paid)))"""

CATEGORY_FREQUENCY_SQL = f"""WITH {_CLEAN}
SELECT 'property_type' AS column_name, property_type AS label, count(*) AS n_rows FROM clean GROUP BY 2
UNION ALL SELECT 'old_new', old_new, count(*) FROM clean GROUP BY 2
UNION ALL SELECT 'duration', duration, count(*) FROM clean GROUP BY 2
UNION ALL SELECT 'county', county, count(*) FROM clean GROUP BY 2"""

SELECT_COLUMNS_SQL = """SELECT transaction_id AS sale_id, price, CAST(transfer_date AS DATE) AS sale_date,
       property_type, old_new AS new_build, duration AS tenure, town_city AS town, county
FROM price_paid"""

DROP_INCOMPLETE_SQL = """SELECT * FROM price_paid
WHERE price IS NOT NULL AND property_type IS NOT NULL
  AND county IS NOT NULL AND transfer_date IS NOT NULL"""

DEDUPE_RECORDS_SQL = """SELECT DISTINCT * FROM price_paid"""

REPEATED_RECORDS_SQL = """SELECT *, count(*) AS n_copies FROM price_paid
GROUP BY ALL HAVING count(*) > 1"""

SALE_YEAR_SQL = """SELECT transaction_id, transfer_date,
       CAST(year(transfer_date) AS INTEGER) AS sale_year FROM price_paid"""

SALE_MONTH_SQL = """SELECT transaction_id, transfer_date,
       CAST(month(transfer_date) AS INTEGER) AS sale_month FROM price_paid"""

POSTCODE_AREA_SUMMARY_SQL = f"""WITH {_CLEAN},
a AS (SELECT nullif(regexp_extract(upper(trim(postcode)), '^([A-Z]+)', 1), '') AS postcode_area,
             price FROM clean)
SELECT postcode_area, count(*) AS n_sales, avg(price) AS avg_price
FROM a WHERE postcode_area IS NOT NULL GROUP BY 1"""

SALE_CATEGORY_MIX_SQL = f"""WITH {_CLEAN}
SELECT CAST(year(transfer_date) AS INTEGER) AS sale_year, count(*) AS n_sales,
       count(*) FILTER (WHERE ppd_category = 'A') AS n_standard,
       count(*) FILTER (WHERE ppd_category = 'B') AS n_other,
       avg(price) FILTER (WHERE ppd_category = 'A') AS avg_standard,
       avg(price) FILTER (WHERE ppd_category = 'B') AS avg_other,
       count(*) FILTER (WHERE ppd_category = 'B') / count(*) AS other_share
FROM clean GROUP BY 1"""

DISTINCT_TOWNS_BY_COUNTY_SQL = f"""WITH {_CLEAN}
SELECT county, count(*) AS n_sales, count(DISTINCT town_city) AS n_towns
FROM clean GROUP BY 1"""
