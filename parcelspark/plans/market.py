"""Market jobs: county price indexes, out-of-line prices and comparable sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelspark.operators import homes, market, register
from parcelspark.plans.register import REGISTER_MERGE_SQL
from parcelspark.sources.tables import read_home_sales, read_price_paid, read_valuation_requests


def county_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Chained monthly price index per county from repeat sales of the same home."""
    return market.county_price_index(read_home_sales(spark, folder))


def home_value_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Each home's latest sale price carried forward with its county's price index."""
    return market.home_value_estimates(read_home_sales(spark, folder))


def matched_homes(spark: SparkSession, folder: str) -> DataFrame:
    """The home that each sale belongs to, also where its address is misspelt."""
    return homes.matched_homes(read_home_sales(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Sales whose price is a factor of ten out of line with their peers' median."""
    return market.price_outliers(read_price_paid(spark, folder))


def comparable_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The five latest comparable sales of the current register for each valuation request."""
    live = register.register_merge(read_price_paid(spark, folder))
    return market.comparable_sales(live, read_valuation_requests(spark, folder))


# Reference SQL (DuckDB), which spells out every pair of sale months and every pair of
# request and sale.
COUNTY_PRICE_INDEX_SQL = """WITH tidy AS (
  SELECT trim(upper(county)) AS county, trim(upper(paon)) AS paon,
         coalesce(trim(upper(saon)), '') AS saon, trim(upper(street)) AS street,
         replace(upper(postcode), ' ', '') AS postcode,
         CAST(date_trunc('month', transfer_date) AS DATE) AS m2, price
  FROM home_sales WHERE price > 0 AND transfer_date IS NOT NULL),
monthly AS (
  SELECT county, paon, saon, street, postcode, m2, avg(price) AS price FROM tidy
  WHERE county <> '' AND paon <> '' AND street <> '' AND postcode <> '' GROUP BY ALL),
before AS (
  SELECT *, lag(m2) OVER w AS m1, lag(price) OVER w AS old_price FROM monthly
  WINDOW w AS (PARTITION BY county, paon, saon, street, postcode ORDER BY m2)),
pairs AS (
  SELECT county, m1, m2, ln(price / old_price) / date_diff('month', m1, m2) AS growth
  FROM before WHERE m1 IS NOT NULL),
months AS (
  SELECT county, CAST(unnest(generate_series(min(m1), max(m2), INTERVAL 1 MONTH)) AS DATE) AS index_month
  FROM pairs GROUP BY county),
grown AS (
  SELECT m.county, index_month, count(growth) AS n_pairs, coalesce(avg(growth), 0) AS growth
  FROM months m LEFT JOIN pairs p ON p.county = m.county AND m1 < index_month AND index_month <= m2
  GROUP BY ALL)
SELECT county, index_month, n_pairs,
       100 * exp(sum(growth) OVER (PARTITION BY county ORDER BY index_month)) AS price_index
FROM grown"""

HOME_VALUE_ESTIMATES_SQL = f"""WITH idx AS ({COUNTY_PRICE_INDEX_SQL}),
sales AS (
  SELECT trim(upper(county)) AS county, trim(upper(paon)) AS paon, nullif(trim(upper(saon)), '') AS saon,
         trim(upper(street)) AS street, replace(upper(postcode), ' ', '') AS postcode,
         CAST(date_trunc('month', transfer_date) AS DATE) AS last_month, price
  FROM home_sales WHERE price > 0 AND transfer_date IS NOT NULL),
monthly AS (
  SELECT county, paon, saon, street, postcode, last_month, avg(price) AS last_price FROM sales
  WHERE county <> '' AND paon <> '' AND street <> '' AND postcode <> '' GROUP BY ALL),
homes AS (
  SELECT * FROM monthly
  QUALIFY last_month = max(last_month) OVER (PARTITION BY county, paon, saon, street, postcode))
SELECT h.*, v.index_month AS value_month,
       CASE WHEN h.last_month > v.index_month THEN last_price
            ELSE last_price * v.price_index / t.price_index END AS estimated_value
FROM homes h
LEFT JOIN (SELECT * FROM idx QUALIFY index_month = max(index_month) OVER (PARTITION BY county)) v USING (county)
LEFT JOIN idx t ON t.county = h.county AND t.index_month = h.last_month"""

PRICE_OUTLIERS_SQL = """WITH clean AS (
  SELECT DISTINCT * FROM price_paid
  WHERE price IS NOT NULL AND property_type IS NOT NULL
    AND county IS NOT NULL AND transfer_date IS NOT NULL),
peers AS (
  SELECT transaction_id, received_at, price, median(price) OVER w AS median_price, count(*) OVER w AS n_peers
  FROM clean
  WINDOW w AS (PARTITION BY trim(upper(county)), trim(upper(property_type)), year(transfer_date)))
SELECT * FROM peers WHERE price > 10 * median_price OR price * 10 < median_price"""

COMPARABLE_SALES_SQL = f"""WITH reg AS ({REGISTER_MERGE_SQL}),
ranked AS (
  SELECT r.request_id,
         CAST(row_number() OVER (PARTITION BY r.request_id
                                 ORDER BY s.transfer_date DESC, s.transaction_id) AS INTEGER) AS sale_rank,
         s.transaction_id, s.transfer_date, s.price
  FROM valuation_requests r JOIN reg s
    ON trim(upper(r.county)) = trim(upper(s.county))
   AND trim(upper(r.town_city)) = trim(upper(s.town_city))
   AND trim(upper(r.property_type)) = trim(upper(s.property_type))
   AND CAST(s.transfer_date AS DATE) < r.valuation_date
  WHERE s.ppd_category = 'A' AND s.price IS NOT NULL)
SELECT * FROM ranked WHERE sale_rank <= 5"""
