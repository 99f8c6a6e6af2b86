"""Grouped reports over clean sale records.

Every report is a hash aggregation with a map-side partial step, so a county
holding a large share of all rows costs one partial row per task, never a hot
reducer.  Results are small (one row per year, county, town or band) and are
returned as DataFrames; only top-k reports order and limit them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.functions.columns import sale_month, sale_year


def _count() -> F.Column:
    return F.count(F.lit(1))


def _by_year(sales: DataFrame) -> DataFrame:
    return sales.withColumn("sale_year", sale_year("transfer_date"))


def yearly_trend(clean: DataFrame) -> DataFrame:
    """Sales count and mean price per calendar year of transfer, by year."""
    return (
        clean.groupBy(sale_year("transfer_date").alias("sale_year"))
        .agg(_count().alias("n_sales"), F.avg("price").alias("avg_price"))
        .orderBy("sale_year")
    )


def earliest_years(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` earliest years of the yearly trend, in year order."""
    return yearly_trend(clean).orderBy("sale_year").limit(n)


def county_summary(clean: DataFrame) -> DataFrame:
    """Mean price and sales count per county, county text compared exactly."""
    return clean.groupBy("county").agg(
        F.avg("price").alias("avg_price"), _count().alias("n_sales")
    )


def top_counties(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` counties with most sales; ties by county in binary order.

    ``orderBy`` followed by ``limit`` plans as a top-k (TakeOrderedAndProject),
    so no full sort of the summary happens.
    """
    return (
        county_summary(clean)
        .orderBy(F.col("n_sales").desc(), F.col("county").asc())
        .limit(n)
    )


def county_type_summary(clean: DataFrame) -> DataFrame:
    """Sales count and mean price in millions per county and property type."""
    return clean.groupBy("county", "property_type").agg(
        _count().alias("n_sales"),
        (F.avg("price") / F.lit(1_000_000.0)).alias("avg_price_millions"),
    )


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Sales count and mean price per calendar month of transfer."""
    return clean.groupBy(
        sale_year("transfer_date").alias("sale_year"),
        sale_month("transfer_date").alias("sale_month"),
    ).agg(_count().alias("n_sales"), F.avg("price").alias("avg_price"))


def type_year_trend(clean: DataFrame) -> DataFrame:
    """Sales count and mean price per year and property type."""
    return clean.groupBy(
        sale_year("transfer_date").alias("sale_year"), F.col("property_type")
    ).agg(_count().alias("n_sales"), F.avg("price").alias("avg_price"))


def county_year_trend(clean: DataFrame) -> DataFrame:
    """Sales count and mean price per county and year."""
    return clean.groupBy(
        F.col("county"), sale_year("transfer_date").alias("sale_year")
    ).agg(_count().alias("n_sales"), F.avg("price").alias("avg_price"))


def county_yoy_change(clean: DataFrame) -> DataFrame:
    """Each county's mean price against the same county's previous calendar year.

    The window runs over the aggregated county-year table (one row per county
    and year), so its partitions are small whatever the size of the input.
    The previous value is used only when it belongs to exactly the year before.
    """
    trend = county_year_trend(clean)
    w = Window.partitionBy("county").orderBy("sale_year")
    prev_year = F.lag("sale_year").over(w)
    prev_avg = F.when(prev_year == F.col("sale_year") - 1, F.lag("avg_price").over(w))
    out = trend.select(
        "county", "sale_year", "avg_price", prev_avg.alias("prev_avg_price")
    )
    pct = F.when(
        F.col("prev_avg_price") != 0,
        F.lit(100.0) * (F.col("avg_price") / F.col("prev_avg_price") - F.lit(1.0)),
    )
    return out.withColumn("pct_change", pct)


def new_build_premium(clean: DataFrame) -> DataFrame:
    """Mean price of new-build ('Y') against established ('N') homes per year."""
    is_new = F.col("old_new") == F.lit("Y")
    is_old = F.col("old_new") == F.lit("N")
    agg = (
        clean.filter(F.col("old_new").isin("Y", "N"))
        .groupBy(sale_year("transfer_date").alias("sale_year"))
        .agg(
            F.count_if(is_new).alias("n_new"),
            F.avg(F.when(is_new, F.col("price"))).alias("avg_new"),
            F.count_if(is_old).alias("n_established"),
            F.avg(F.when(is_old, F.col("price"))).alias("avg_established"),
        )
    )
    ratio = F.when(
        F.col("avg_established") != 0, F.col("avg_new") / F.col("avg_established")
    )
    return agg.withColumn("premium_ratio", ratio)


def month_of_year_profile(clean: DataFrame) -> DataFrame:
    """Seasonality: sales count, mean price and share of sales per month of year.

    The share divides by a total over the twelve aggregated rows, so the
    unpartitioned window touches at most twelve rows.
    """
    by_month = clean.groupBy(sale_month("transfer_date").alias("sale_month")).agg(
        _count().alias("n_sales"), F.avg("price").alias("avg_price")
    )
    total = F.sum("n_sales").over(Window.partitionBy())
    return by_month.withColumn("share_of_sales", F.col("n_sales") / total)


def tenure_mix_by_county(clean: DataFrame) -> DataFrame:
    """Share of leasehold ('L') sales in each county."""
    return (
        clean.groupBy("county")
        .agg(
            _count().alias("n_sales"),
            F.count_if(F.col("duration") == F.lit("L")).alias("n_leasehold"),
        )
        .withColumn("leasehold_share", F.col("n_leasehold") / F.col("n_sales"))
    )


def town_summary(clean: DataFrame) -> DataFrame:
    """Sales count and mean price per town within its county."""
    return clean.groupBy("county", "town_city").agg(
        _count().alias("n_sales"), F.avg("price").alias("avg_price")
    )


def top_towns_per_county(clean: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` towns with most sales in each county; ties by town in binary order.

    Ranks the aggregated town summary, one row per (county, town), so even the
    busiest county's window holds only its towns.  Spark pushes the rank limit
    below the shuffle as a partial window group limit.
    """
    w = Window.partitionBy("county").orderBy(
        F.col("n_sales").desc(), F.col("town_city").asc()
    )
    return (
        town_summary(clean)
        .withColumn("town_rank", F.row_number().over(w))
        .filter(F.col("town_rank") <= n)
        .select("county", "town_rank", "town_city", "n_sales")
    )


def price_band_histogram(
    clean: DataFrame, band_width: int = 50_000, open_band_from: int = 1_000_000
) -> DataFrame:
    """Sales count per price band; every price from ``open_band_from`` up is one band.

    Band arithmetic stays in integers: price - pmod(price, width) is the floor
    of price to a multiple of width, negative prices included.
    """
    price = F.col("price")
    band = F.when(price >= F.lit(open_band_from), F.lit(open_band_from).cast("bigint")).otherwise(
        price - F.pmod(price, F.lit(band_width).cast("bigint"))
    )
    return clean.groupBy(band.alias("band_lower")).agg(_count().alias("n_sales"))


def price_statistics(clean: DataFrame) -> DataFrame:
    """Count, min, max, mean and sample standard deviation of price per type."""
    return clean.groupBy("property_type").agg(
        _count().alias("n_sales"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.stddev_samp("price").alias("stddev_price"),
    )


def county_type_rollup(clean: DataFrame) -> DataFrame:
    """Counts and mean prices per county and type, county subtotals and a total.

    The input is aggregated once at the finest level; the subtotals roll up
    that small table, so the expansion for grouping sets never touches raw rows.
    """
    fine = clean.groupBy("county", "property_type").agg(
        _count().alias("n"), F.sum(F.col("price").cast("double")).alias("s")
    )
    level = (
        F.when(F.grouping_id() == 0, F.lit("county_type"))
        .when(F.grouping_id() == 1, F.lit("county"))
        .otherwise(F.lit("all"))
    )
    return fine.rollup("county", "property_type").agg(
        level.alias("level"),
        F.sum("n").alias("n_sales"),
        (F.sum("s") / F.sum("n")).alias("avg_price"),
    ).select("level", "county", "property_type", "n_sales", "avg_price")


def median_price_by_county(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median price per county with an exact sales count.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches across tasks, so a county of any size costs bounded memory; its
    rank error is at most 1 / accuracy of the county's row count.
    """
    return clean.groupBy("county").agg(
        _count().alias("n_sales"),
        F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
    )


QUANTILES = [0.1, 0.25, 0.5, 0.75, 0.9]


def price_quantiles_by_year(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate price deciles and quartiles per year from one sketch per year."""
    q = F.percentile_approx("price", QUANTILES, accuracy)
    agg = clean.groupBy(sale_year("transfer_date").alias("sale_year")).agg(
        _count().alias("n_sales"), q.alias("q")
    )
    names = ["p10", "p25", "p50", "p75", "p90"]
    return agg.select(
        "sale_year", "n_sales", *[F.col("q")[i].alias(name) for i, name in enumerate(names)]
    )


def distinct_towns_by_county(
    clean: DataFrame, exact: bool = True, rsd: float = 0.01
) -> DataFrame:
    """Exact sales count and the number of distinct towns per county.

    By default the town count is exact: Spark plans a single distinct count as
    two hash aggregations, and each task's partial step emits only its distinct
    (county, town) pairs, a few hundred small rows whatever the data volume.
    That beats a sketch here: a 1% HyperLogLog++ buffer is about 12 KB per
    county per task, and it is not exact for small counts.  ``exact=False``
    uses the sketch, for columns whose distinct values run into the millions.
    """
    towns = (
        F.count_distinct("town_city")
        if exact
        else F.approx_count_distinct("town_city", rsd)
    )
    return clean.groupBy("county").agg(
        _count().alias("n_sales"), towns.alias("n_towns")
    )


_MICROS_PER_DAY = 86_400_000_000.0


def registration_lag_summary(records: DataFrame, late_days: float = 365.0) -> DataFrame:
    """Days from transfer to publication of added ('A') records, per transfer year."""
    lag = F.timestamp_diff("MICROSECOND", F.col("transfer_date"), F.col("received_at"))
    return (
        records.filter(
            (F.col("record_status") == F.lit("A")) & F.col("transfer_date").isNotNull()
        )
        .select(
            sale_year("transfer_date").alias("sale_year"),
            (lag / F.lit(_MICROS_PER_DAY)).alias("lag_days"),
        )
        .groupBy("sale_year")
        .agg(
            _count().alias("n_records"),
            F.avg("lag_days").alias("avg_lag_days"),
            F.max("lag_days").alias("max_lag_days"),
            F.count_if(F.col("lag_days") > F.lit(late_days)).alias("n_late"),
        )
    )


def postcode_area(postcode: F.Column) -> F.Column:
    """The letters that open a postcode, upper-cased ('AB' of 'ab12 3cd'); null if none."""
    letters = F.regexp_extract(F.upper(F.trim(postcode)), r"^([A-Z]+)", 1)
    return F.when(letters != F.lit(""), letters)


def postcode_area_summary(clean: DataFrame) -> DataFrame:
    """Sales count and mean price per postcode area, over rows with a postcode area.

    Postcodes arrive in mixed case and with or without their space, so the area
    is taken after upper-casing and trimming.
    """
    return (
        clean.select(postcode_area(F.col("postcode")).alias("postcode_area"), "price")
        .filter(F.col("postcode_area").isNotNull())
        .groupBy("postcode_area")
        .agg(_count().alias("n_sales"), F.avg("price").alias("avg_price"))
    )


def sale_category_mix(clean: DataFrame) -> DataFrame:
    """Per year, standard full-price sales ('A') against other sales ('B').

    Other sales (repossessions, transfers to companies) pull mean prices away
    from the market level; their share per year shows how much.
    """
    cat = F.col("ppd_category")
    return (
        clean.groupBy(sale_year("transfer_date").alias("sale_year"))
        .agg(
            _count().alias("n_sales"),
            F.count_if(cat == F.lit("A")).alias("n_standard"),
            F.count_if(cat == F.lit("B")).alias("n_other"),
            F.avg(F.when(cat == F.lit("A"), F.col("price"))).alias("avg_standard"),
            F.avg(F.when(cat == F.lit("B"), F.col("price"))).alias("avg_other"),
        )
        .withColumn("other_share", F.col("n_other") / F.col("n_sales"))
    )
