"""Market evidence: repeat-sale price indexes, out-of-line prices and comparable sales.

Each operator first reduces the sales to one row per home and month, per peer group and
price, or per town and day.  Windows run over those reduced rows only, so a county or
town with a large share of all sales never fills one task with its sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.operators.cleaning import clean_sales
from parcelspark.session import kept


def tidy(name: str) -> Column:
    """Upper-cased text without outer spaces."""
    return F.trim(F.upper(F.col(name)))


#: A home is one combination of these; only saon may be missing.
HOME = ["county", "paon", "street", "postcode", "saon"]


def first_day(month: str) -> Column:
    """First day of a month that counts from year 0."""
    return F.make_date(F.floor(F.col(month) / 12).cast("int"), F.col(month) % 12 + 1, F.lit(1))


def monthly_prices(sales: DataFrame) -> DataFrame:
    """Mean price of each home in each month with sales: HOME, month (from year 0) and price."""
    required = {"county": tidy("county"), "paon": tidy("paon"), "street": tidy("street")}
    required["postcode"] = F.replace(F.upper("postcode"), F.lit(" "), F.lit(""))
    complete = (
        sales.where((F.col("price") > 0) & F.col("transfer_date").isNotNull())
        .select(
            *[column.alias(name) for name, column in required.items()],
            F.coalesce(tidy("saon"), F.lit("")).alias("saon"),
            (F.year("transfer_date") * 12 + F.month("transfer_date") - 1).alias("month"),
            "price",
        )
        .where(" AND ".join(f"{name} <> ''" for name in required))
    )
    return complete.groupBy(*HOME, "month").agg(F.avg("price").alias("price"))


def repeat_sales(sales: DataFrame) -> DataFrame:
    """Consecutive sale months of one home: county, months m1 < m2 and the growth per month."""
    monthly = monthly_prices(sales).withColumnRenamed("month", "m2")
    by_month = Window.partitionBy(*HOME).orderBy("m2")
    before = monthly.withColumns(
        {"m1": F.lag("m2").over(by_month), "old_price": F.lag("price").over(by_month)}
    ).where(F.col("m1").isNotNull())
    growth = F.log(F.col("price") / F.col("old_price")) / (F.col("m2") - F.col("m1"))
    return before.select("county", "m1", "m2", growth.alias("growth"))


def county_price_index(sales: DataFrame) -> DataFrame:
    """Chained monthly price index per county, 100 in its first month.

    The index grows by the mean growth of the repeat sales that span a month.  Each repeat
    sale only adds its growth where it begins and takes it away after its end; running
    totals over at most one row per county and month give the rest.
    """
    change = lambda month, growth, n: F.struct(
        month.alias("month"), growth.alias("growth"), F.lit(n).alias("n")
    )
    m1, m2, growth = F.col("m1"), F.col("m2"), F.col("growth")
    changes = F.array(change(m1, F.lit(0.0), 0), change(m1 + 1, growth, 1), change(m2 + 1, -growth, -1))
    by_month = Window.partitionBy("county").orderBy("month")
    steps = (
        repeat_sales(sales)
        .select("county", F.inline(changes))
        .groupBy("county", "month")
        .agg(F.sum("growth").alias("growth"), F.sum("n").alias("n"))
        .select(
            "county",
            "month",
            F.sum("growth").over(by_month).alias("growth"),
            F.sum("n").over(by_month).alias("n_pairs"),
            (F.lead("month").over(by_month) - 1).alias("until"),
        )
        .where(F.col("until").isNotNull())
    )
    months = steps.select("county", "growth", "n_pairs", F.explode(F.sequence("month", "until")).alias("month"))
    mean_growth = F.when(F.col("n_pairs") > 0, F.col("growth") / F.col("n_pairs")).otherwise(0.0)
    return months.select(
        "county",
        first_day("month").alias("index_month"),
        "n_pairs",
        (100 * F.exp(F.sum(mean_growth).over(by_month))).alias("price_index"),
    )


def home_value_estimates(sales: DataFrame) -> DataFrame:
    """What each home is worth now: its latest price carried forward with its county's index.

    A price from after the index's last month stands as it is.  One from before its first
    month, or in a county without an index, has no estimate.
    """
    last = monthly_prices(sales).groupBy(*HOME).agg(F.max(F.struct("month", "price")).alias("last"))
    homes = last.select(*HOME, first_day("last.month").alias("last_month"), F.col("last.price").alias("last_price"))
    index = kept(county_price_index(sales).select("county", "index_month", "price_index"), "county-index")
    now = index.groupBy("county").agg(F.max(F.struct("index_month", "price_index")).alias("now"))
    then = index.select("county", F.col("index_month").alias("last_month"), F.col("price_index").alias("then"))
    carried = F.col("last_price") * F.col("now.price_index") / F.col("then")
    too_new = F.col("last_month") > F.col("now.index_month")
    return homes.join(now, "county", "left").join(then, ["county", "last_month"], "left").select(
        "county",
        "paon",
        F.when(F.col("saon") != "", F.col("saon")).alias("saon"),
        "street",
        "postcode",
        "last_month",
        "last_price",
        F.col("now.index_month").alias("value_month"),
        F.when(too_new, F.col("last_price")).otherwise(carried).alias("estimated_value"),
    )


def price_outliers(records: DataFrame, factor: int = 10) -> DataFrame:
    """Distinct clean sales priced over ``factor`` times their peers' median, or under a part of it.

    Peers share county, property type and calendar year.  Medians are exact and come from
    counts per peer group and price.
    """
    peers = {
        "_county": tidy("county"), "_type": tidy("property_type"), "_year": F.year("transfer_date"),
    }
    rows = clean_sales(records).dropDuplicates().withColumns(peers)
    medians = (
        rows.groupBy(*peers, "price")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*peers)
        .agg(F.percentile("price", 0.5, F.col("n")).alias("median_price"), F.sum("n").alias("n_peers"))
    )
    price, median = F.col("price"), F.col("median_price")
    return (
        rows.select(*peers, "transaction_id", "received_at", "price")
        .join(medians, list(peers))
        .where((price > factor * median) | (price * factor < median))
        .select("transaction_id", "received_at", "price", "median_price", "n_peers")
    )


def comparable_sales(register: DataFrame, requests: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest full-value sales before each request's valuation date.

    Comparable sales have the request's county, town and property type.  Each day keeps its
    ``n`` latest sales, and each valuation date takes what the latest days before it hold,
    so sales and requests of a town are never paired with one another.
    """
    place = {"_county": tidy("county"), "_town": tidy("town_city"), "_type": tidy("property_type")}
    known = " AND ".join(f"{name} IS NOT NULL" for name in place)
    sales = (
        register.where((F.col("ppd_category") == "A") & F.col("price").isNotNull() & F.col("transfer_date").isNotNull())
        .select(
            *[column.alias(name) for name, column in place.items()],
            F.col("transfer_date").cast("date").alias("day"),
            F.struct("transfer_date", "transaction_id", "price").alias("sale"),
        )
        .where(known)
    )
    latest_of_day = Window.partitionBy(*place, "day").orderBy(F.desc("sale.transfer_date"), "sale.transaction_id")
    days = (
        sales.withColumn("_rank", F.row_number().over(latest_of_day))
        .where(F.col("_rank") <= n)
        .groupBy(*place, "day")
        .agg(F.collect_list("sale").alias("sales"))
    )
    latest_first = lambda a, b: (
        F.when(a["transfer_date"] > b["transfer_date"], -1)
        .when(a["transfer_date"] < b["transfer_date"], 1)
        .when(a["transaction_id"] < b["transaction_id"], -1)
        .when(a["transaction_id"] > b["transaction_id"], 1)
        .otherwise(0)
    )
    last_days = Window.partitionBy(*place).orderBy("day").rowsBetween(1 - n, 0)
    gathered = F.flatten(F.collect_list("sales").over(last_days))
    days = days.select(*place, "day", gathered.alias("sales"))
    days = days.withColumn("sales", F.slice(F.array_sort("sales", latest_first), 1, n))

    asked = requests.withColumns(place | {"day": F.col("valuation_date")}).where(f"{known} AND day IS NOT NULL")
    asked = asked.select("request_id", *place, "day")
    dates = asked.drop("request_id").distinct().withColumn("sales", F.lit(None).cast(days.schema["sales"].dataType))
    # A valuation date comes before the sales of the same day.
    so_far = Window.partitionBy(*place).orderBy("day", "_is_sale")
    answers = (
        dates.withColumn("_is_sale", F.lit(False))
        .unionByName(days.withColumn("_is_sale", F.lit(True)))
        .withColumn("sales", F.last("sales", ignorenulls=True).over(so_far))
        .where(~F.col("_is_sale") & F.col("sales").isNotNull())
        .drop("_is_sale")
    )
    return (
        asked.join(answers, [*place, "day"])
        .select("request_id", F.posexplode("sales").alias("at", "sale"))
        .select(
            "request_id", (F.col("at") + 1).alias("sale_rank"), "sale.transaction_id", "sale.transfer_date", "sale.price"
        )
    )
