"""Valuation requests: resubmissions, unknown categories and model input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.functions.columns import sale_month, sale_year
from parcelspark.operators.quantiles import exact_quantiles

# Request columns that identify the property and date being valued.
PROPERTY_KEY = [
    "valuation_date",
    "property_type",
    "new_build",
    "duration",
    "town_city",
    "county",
    "postcode",
]

# Request column -> the dictionary column its values are encoded with.
REQUEST_TO_DICTIONARY = {
    "property_type": "property_type",
    "new_build": "old_new",
    "duration": "duration",
    "county": "county",
}


def resubmitted_requests(requests: DataFrame) -> DataFrame:
    """Requests repeating an earlier one for the same property and date.

    Each group (property key, nulls equal) is summarised by a hash aggregate
    with a map-side partial step: its size and its first request, the least
    (requested_at, request_id).  Requests then meet their group's summary in a
    null-safe equi-join; a group holding a large share of all requests is one
    row on the summary side, and adaptive execution splits the other side.
    """
    summary = requests.groupBy(*PROPERTY_KEY).agg(
        F.count(F.lit(1)).alias("n_in_group"),
        F.min(F.struct("requested_at", "request_id")).alias("_first"),
    ).filter(F.col("n_in_group") > 1)
    s = summary.alias("s")
    r = requests.alias("r")
    cond = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in PROPERTY_KEY]
    return (
        r.join(s, cond, "inner")
        .filter(F.col("r.request_id") != F.col("s._first.request_id"))
        .select(
            F.col("r.request_id").alias("request_id"),
            F.col("s._first.request_id").alias("first_request_id"),
            F.col("s.n_in_group").alias("n_in_group"),
        )
    )


def unseen_category_requests(requests: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(request_id, column_name, value) for each null or unknown category value.

    An anti join of the unpivoted request values against the dictionary; the
    dictionary has one row per distinct label, and adaptive execution turns the
    join into a broadcast once its real size is known.
    """
    pairs = requests.select(
        "request_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(req).alias("column_name"),
                        F.lit(dic).alias("dictionary_column"),
                        F.col(req).alias("value"),
                    )
                    for req, dic in REQUEST_TO_DICTIONARY.items()
                ]
            )
        ),
    )
    known = dictionary.select(
        F.col("column_name").alias("dictionary_column"), F.col("label").alias("value")
    )
    return pairs.join(known, ["dictionary_column", "value"], "left_anti").select(
        "request_id", "column_name", "value"
    )


def as_model_input(requests: DataFrame) -> DataFrame:
    """Requests in the columns that the scoring model reads."""
    return requests.select(
        "request_id",
        "property_type",
        F.col("new_build").alias("old_new"),
        "duration",
        "county",
        sale_year("valuation_date").cast("double").alias("sale_year"),
        sale_month("valuation_date").cast("double").alias("sale_month"),
    )


def prediction_intervals(
    scored: DataFrame, residuals: DataFrame, coverage: float = 0.9, least: int = 20
) -> DataFrame:
    """Scored requests with the range that holds ``coverage`` of prices of their peers.

    ``residuals`` has one row per sale that the model has not seen: county, property_type and
    residual, its price less its prediction.  A request's peers are those with its county and
    type, compared exactly, or all of them if they are fewer than ``least`` or unknown.
    Returns request_id, prediction, n_residuals, lower_bound and upper_bound; the bounds are
    null without a prediction or without any residual.
    """
    peers = ["_county", "_type", "_everyone"]
    key = lambda county, kind, everyone: F.struct(
        *[column.alias(name) for column, name in zip([county, kind, F.lit(everyone)], peers)]
    )
    own, everyone = key(F.col("county"), F.col("property_type"), False), key(F.lit(""), F.lit(""), True)
    tail = (1 - coverage) / 2
    spread = exact_quantiles(
        residuals.select("residual", F.inline(F.array(own, everyone))),
        peers,
        "residual",
        {"_lower": tail, "_upper": 1 - tail},
    )
    enough = spread.where(~F.col("_everyone") & (F.col("n") >= least)).select(
        F.col("_county").alias("county"), F.col("_type").alias("property_type"), F.lit(True).alias("_enough")
    )
    placed = scored.join(enough, ["county", "property_type"], "left").select(
        "request_id", "prediction", F.when(F.col("_enough"), own).otherwise(everyone).alias("_peers")
    )
    placed = placed.select("request_id", "prediction", "_peers.*")
    return placed.join(spread, peers, "left").select(
        "request_id",
        "prediction",
        F.coalesce("n", F.lit(0)).alias("n_residuals"),
        (F.col("prediction") + F.col("_lower")).alias("lower_bound"),
        (F.col("prediction") + F.col("_upper")).alias("upper_bound"),
    )
