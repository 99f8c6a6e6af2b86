"""Exact quantiles of groups of any size.

A quantile is found by selection, not by sorting: each pass cuts the range of values that must
hold it into PARTS, counts every part with a partial aggregate, and keeps the part with the
wanted position.  A group's values are never gathered or ordered in one task, and repeated
values cost nothing more.  A few passes suffice, since each divides the values left by PARTS.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.session import kept

PARTS = 4096
RANGE = ["_low", "_high"]


def _selected(rows: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """Narrow the range of each wanted position to the part that holds it, by one pass over ``rows``."""
    ranges = wanted.select(*keys, *RANGE).distinct()
    width = F.col("_high") - F.col("_low")
    part = F.least(F.floor((F.col("_value") - F.col("_low")) / width * PARTS), F.lit(PARTS - 1))
    counted = (
        rows.join(ranges, keys)
        .where("_value >= _low AND _value <= _high")
        .groupBy(*keys, *RANGE, part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_value").alias("_first"), F.max("_value").alias("_last"))
    )
    in_order = Window.partitionBy(*keys, *RANGE).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    counted = counted.withColumn("_before", F.sum("_n").over(in_order) - F.col("_n"))
    holds = (F.col("_at") >= F.col("_before")) & (F.col("_at") < F.col("_before") + F.col("_n"))
    return (
        wanted.join(counted, [*keys, *RANGE])
        .where(holds)
        .select(*keys, "_place", (F.col("_at") - F.col("_before")).alias("_at"), F.col("_first").alias("_low"), F.col("_last").alias("_high"))
    )


def exact_quantiles(rows: DataFrame, by: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Quantiles of ``value`` per group: ``by``, n (values), then one double column per quantile.

    The quantile p of n sorted values lies at position p * (n - 1), counted from 0, between
    its neighbours in proportion.  Null values are left out, and so are groups with a null in
    ``by``.  ``rows`` is scanned once per pass; keep it as a table if it is costly to compute.
    """
    keys = [*by, "_all"]
    rows = rows.select(*by, F.col(value).cast("double").alias("_value"), F.lit(True).alias("_all")).where("_value IS NOT NULL")
    groups = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_value").alias("_low"), F.max("_value").alias("_high"))
    groups = kept(groups, "quantile-groups")
    position = {name: p * (F.col("n") - 1) for name, p in quantiles.items()}
    places = [
        F.struct(F.lit(f"{name} {side}").alias("_place"), rounded(position[name]).cast("long").alias("_at"))
        for name in quantiles
        for side, rounded in (("below", F.floor), ("above", F.ceil))
    ]
    wanted = groups.select(*keys, *RANGE, F.inline(F.array(*places)))
    found = wanted.where("_low = _high").select(*keys, "_place", "_low")
    wanted = wanted.where("_low < _high")
    while not wanted.isEmpty():
        narrowed = kept(_selected(rows, wanted, keys), "quantile-ranges")
        found = found.unionByName(narrowed.where("_low = _high").select(*keys, "_place", "_low"))
        wanted = narrowed.where("_low < _high")
    at = lambda name, side: F.max(F.when(F.col("_place") == f"{name} {side}", F.col("_low")))
    ends = found.groupBy(*keys).agg(
        *[at(name, side).alias(f"{name} {side}") for name in quantiles for side in ("below", "above")]
    )
    share = {name: position[name] - F.floor(position[name]) for name in quantiles}
    between = lambda name: F.col(f"`{name} below`") * (1 - share[name]) + F.col(f"`{name} above`") * share[name]
    return groups.join(ends, keys).select(*by, "n", *[between(name).alias(name) for name in quantiles])
