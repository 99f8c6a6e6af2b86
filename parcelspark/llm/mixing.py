"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the word budget by its weight.  A source whose share
exceeds its cap (a maximum number of epochs over its own words) is clamped there,
and the excess goes to the others by weight until no source is above its cap.  A
source is then repeated whole as often as its target allows, and a seeded sample of
its documents once more.

All steps are DataFrame operations.  Documents are only aggregated (by source and
hash bucket, combined before the shuffle) and joined with one row per source, so a
source with most of the rows needs no task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.llm.tables import WORD_PATTERN, kept_table

#: Hash buckets per source; only one bucket of each source is looked at document by document.
BUCKET_BITS = 12


def word_count(text: str) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN + "+")), F.lit(0)).cast("long")


def draw_key(seed: int, *columns: str) -> Column:
    """A repeatable draw in 0 .. 2**63 - 1 for each row."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Weigh sources in order of their name (code points, null last) by `weights`, repeated."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    options = F.array(*[F.lit(float(w)) for w in weights])
    rank = F.row_number().over(order) - 1
    return sources.withColumn("weight", F.get(options, rank % len(weights)))


def water_fill(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Add `target`, the words to take from each source, to (source, source_size, weight).

    Sources are looked at in order of cap / weight, the order in which rising water
    reaches their caps.  A source is clamped if its part of what the earlier ones left
    reaches its cap; the others share the rest by weight.  The window runs over one row
    per source.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        sources.withColumn("cap", F.when(F.col("weight") > 0, cap).otherwise(0.0))
        .withColumn("fills_at", F.coalesce(F.try_divide("cap", "weight"), F.lit(0.0)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(budget_share)))
        .withColumn("level", F.coalesce(F.try_divide(left, F.sum("weight").over(after)), F.lit(0.0)))
        .withColumn("clamped", F.col("level") >= F.col("fills_at"))
        .withColumn("water", F.min(F.when(~F.col("clamped"), F.struct("fills_at", "level"))).over(everything)["level"])
        .withColumn("target", F.when(F.col("clamped"), F.col("cap")).otherwise(F.col("weight") * F.col("water")))
        .select("source", "source_size", "weight", "target")
    )


def beside(rows: DataFrame, by_source: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows with a table of one row per source; a null source matches itself."""
    side = by_source.withColumnRenamed("source", "_source")
    return rows.join(side, rows["source"].eqNullSafe(side["_source"]), how).drop("_source")


def mixing_plan(
    sized: DataFrame, weights: DataFrame | tuple[float, ...], budget_share: float, max_epochs: float
) -> DataFrame:
    """One row per source: its target, whole repetitions, and which documents come once more.

    `sized` has source, size and draw.  Documents come once more in order of their draw
    while they fit the target; one further document, the one nearest in size to what is
    still missing, closes the gap.
    """
    bucket = F.shiftright("draw", 63 - BUCKET_BITS)
    buckets = kept_table(
        sized.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words")), "mix-buckets"
    )
    sources = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    if isinstance(weights, DataFrame):
        named = weights.select("source", F.col("weight").cast("double").alias("weight"))
        sources = beside(sources, named, "left").fillna(0.0, ["weight"])
    else:
        sources = cyclic_weights(sources, weights)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = water_fill(sources, budget_share, max_epochs).withColumn("whole", whole)
    targets = targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = kept_table(targets.coalesce(1), "mix-targets")

    # The bucket in which the running total of words passes the rest.
    total = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    edges = (
        beside(buckets, targets.select("source", "rest"))
        .withColumn("below", total - F.col("words"))
        .where((F.col("below") <= F.col("rest")) & (F.col("rest") < F.col("below") + F.col("words")))
        .select("source", F.col("bucket").alias("edge"), "below", "rest")
    )
    edges = kept_table(edges.coalesce(1), "mix-edges")
    # Within that bucket, document by document.
    by_draw = Window.partitionBy("source").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)
    fitting = (
        beside(sized.select("source", "size", "draw"), edges)
        .where(bucket == F.col("edge"))
        .withColumn("upto", F.col("below") + F.sum("size").over(by_draw))
        .where(F.col("upto") <= F.col("rest"))
        .groupBy("source")
        .agg(F.max("draw").alias("last_fitting"), F.max("upto").alias("sampled"))
    )
    before_edge = F.shiftleft(F.col("edge").cast("long"), 63 - BUCKET_BITS) - 1
    cuts = beside(edges, fitting, "left").select(
        "source",
        F.coalesce("last_fitting", before_edge).alias("cut"),
        (F.col("rest") - F.coalesce("sampled", "below")).alias("gap"),
    )
    cuts = kept_table(cuts.coalesce(1), "mix-cuts")
    distance = F.abs(F.col("size") - F.col("gap"))
    closing = (
        beside(sized.select("source", "size", "draw"), cuts)
        .where((F.col("draw") > F.col("cut")) & (distance < F.col("gap")))
        .groupBy("source")
        .agg(F.min(F.struct(distance.alias("distance"), "draw"))["draw"].alias("closing"))
    )
    plan = beside(beside(targets.drop("rest", "weight"), cuts.drop("gap"), "left"), closing, "left")
    return kept_table(plan.coalesce(1), "mix-plan")


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add source_size, target and copies, how often the mix takes each document."""
    once_more = (F.col("draw") <= F.col("cut")) | (F.col("draw") == F.col("closing"))
    return (
        beside(sized, plan)
        .withColumn("copies", (F.col("whole") + F.coalesce(once_more, F.lit(False)).cast("long")).cast("long"))
        .drop("whole", "cut", "closing", "draw")
    )


def mix_shares(
    docs: DataFrame,
    weights: DataFrame | tuple[float, ...] = (3.0, 1.0, 2.0),
    budget_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """How many words the mix takes of each document.

    `weights` is a table (source, weight), where sources without a row weigh 0, or a tuple
    given out in turn to the sources in order of their names.  The budget is `budget_share`
    times all words.  Returns one row per input row: doc_id, size, source_size, target,
    taken, source, copies.  A null or blank text has size 0 and takes nothing; null is a source
    like any other; rows equal in doc_id and text are drawn together; no rows give no rows.
    """
    sized = docs.select(
        "doc_id", "source", word_count("text").alias("size"), draw_key(seed, "doc_id", "text").alias("draw")
    )
    sized = kept_table(sized, "mix-sizes")
    mixed = with_copies(sized, mixing_plan(sized, weights, budget_share, max_epochs))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame | tuple[float, ...] = (3.0, 1.0, 2.0),
    budget_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """The mixed corpus itself: each row of `docs` as often as the mix takes it.

    Repetitions of a document are equal rows.  Odd rows count as in `mix_shares`.
    """
    names = docs.columns
    draw = draw_key(seed, "doc_id", "text").alias("draw")
    sized = kept_table(docs.select("source", word_count("text").alias("size"), draw), "mix-sizes")
    plan = mixing_plan(sized, weights, budget_share, max_epochs)
    whole = docs.select("source", draw, F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    taken = with_copies(whole, plan).where(F.col("copies") > 0)
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return taken.select("row", copies.alias("copy")).select("row.*")
