"""Sales of the same home, found in spite of typing errors in its address.

Addresses that agree in all but one of street, postcode and town form a block.  Only blocks
with several values are looked at.  There each value is listed under what one typing error can
make of it: itself without one character, or with two neighbours in order.  Equal entries link
addresses to one of them, so a block costs rows in proportion to its size and never pairs.
Linked addresses are joined to homes as connected groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.operators.graph import components
from parcelspark.operators.market import tidy
from parcelspark.session import kept

UNIT = ["paon", "saon"]
PLACE = ["street", "postcode", "town_city"]


def tidy_addresses(sales: DataFrame) -> DataFrame:
    """sale_id and the tidied address of every sale; missing parts are empty text."""
    columns = {name: tidy(name) for name in [*UNIT, *PLACE]}
    columns["postcode"] = F.replace(F.upper("postcode"), F.lit(" "), F.lit(""))
    return sales.select("sale_id", *[F.coalesce(column, F.lit("")).alias(name) for name, column in columns.items()])


def typing_entries(name: str) -> Column:
    """Entries (kind, text, at, whole) that texts one typing error apart have in common.

    Texts that share a 'replaced' or 'swapped' entry are one error apart.  A text under
    'missing' is one error apart from the one that is listed there as a whole.
    """
    text, length = F.col(name), F.length(name)
    part = lambda start, n: F.substr(text, start, n)
    entry = lambda kind, text, at, whole=False: F.struct(
        F.lit(kind).alias("kind"), text.alias("text"), at.cast("int").alias("at"), F.lit(whole).alias("whole")
    )
    without = lambda at: F.concat(part(F.lit(1), at - 1), part(at + 1, length))

    def ordered(at: Column) -> Column:
        one, two = part(at, F.lit(1)), part(at + 1, F.lit(1))
        return F.concat(part(F.lit(1), at - 1), F.least(one, two), F.greatest(one, two), part(at + 2, length))

    positions = F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>"))
    none = F.lit(0)
    each = lambda at: F.array(
        entry("missing", without(at), none), entry("replaced", without(at), at), entry("swapped", ordered(at), at)
    )
    return F.concat(F.array(entry("missing", text, none, True)), F.flatten(F.transform(positions, each)))


def address_links(addresses: DataFrame, differs: str) -> DataFrame:
    """Links (a, b) of addresses that agree in all but ``differs``, with one typing error there.

    A missing street is one typing error away from any other.
    """
    same = [*UNIT, *[name for name in PLACE if name != differs]]
    block = Window.partitionBy(*same)
    crowded = addresses if differs == "street" else addresses.where("street <> ''")
    crowded = crowded.withColumn("in_block", F.count(F.lit(1)).over(block)).where("in_block > 1")
    entries = typing_entries(differs)
    if differs == "street":
        anywhere = F.struct(F.lit("any street"), F.lit(""), F.lit(0), F.col("street") == "").cast(
            "struct<kind:string,text:string,at:int,whole:boolean>"
        )
        entries = F.when(F.col("street") == "", F.array(anywhere)).otherwise(F.concat(F.array(anywhere), entries))
    listed = crowded.select("node", *same, F.inline(entries))
    shared = Window.partitionBy(*same, "kind", "text", "at")
    mutual = F.col("kind").isin("replaced", "swapped")
    hub = F.when(mutual, F.min("node").over(shared)).otherwise(F.min(F.when(F.col("whole"), F.col("node"))).over(shared))
    return listed.select(F.col("node").alias("a"), hub.alias("b")).where("a <> b")


def matched_homes(sales: DataFrame) -> DataFrame:
    """The home of every sale: sale_id, home_id (its smallest sale_id) and n_sales.

    Two addresses match if their house and flat are equal and, of street, postcode and town,
    two are equal and the third is equal or one typing error away: a character added, left out
    or replaced, or two neighbours swapped.  A missing street counts as one error.  Matches
    connect, directly or through others.  An address without house, postcode or town is
    matched with no other, so each of its sales is a home of its own.
    """
    rows = tidy_addresses(sales)
    known = " AND ".join(f"{name} <> ''" for name in ("paon", "postcode", "town_city"))
    address = [*UNIT, *PLACE]
    nodes = rows.where(known).groupBy(*address).agg(F.min("sale_id").alias("node"), F.count(F.lit(1)).alias("n"))
    nodes = kept(nodes, "addresses")
    links = address_links(nodes, "street").union(address_links(nodes, "postcode")).union(address_links(nodes, "town_city"))
    joined = components(links).select(F.col("high").alias("node"), F.col("low").alias("home_id"))
    homes = nodes.join(joined, "node", "left").withColumn("home_id", F.coalesce("home_id", "node"))
    homes = kept(homes.select(*address, "home_id", "n"), "homes")
    sizes = homes.groupBy("home_id").agg(F.sum("n").alias("n_sales"))
    homes = homes.drop("n").join(sizes, "home_id")
    return rows.join(homes, address, "left").select(
        "sale_id", F.coalesce("home_id", "sale_id").alias("home_id"), F.coalesce("n_sales", F.lit(1)).alias("n_sales")
    )
