"""Removing personal data and the terms that give it away.

Addresses and numbers are found by pattern.  Then the corpus itself tells which other
terms reveal them: for each protected value e and each term t near its mentions, the
information that t leaves open about e is IC(e) - PMI(t, e) = -log2 p(e | t) bits, where
p(e | t) is the share of all occurrences of t that stand near e.  Terms that leave less
than a threshold open are generalised, those that leave less still are removed, wherever
they stand: a term gives the value away also far from it and in texts without it.

Everything is a DataFrame expression.  Positions count code points.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import kept_table

TERM = r"[\p{L}\p{N}]+"
MATCHES = "array<struct<start:int,value:string>>"
SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


class Pattern(NamedTuple):
    """A kind of personal data: what it looks like and what a match must satisfy.

    A run of characters that fails from its start fails from every later point too, so a
    search begins only where a run, or the rest after the last match, begins.  Repetitions
    never give characters back.  This keeps the search linear in long runs.
    """

    kind: str
    regex: str
    holds: Callable[[Column], Column]


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
PATTERNS = (
    Pattern(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    Pattern(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value.rlike(f"^{BYTE}([.]{BYTE}){{3}}$"),
    ),
    Pattern(
        "card",
        r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9]){11,}+",
        lambda value: F.length(digits(value)).between(12, 19) & F.call_function("luhn_check", digits(value)),
    ),
    Pattern(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(digits(value)).between(9, 15),
    ),
)
#: What stands in place of a value or of a term that reveals one.
PLACEHOLDERS = {
    "email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]",
    "number": "[NUMBER]", "term": "[TERM]", "removed": "",
}


def found(text: Column, regex: str) -> Column:
    """All matches as (start, value), from the lengths of matches and of the text between them."""
    values = F.regexp_extract_all(text, F.lit(regex), F.lit(0))
    both = F.arrays_zip(values.alias("value"), F.slice(F.split(text, regex, -1), 1, F.size(values)).alias("gap"))
    none = F.array().cast(MATCHES)

    def step(seen: Column, match: Column) -> Column:
        start = seen["at"] + F.length(match["gap"])
        match_at = F.array(F.struct(start.alias("start"), match["value"].alias("value")))
        return F.struct(
            (start + F.length(match["value"])).alias("at"), F.concat(seen["all"], match_at).alias("all")
        )

    listed = F.aggregate(both, F.struct(F.lit(0).alias("at"), none.alias("all")), step, lambda seen: seen["all"])
    return F.when(text.rlike(regex), listed).otherwise(none)


def personal_spans(text: Column) -> Column:
    """Spans (start, rank, kind, end, value) by start, then in the order of PATTERNS."""

    def spans(rank: int, pattern: Pattern) -> Column:
        valid = F.filter(found(text, pattern.regex), lambda m: pattern.holds(m["value"]))
        return F.transform(
            valid,
            lambda m: F.struct(
                m["start"].alias("start"),
                F.lit(rank).alias("rank"),
                F.lit(pattern.kind).alias("kind"),
                (m["start"] + F.length(m["value"])).alias("end"),
                m["value"].alias("value"),
            ),
        )

    return F.sort_array(F.concat(*[spans(rank, pattern) for rank, pattern in enumerate(PATTERNS)]))


def terms_near(text: Column, spans: Column, reach: int) -> Column:
    """For each span, the whole terms within `reach` characters of it that are in no span."""

    def of(span: Column) -> Column:
        begin = F.greatest(span["start"] - reach, F.lit(0))
        before = F.substring(text, begin + 1, span["start"] - begin)
        after = F.substring(text, span["end"] + 1, F.lit(reach))
        stop = span["end"] + F.length(after)

        def placed(part: Column, offset: Column) -> Column:
            return F.transform(
                found(part, TERM),
                lambda m: F.struct(
                    F.lower(m["value"]).alias("term"),
                    (m["start"] + offset).alias("start"),
                    (m["start"] + offset + F.length(m["value"])).alias("end"),
                ),
            )

        whole = F.filter(
            F.concat(placed(before, begin), placed(after, span["end"])),
            lambda t: ((t["start"] > begin) | (begin == 0))
            & ((t["end"] < stop) | (stop == F.length(text)))
            & ~F.exists(spans, lambda s: (s["start"] < t["end"]) & (s["end"] > t["start"])),
        )
        return F.struct(
            span["value"].alias("value"), F.xxhash64(before, after).alias("context"), whole.alias("terms")
        )

    return F.transform(spans, of)


def words_of(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower)


def revealing_terms(docs: DataFrame, mentions: DataFrame, least_contexts: int, open_bits: float) -> DataFrame:
    """Pairs (value, term) in which the term leaves less than `open_bits` of the value open.

    `mentions` has a row per term near a mention.  A pair counts only if it stands in at
    least `least_contexts` different contexts, so copies of one document prove nothing.
    Occurrences of the terms are counted over all documents.
    """
    pairs = (
        mentions.groupBy("value", "term")
        .agg(F.count_distinct("context").alias("contexts"), F.count_distinct("row_key", "start").alias("near"))
        .where(F.col("contexts") >= least_contexts)
    )
    pairs = kept_table(pairs, "term-pairs")
    words = docs.select(F.explode(words_of(F.col("text"))).alias("term"))
    counts = words.join(pairs.select("term").distinct(), "term", "left_semi").groupBy("term").count()
    left_open = -F.log2(F.col("near") / F.greatest("count", "near"))
    return pairs.join(counts, "term").withColumn("open_bits", left_open).where(F.col("open_bits") < open_bits)


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def terms_to_hide(
    docs: DataFrame, reach: int, least_contexts: int, general_bits: float, removal_bits: float
) -> DataFrame:
    """One row per text with revealing terms: row_key and a map from its terms to their kinds."""
    rows = docs.select(row_key().alias("row_key"), "text").withColumn("personal", personal_spans(F.col("text")))
    rows = rows.where(F.size("personal") > 0)
    near = kept_table(rows.select("row_key", terms_near(F.col("text"), F.col("personal"), reach).alias("near")), "near-terms")
    near = near.select("row_key", F.explode("near").alias("mention"))
    mentions = near.select("row_key", "mention.value", "mention.context", F.explode("mention.terms").alias("at"))
    mentions = mentions.select("row_key", "value", "context", "at.*")
    revealing = revealing_terms(docs, mentions, least_contexts, general_bits)
    revealing = revealing.groupBy("term").agg(F.min("open_bits").alias("open_bits"))
    kind = F.when(F.col("open_bits") < removal_bits, "removed").when(F.col("term").rlike("^[0-9]+$"), "number")
    revealing = kept_table(revealing.select("term", kind.otherwise("term").alias("kind")), "revealing-terms")
    words = docs.select(row_key().alias("row_key"), F.explode(F.array_distinct(words_of(F.col("text")))).alias("term"))
    hidden = F.map_from_entries(F.collect_set(F.struct("term", "kind")))
    return kept_table(words.join(revealing, "term").groupBy("row_key").agg(hidden.alias("hidden")), "terms-to-hide")


def term_spans(text: Column, hidden: Column, personal: Column) -> Column:
    """Spans of all occurrences of the hidden terms that are in no personal span."""
    values = F.regexp_extract_all(text, F.lit(TERM), F.lit(0))
    both = F.arrays_zip(values.alias("value"), F.slice(F.split(text, TERM, -1), 1, F.size(values)).alias("gap"))
    none = F.array().cast(SPANS)

    def step(seen: Column, match: Column) -> Column:
        start = seen["at"] + F.length(match["gap"])
        end = start + F.length(match["value"])
        term = F.lower(match["value"])
        span = F.struct(
            start.alias("start"), F.lit(len(PATTERNS)).alias("rank"), hidden[term].alias("kind"), end.alias("end"), term.alias("value")
        )
        more = F.when(hidden[term].isNotNull(), F.concat(seen["all"], F.array(span).cast(SPANS))).otherwise(seen["all"])
        return F.struct(end.alias("at"), more.alias("all"))

    placed = F.aggregate(both, F.struct(F.lit(0).alias("at"), none.alias("all")), step, lambda seen: seen["all"])
    outside = F.filter(placed, lambda t: ~F.exists(personal, lambda s: (s["start"] < t["end"]) & (s["end"] > t["start"])))
    return F.when(hidden.isNotNull(), outside).otherwise(none)


def with_spans(docs: DataFrame, *limits: float) -> DataFrame:
    """Each row of `docs` as `row`, with its personal spans and, in `spans`, also those of revealing terms."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), row_key().alias("row_key"))
    rows = rows.join(terms_to_hide(docs, *limits), "row_key", "left")
    text = F.coalesce(F.col("row")["text"], F.lit(""))
    rows = rows.withColumn("personal", personal_spans(text).cast(SPANS))
    return rows.withColumn("spans", F.sort_array(F.concat("personal", term_spans(text, F.col("hidden"), F.col("personal")))))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(
    docs: DataFrame,
    reach: int = 60,
    least_contexts: int = 3,
    general_bits: float = 1.0,
    removal_bits: float = 0.4,
) -> DataFrame:
    """Where each text holds personal data or terms that reveal it; one row per input row.

    Returns doc_id, the number of matches of each kind, a digest of the matches by pattern,
    and all spans as kind:start:end.  Null and empty texts have none.  Equal rows get equal
    results, also if they repeat; no rows give no rows.
    """
    rows = with_spans(docs.select("doc_id", "text"), reach, least_contexts, general_bits, removal_bits)
    personal = F.col("personal")

    def number_of(kind: str) -> Column:
        return F.size(F.filter(personal, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [number_of(pattern.kind) for pattern in PATTERNS]
    return rows.select(
        "row.doc_id", *counts, F.sha2(listed(personal), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced; of overlapping spans the first one's placeholder stands for all."""
    names = F.create_map(*[F.lit(x) for pair in PLACEHOLDERS.items() for x in pair])

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        added = F.array(F.concat(between, names[span["kind"]]))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], F.concat(done["parts"], added)).otherwise(done["parts"]).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def sanitised(
    docs: DataFrame,
    reach: int = 60,
    least_contexts: int = 3,
    general_bits: float = 1.0,
    removal_bits: float = 0.4,
) -> DataFrame:
    """The documents with personal data and revealing terms replaced in their text.

    Keeps every row and column; n_chars, if there is one, is the new length.  A null text
    stays null.
    """
    rows = with_spans(docs, reach, least_contexts, general_bits, removal_bits)
    rows = rows.withColumn("text", redacted(F.col("row")["text"], F.col("spans")))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
