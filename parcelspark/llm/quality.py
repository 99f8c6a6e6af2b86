"""Quality rules for text: a table of thresholds compiled into one projection.

Each rule names a ratio of two measures and the range it must lie in.  Measures and
rules become one chain of column expressions over each row, without a shuffle and
without user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import WORD_PATTERN

WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
#: Frequent function words of the corpus languages.
STOP_WORDS = (
    "the of and to in a is that it for with as this by on was be are "
    "de la que el en y los del las un por con para no su al se es una lo "
    "le les des et est une pour dans qui pas sur au il elle du "
    "der die und das den von zu mit ist auf nicht ein eine für dem"
).split()


class Rule(NamedTuple):
    """Text passes if low <= numerator / denominator <= high; a zero denominator passes."""

    name: str
    numerator: str
    denominator: str
    low: float
    high: float


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 14.0),
    Rule("symbols_per_word", "n_symbols", "n_words", 0.0, 0.3),
    Rule("stop_word_share", "n_stop_words", "n_words", 0.02, 1.0),
    Rule("repeated_line_share", "n_dup_lines", "n_lines", 0.0, 0.6),
)


def word_measures(docs: DataFrame) -> DataFrame:
    """Add the measures that rules refer to; each step reuses the arrays of the one before."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Hashes of 1, 2, 4 and 8 words: each step joins two neighbouring windows of the last.
    doubled = lambda width: F.transform("windows", lambda h, i: F.xxhash64(h, F.get("windows", i + width)))
    found = (
        docs.withColumn("words", F.regexp_extract_all(text, F.lit(f"({WORD_PATTERN}+)"), F.lit(1)))
        .withColumn("lines", lines)
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("windows", F.transform("words", lambda w: F.xxhash64(w)))
        .withColumn("windows", doubled(1))
        .withColumn("windows", doubled(2))
        .withColumn("windows", doubled(4))
        .withColumn("windows", F.slice("windows", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))))
    )
    # Only a text in which some window recurs has its windows sorted.
    recurs = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    at = F.col("ordered")
    same = F.filter(
        at,
        lambda w, i: F.coalesce((i > 0) & (F.get(at, i - 1)["hash"] == w["hash"]), F.lit(False))
        | F.coalesce(F.get(at, i + 1)["hash"] == w["hash"], F.lit(False)),
    )
    starts = F.col("starts")
    steps = F.transform(starts, lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))))
    return (
        found.withColumn("ordered", F.when(recurs, ordered))
        .withColumn("starts", F.when(F.col("ordered").isNotNull(), F.sort_array(F.transform(same, lambda w: w["at"]))))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(steps, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))
        .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_lines", F.size("lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
        .withColumn("n_stop_words", F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long"))
        .drop("words", "lines", "windows", "ordered", "starts")
    )


def compiled(rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a row breaks, as one expression."""
    broken = []
    for rule in rules:
        ratio = F.try_divide(F.col(rule.numerator), F.col(rule.denominator))
        broken.append(F.when(~ratio.between(rule.low, rule.high), F.lit(rule.name)))
    return F.array_compact(F.array(*broken))


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measures, broken rules and verdict for each document; one row per input row.

    A text fails at once with fewer than 20 words or with more than 30% of its words in
    windows of eight words that recur in it.  A null or blank text has no words and so fails.
    Repeated rows are judged alike; no rows give no rows.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (
        word_measures(docs.select("doc_id", "text"))
        .withColumn("base_failed", failed)
        .withColumn("broken_rules", compiled(rules))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules",
        )
    )
