"""Spelling variants: words that differ by one inserted, deleted or replaced character.

A permuterm index holds every rotation of a word that is closed by a terminator.  The
rotation that brings a character to the end has all the rest of the word before it, so words
that differ in that character alone are neighbours in the sorted rotations, with one common
prefix; a word that lacks the character is that prefix itself.  Each such range of rotations
is scanned once.  A range holds at most one word per character that can stand in the gap, and
tells each of them only how many neighbours it has and which is the most frequent, so no
pairs are made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.llm.tables import kept_table

#: Runs of Latin letters, accented ones included.
LETTERS = r"[A-Za-zÀ-ÿ]+"
TERMINATOR = "\0"
CAPITALS = "".join(map(chr, range(ord("A"), ord("Z") + 1)))


def words_of(docs: DataFrame, least_length: int = 5) -> DataFrame:
    """(doc_id, word) for each run of letters in the texts, A-Z in lower case; a null text has none."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    lower = F.when(F.lower("word") == F.col("word"), F.col("word")).otherwise(
        F.translate("word", CAPITALS, CAPITALS.lower())
    )
    return runs.where(F.length("word") >= least_length).select("doc_id", lower.alias("word"))


def rotations(words: DataFrame) -> DataFrame:
    """Prefix ranges of the permuterm index that each of the distinct words stands in.

    `whole` rows are complete rotations.  The others lack their last character; `closes` marks
    the last of equal characters in a row, so that leaving out one of them counts once.
    """
    length, at = F.length("word"), F.col("at")
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), length)).alias("at")).select(
        "word",
        "n",
        F.concat(F.substr("word", at + 1), F.lit(TERMINATOR), F.substr("word", F.lit(1), at)).alias("rotation"),
        (at > 0).alias("can_lose"),
        (F.substr("word", at, F.lit(1)) != F.substr("word", at + 1, F.lit(1))).alias("closes"),
    )
    entry = lambda prefix, whole, closes: F.struct(prefix.alias("prefix"), whole.alias("whole"), closes.alias("closes"))
    complete = entry(F.col("rotation"), F.lit(True), F.lit(False))
    shortened = entry(F.substr("rotation", F.lit(1), length), F.lit(False), F.col("closes"))
    entries = F.when(F.col("can_lose"), F.array(complete, shortened)).otherwise(F.array(complete))
    return turned.select("word", "n", F.inline(entries))


def neighbours(words: DataFrame) -> DataFrame:
    """For each word with near words: their number, and the most frequent (ties: first in code-point order)."""
    me = F.struct((-F.col("n")).alias("minus_n"), "word")
    in_range = Window.partitionBy("prefix").orderBy("whole", "minus_n", "word").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    over = lambda column, name: column.over(in_range).alias(name)
    replaced = ~F.col("whole")
    scanned = (
        rotations(words)
        .withColumns({"minus_n": -F.col("n"), "me": me})
        .select(
            "word",
            "whole",
            "closes",
            over(F.count(F.when(replaced, 1)), "n_replaced"),
            over(F.nth_value(F.when(replaced, F.col("me")), 1), "best"),
            over(F.nth_value(F.when(replaced, F.col("me")), 2), "second"),
            over(F.count(F.when(F.col("closes"), 1)), "n_longer"),
            over(F.min(F.when(F.col("closes"), F.col("me"))), "best_longer"),
            over(F.max(F.when(F.col("whole"), F.col("me"))), "shorter"),
        )
    )
    shorter = F.when(F.col("closes"), F.col("shorter"))
    other = F.when(F.col("best.word") == F.col("word"), F.col("second")).otherwise(F.col("best"))
    found = scanned.select(
        "word",
        F.when(F.col("whole"), F.col("n_longer"))
        .otherwise(F.col("n_replaced") - 1 + shorter.isNotNull().cast("int"))
        .alias("n_near"),
        F.when(F.col("whole"), F.col("best_longer")).otherwise(F.least(other, shorter)).alias("nearest"),
    )
    return found.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("nearest").alias("nearest"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following `form` from each word ends; each round doubles the steps taken."""
    found = kept_table(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = kept_table(
            found.join(onward, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "spelling-roots",
        )
        if found.where("moved").isEmpty():
            return found.drop("moved")
        found = found.drop("moved")


def spelling_variants(occurrences: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Distinct words of the column `word`, each with the more usual spelling near it.

    Words shorter than `least_length` characters, rarer than `least_count` occurrences, null,
    or holding the character U+0000 are left out.  Returns one row per word: word, form (the
    most frequent near word, if it occurs at least twice as often), root (where following
    forms ends; the word itself if it has none), n (occurrences), n_near (near words) and
    form_n (occurrences of the form).  Every row of the input counts; no rows give no rows.
    """
    usable = (F.length("word") >= least_length) & ~F.contains("word", F.lit(TERMINATOR))
    words = occurrences.where(usable).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    words = kept_table(words, "spelling-words")
    near = neighbours(words).select("word", "n_near", "nearest.word", (-F.col("nearest.minus_n")).alias("near_n"))
    near = near.toDF("word", "n_near", "near_word", "near_n")
    usual = F.col("near_n") >= 2 * F.col("n")
    judged = kept_table(
        words.join(near, "word", "left").select(
            "word",
            F.when(usual, F.col("near_word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("near_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    ends = roots(judged.where("form IS NOT NULL"))
    return judged.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
