"""Finding benchmark questions in a corpus, also with other numbers, names or units.

Words are reduced to templates: numbers, names and units become typed placeholders, other
words lose case and outer punctuation.  Windows of template words are joined by hash with
those of the benchmark, and a pair counts only if one set of values can be exchanged for
the other consistently: equal values on one side stand where equal values stand on the
other.  A capitalised word that opens a sentence may be a name or not, so windows with such
words are compared in both readings.  Templates that are mostly placeholders would match
too much, so windows are also compared by their own words: a verbatim copy is always found.

Only windows that a bitmap of the benchmark's hashes lets through reach the join.  The
bitmap has a fixed size, whatever the size of the benchmark; what it lets through by chance
the join removes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import kept_table
from parcelspark.llm.words import each_words, find_words, inside, window_hashes

BITMAP_BITS = 26
#: Units of measure, money and time, as they stand after a number.
UNITS = (
    "mm cm m km in ft yd mi miles g kg mg t lb lbs oz ml cl l litres liters gallons "
    "s sec seconds min minutes h hours days weeks months years mph kmh kph w kw v "
    "euros dollars pounds cents percent degrees"
).split()
#: Words that often open a sentence and are no names there.
OPENERS = (
    "after all an and are as at before but by can did do does each every find first for from given he her his how "
    "if in is it its let my next of on one our she so that the their then there these they this to two was we were "
    "what when where which while who why with you your"
).split()
NUMBER, NAME, UNIT = np.uint64(11), np.uint64(13), np.uint64(17)
WINDOWS = "key long, place long, hash long, width int, slots array<long>"

SOLID = np.zeros(256, bool)
for first, last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    SOLID[first : last + 1] = True
DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True
ENDS_SENTENCE = np.isin(np.arange(256), [ord(c) for c in ".!?:"])


def hashes_of(words: list[str]) -> np.ndarray:
    data = " ".join(words).encode()
    return find_words(np.frombuffer(data, np.uint8), np.array([0, len(data)]), lower=True).hashes()


UNIT_HASHES = np.sort(hashes_of(UNITS))
OPENER_HASHES = np.sort(hashes_of(OPENERS))


def template(found) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template code and value hash of each word, placeholders, possible names, and where texts begin.

    Words without a letter or digit are left out.  A capital makes a name, but only a
    possible one where the word opens a sentence, a line or the text.
    """
    data, n = found.data, len(found.data)
    places = np.arange(n)
    last = np.maximum.accumulate(np.where(SOLID[data], places, -1))
    after = np.minimum.accumulate(np.where(SOLID[data], places, n)[::-1])[::-1]
    kept = after[found.start] < found.end
    start, stop = after[found.start[kept]], last[found.end[kept] - 1] + 1
    first = np.concatenate([[0], np.cumsum(kept)])[found.first]
    values = found.span_hash(start, stop)
    digits = np.concatenate([[0], np.cumsum(DIGIT[data])])
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    raw_start, raw_end = found.start[kept], found.end[kept]
    opens = np.ones(len(start), bool)
    opens[1:] = ENDS_SENTENCE[data[raw_end[:-1] - 1]] | (lines[raw_start[1:]] > lines[raw_end[:-1]])
    opens[first[:-1][first[:-1] < len(opens)]] = True
    head = data[start]
    follow = data[np.minimum(start + 1, n - 1)]
    capital = ((head >= 65) & (head <= 90)) | ((head == 0xC3) & (follow >= 0x80) & (follow <= 0x9E))
    codes = values.copy()
    name, number = capital & ~opens, digits[stop] > digits[start]
    unit = np.zeros(len(codes), bool)
    unit[1:] = number[:-1]
    unit &= np.isin(values, UNIT_HASHES)
    codes[name], codes[unit], codes[number] = NAME, UNIT, NUMBER
    slot = name | unit | number
    return codes, values, slot, capital & ~slot & ~np.isin(values, OPENER_HASHES), first


def within(marked: np.ndarray, width: int) -> np.ndarray:
    """How many of each `width` consecutive words are marked."""
    before = np.concatenate([[0], np.cumsum(marked)])
    return before[width:] - before[:-width]


def template_windows(df: DataFrame, width: int, bitmap: np.ndarray | None, widths: tuple[int, ...] = ()) -> DataFrame:
    """Windows of the texts of (key, text) as rows of WINDOWS.

    A window comes as a template, again with possible names as names, and with no placeholders
    at all; `place` is the same for all of these.  Templates with more than half placeholders
    and readings that change nothing are left out.  Without a bitmap the texts are benchmark items: one with fewer than
    `width` words is a single window, and a window that opens an item comes again with its
    first word as a name, as it looks within a sentence.  With a bitmap only windows in it
    are given, of `width` and of the shorter `widths`.
    """
    shared = df.sparkSession.sparkContext.broadcast(bitmap)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        place = TaskContext.get().partitionId() << 40
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for at, to, found in each_words(batch.column("text"), lower=True):
                codes, values, slot, possible, first = template(found)
                sizes = np.diff(first)
                own = keys[np.repeat(np.arange(at, to), sizes)]
                wanted = (width, *widths) if bits is not None else (width, *np.unique(sizes[(sizes > 0) & (sizes < width)]))
                readings = [(codes, slot), (np.where(possible, NAME, codes), slot | possible), (values, np.zeros_like(slot))]
                for w in map(int, wanted):
                    n = len(codes) - w + 1
                    if n <= 0:
                        continue
                    whole = inside(first, w, n)
                    if bits is None and w < width:
                        whole &= np.repeat(sizes, sizes)[:n] == w
                    for read, flags in readings:
                        ok = whole & (2 * within(flags, w) <= w)
                        if read is not codes:
                            ok &= within(read != codes, w) > 0
                        hashes = window_hashes(read, w)
                        if bits is not None:
                            bit = hashes >> np.uint64(64 - BITMAP_BITS)
                            ok &= (bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                        chosen = np.flatnonzero(ok)
                        yield made(own[chosen], place + chosen, hashes[chosen], w, chosen, flags, values)
                        opening = chosen[np.isin(chosen, first[:-1])]
                        if bits is None and read is not values and len(opening):
                            named, flags = read.copy(), flags.copy()
                            named[opening], flags[opening] = NAME, True
                            yield made(own[opening], place + opening, window_hashes(named, w)[opening], w, opening, flags, values)
                place += len(codes)

    def made(keys, place, hashes, w, chosen, slot, values) -> pa.RecordBatch:
        places = chosen[:, None] + np.arange(w)
        flags = slot[places] if len(chosen) else np.zeros((0, w), bool)
        ends = np.concatenate([[0], np.cumsum(flags.sum(axis=1))]).astype(np.int32)
        slots = pa.ListArray.from_arrays(pa.array(ends), pa.array(values[places[flags]].view(np.int64)))
        columns = [pa.array(keys, pa.int64()), pa.array(place, pa.int64()), pa.array(hashes.view(np.int64))]
        columns += [pa.array(np.full(len(chosen), w, np.int32)), slots]
        return pa.RecordBatch.from_arrays(columns, names=["key", "place", "hash", "width", "slots"])

    return df.select("key", "text").mapInArrow(rows, WINDOWS)


def bitmap_of(windows: DataFrame) -> np.ndarray:
    """A bitmap of the windows' hashes; partial bitmaps come to the driver one by one."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << BITMAP_BITS, bool)
        for batch in batches:
            seen[batch.column("hash").to_numpy().view(np.uint64) >> np.uint64(64 - BITMAP_BITS)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(seen, bitorder="little").tobytes()])], names=["bits"])

    whole = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for row in windows.select("hash").coalesce(8).mapInArrow(partial, "bits binary").toLocalIterator():
        whole |= np.frombuffer(row["bits"], np.uint8)
    return whole


def leaked_windows(docs: DataFrame, benchmark: DataFrame, width: int) -> DataFrame:
    """Pairs (key, item) of rows of docs (key, text) and items, with the number of matching windows."""
    items = kept_table(
        template_windows(benchmark.select(F.col("item_id").cast("long").alias("key"), "text"), width, None), "benchmark-windows"
    )
    shorter = [row["width"] for row in items.where(F.col("width") < width).select("width").distinct().collect()]
    hits = kept_table(template_windows(docs, width, bitmap_of(items), tuple(sorted(shorter))), "template-hits")
    theirs = items.select(F.col("key").alias("item_id"), "hash", "width", F.col("slots").alias("item_slots"))
    pairs = F.array_distinct(F.arrays_zip("slots", "item_slots"))
    consistent = (F.size(pairs) == F.size(F.array_distinct("slots"))) & (F.size(pairs) == F.size(F.array_distinct("item_slots")))
    same = F.col("slots") == F.col("item_slots")
    return (
        hits.join(theirs, ["hash", "width"])
        .where(consistent)
        .groupBy("key", "item_id", "place")
        .agg(F.some(same).alias("same"))
        .groupBy("key", "item_id")
        .agg(F.count("*").alias("n_windows"), F.every("same").alias("verbatim"))
    )


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """Documents that hold a benchmark question, with the question: doc_id, item_id, n_windows, verbatim.

    One row per pair with at least one matching window of `width` words; verbatim tells
    whether all values are the item's own.  Documents without a match are not listed, nor are
    null or blank texts and items.  Repeated rows count together; an empty table on either
    side gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("key"), "text")
    return leaked_windows(rows, benchmark, width).withColumnRenamed("key", "doc_id")


def without_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """The rows of `docs` that hold no benchmark question, with all their columns."""
    key = F.xxhash64("doc_id", "text")
    leaked = leaked_windows(docs.select(key.alias("key"), "text"), benchmark, width)
    leaked = kept_table(leaked.select(F.col("key").alias("leaked")).distinct(), "leaked-rows")
    return docs.join(leaked, key == leaked["leaked"], "left_anti")
