"""Removing byte strings that occur more than once, with an enhanced suffix array.

A string of LENGTH bytes holds GRAM-byte pieces; the piece with the smallest hash anchors
it, and equal strings have equal anchors at the same offset.  Positions are therefore
grouped by anchor, each with its context, the bytes that any string around it can reach.
Equal contexts count as one.  Within a group the contexts to the right of the anchor form
a sparse suffix array; a stack scan over its common prefixes yields the intervals of the
prefix tree, and in each interval the contexts to the left, which are sorted only once, tell
how far its members extend together.  Members that reach LENGTH with another one are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import kept_table
from parcelspark.llm.words import CODES, _Powers, mixed, pieces, string_buffers

LENGTH = 400
GRAM = 32
#: How far a string of LENGTH bytes reaches before its anchor, and from it on.
LEFT, RIGHT = LENGTH - GRAM, LENGTH
GROUP_ROWS = 20_000


def sliding(values: np.ndarray, width: int, least: bool) -> np.ndarray:
    """Minimum or maximum of each `width` consecutive values, from running ones within blocks."""
    pick, fill = (np.minimum, values.max()) if least else (np.maximum, values.min())
    size = -(-len(values) // width) * width
    blocks = np.full(size, fill, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    upto = pick.accumulate(blocks, axis=1).ravel()
    on = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return pick(on[:n], upto[width - 1 : width - 1 + n])


def anchor_places(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors of all strings of LENGTH bytes within texts: their places and hashes."""
    n = len(data) - GRAM + 1
    none = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if n < LENGTH - GRAM + 1:
        return none
    up, down = _Powers.upto(len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(CODES[data] * up[: len(data)])])
    hashes = mixed((sums[GRAM:] - sums[:-GRAM]) * down[:n])
    order = (hashes >> np.uint64(33)).astype(np.uint32)
    for back in range(1, GRAM):
        across = borders[1:-1] - back
        order[across[(across >= 0) & (across < n)]] = 0xFFFFFFFF
    span = LENGTH - GRAM + 1
    least = sliding(order, span, True)
    within = np.ones(len(least), bool)
    for a, b in zip(borders, borders[1:]):
        within[max(a, b - LENGTH + 1) : b] = False
    least = np.where(within, least, 0)
    padded = np.concatenate([np.zeros(span - 1, np.uint32), least, np.zeros(span - 1, np.uint32)])
    found = np.flatnonzero((sliding(padded, span, False) == order) & (order < 0xFFFFFFFF))
    return found, hashes[found]


def digest(part: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(part, digest_size=8).digest(), "little", signed=True)


def anchored(docs: DataFrame) -> DataFrame:
    """Rows (key, at, anchor, context) for every anchor of the texts of (key, text); context is a digest."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            for first, last, data, borders in pieces(batch.column("text")):
                places, hashes = anchor_places(data, borders)
                text = np.searchsorted(borders, places, "right") - 1
                start = np.maximum(borders[text], places - LEFT)
                stop = np.minimum(borders[text + 1], places + RIGHT)
                whole = data.tobytes()
                context = [
                    digest(b"%d " % (p - a) + whole[a:b]) for p, a, b in zip(places.tolist(), start.tolist(), stop.tolist())
                ]
                columns = [keys[first:last][text], places - borders[text], hashes.view(np.int64), np.array(context, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "at", "anchor", "context"])

    return docs.select("key", "text").mapInArrow(rows, "key long, at long, anchor long, context long")


def contexts(places: DataFrame) -> DataFrame:
    """Bytes before and from each anchor, for rows (text, places) with places as structs (at, anchor, context, copies)."""
    names = ["anchor", "context", "copies", "before", "after"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = string_buffers(batch.column("text"))
            for a, b, own in zip(borders.tolist(), borders[1:].tolist(), batch.column("places").to_pylist()):
                text = data[a:b].tobytes()
                made = [
                    (p["anchor"], p["context"], p["copies"], text[max(0, p["at"] - LEFT) : p["at"]], text[p["at"] : p["at"] + RIGHT])
                    for p in own
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made)], names=names)

    return places.mapInArrow(rows, "anchor long, context long, copies long, before binary, after binary")


def common_prefix(rows: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row of a byte matrix shares with the row before; 0 marks the end of a row."""
    differs = (rows[1:] != rows[:-1]) | (rows[1:] == 0)
    return np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])


def byte_rows(column: list[bytes], width: int) -> np.ndarray:
    """One row for each value, with every byte raised by one so that 0 can fill the rest."""
    flat = np.frombuffer(b"".join(v.ljust(width, b"\xff") for v in column), np.uint8).reshape(-1, width)
    return flat + np.uint8(1)


def prefix_intervals(common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Intervals (first, last, length) of rows that share a prefix of that length, from the deepest up."""
    stack: list[tuple[int, int]] = []
    for row, length in enumerate([*common.tolist(), 0]):
        first = row
        while stack and stack[-1][1] > length:
            first, deep = stack.pop()
            yield first, row, deep
        if length and (not stack or stack[-1][1] < length):
            stack.append((first, length))


def sorted_in_groups(group: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of byte rows within their groups, and the prefix each shares with the one before; 0 between groups."""
    keys = np.concatenate([group.astype(">u4").view(np.uint8).reshape(-1, 4), rows], axis=1)
    order = np.argsort(keys.view(f"V{keys.shape[1]}").ravel(), kind="stable")
    return order, np.where(np.diff(group[order]) == 0, common_prefix(rows[order]), 0)


class Lowest:
    """Minimum of any range of some numbers, from the minima of all ranges whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = np.zeros((max(1, len(values).bit_length()), len(values)), np.int64)
        self.levels[0] = values
        for k in range(1, len(self.levels)):
            half, n = 1 << k - 1, len(values) - (1 << k) + 1
            self.levels[k, :n] = np.minimum(self.levels[k - 1, :n], self.levels[k - 1, half : half + n])

    def between(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Minima of the ranges first:end, none of them empty."""
        level = np.frexp(end - first)[1] - 1
        return np.minimum(self.levels[level, first], self.levels[level, end - (1 << level)])


def neighbours(shared: np.ndarray) -> np.ndarray:
    """The longer of the prefixes that each sorted row shares with the one before and the one after it."""
    return np.maximum(np.append(shared, 0), np.append(0, shared))


def extended(table: pa.Table) -> pa.Table:
    """How far repeats around the anchor reach in each context: before and after.

    The contexts to the left are sorted once.  In an interval of the prefix tree their ranks then
    tell which members are neighbours, and the lowest common prefix between two ranks is what both
    share.  Members that share too little with any context of their anchor are left out, and an
    interval is passed over if all others already reach as far as they can.
    """
    group = np.unique(table.column("anchor").to_numpy(), return_inverse=True)[1]
    order, common = sorted_in_groups(group, byte_rows(table.column("after").to_pylist(), RIGHT))
    table, group = table.take(order), group[order]
    by_rank, shared = sorted_in_groups(group, byte_rows([v[::-1] for v in table.column("before").to_pylist()], LEFT))
    rank, most, lowest = np.zeros_like(by_rank), np.zeros_like(by_rank), Lowest(shared)
    rank[by_rank], most[by_rank] = np.arange(len(by_rank)), neighbours(shared)
    copies = table.column("copies").to_numpy() > 1
    left, right = np.where(copies, LEFT, -1), np.where(copies, RIGHT, 0)
    for first, last, length in prefix_intervals(common):
        own = slice(first, last + 1)
        able = most[own] >= LENGTH - length
        if not (able & (left[own] < most[own])).any():
            continue
        ranks = np.sort(rank[own][able])
        before = neighbours(lowest.between(ranks[:-1], ranks[1:]))
        enough = before >= LENGTH - length
        members = by_rank[ranks[enough]]
        left[members] = np.maximum(left[members], before[enough])
        right[members] = np.maximum(right[members], length)
    found = right > 0
    columns = [table.column("anchor").to_numpy()[found], table.column("context").to_numpy()[found], left[found], right[found]]
    return pa.table([pa.array(c) for c in columns], names=["anchor", "context", "left", "right"])


def remaining(docs: DataFrame) -> DataFrame:
    """Texts of (doc_id, text, spans) without the bytes in the spans."""
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = string_buffers(batch.column("text"))
            made = []
            for a, b, spans in zip(borders.tolist(), borders[1:].tolist(), batch.column("spans")):
                own, n_spans = data[a:b], 0
                if spans.is_valid:
                    ends = np.array([(s["start"], s["stop"]) for s in spans.as_py()]).clip(0, b - a)
                    change = np.zeros(b - a + 1, np.int64)
                    np.add.at(change, ends[:, 0], 1)
                    np.add.at(change, ends[:, 1], -1)
                    kept = np.cumsum(change)[:-1] == 0
                    n_spans = int(np.count_nonzero(~kept & np.append(True, kept[:-1])))
                    own = own[kept]
                made.append((b - a, b - a - len(own), n_spans, own.tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*made), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if made:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names)

    return docs.mapInArrow(rows, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_spans(rows: DataFrame) -> DataFrame:
    """For each key of (key, text), spans (start, stop) that cover all its repeated strings; no others have a row.

    Rows with equal keys are told apart by the number of copies of their contexts.
    """
    found = kept_table(anchored(rows), "anchors")
    distinct = found.groupBy("anchor", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "at")).alias("at")
    )
    distinct = kept_table(distinct, "contexts")
    groups = distinct.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    compared = distinct.join(groups, "anchor")
    place = F.struct("at.at", "anchor", "context", "copies")
    places = kept_table(compared.groupBy(F.col("at.key").alias("key")).agg(F.collect_list(place).alias("places")), "places")
    one_text = rows.join(places, "key").dropDuplicates(["key"]).select("text", "places")
    sides = kept_table(contexts(one_text), "context-bytes")
    n_buckets = 1 + sides.count() // GROUP_ROWS
    reach = sides.groupBy(F.pmod("anchor", F.lit(n_buckets)).alias("bucket")).applyInArrow(
        extended, "anchor long, context long, left long, right long"
    )
    alone = distinct.where("copies > 1").join(groups, "anchor", "left_anti")
    alone = alone.select("anchor", "context", F.lit(LEFT).cast("long").alias("left"), F.lit(RIGHT).cast("long").alias("right"))
    reach = kept_table(reach.unionByName(alone), "repeat-reach")
    span = F.struct((F.col("at") - F.col("left")).alias("start"), (F.col("at") + F.col("right")).alias("stop"))
    return kept_table(
        found.join(reach, ["anchor", "context"]).groupBy("key").agg(F.collect_set(span).alias("spans")), "repeated-spans"
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each text, as UTF-8 bytes, without the bytes of any 400-byte string that also starts elsewhere.

    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs)
    and kept, the remaining bytes.  Strings are judged on the input and may recur within one
    text.  A null text counts as empty; repeated rows repeat each other's strings; no rows
    give no rows.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return remaining(rows.join(repeated_spans(rows), "key", "left").select("doc_id", "text", "spans"))
