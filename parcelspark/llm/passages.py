"""Removing word passages that an earlier document already holds.

Windows of WIDTH words are not all compared.  Shorter anchors are hashed only where a
word's place modulo PERIOD lies in a difference cover: for any two places there is a shift
below PERIOD that brings both into the cover, so any two equal windows share an anchor at
the same distance from their starts.  Only windows around anchors that several documents
share are then extended to full width and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import kept_table
from parcelspark.llm.words import each_words, inside, string_buffers, window_hashes

WIDTH = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WIDTH - PERIOD + 1
IN_COVER = np.isin(np.arange(PERIOD), COVER)


def anchors(docs: DataFrame) -> DataFrame:
    """Rows (id, hash, at) for every anchor of the texts of (id, text)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for first, last, found in each_words(batch.column("text"), lower=False):
                hashes = window_hashes(found.hashes(), ANCHOR)
                sizes = np.diff(found.first)
                at = (np.arange(len(found.start)) - np.repeat(found.first[:-1], sizes))[: len(hashes)]
                chosen = np.flatnonzero(inside(found.first, ANCHOR, len(hashes)) & IN_COVER[at % PERIOD])
                owner = np.repeat(ids[first:last], sizes)[chosen]
                columns = [owner, hashes[chosen].view(np.int64), at[chosen].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "hash", "at"])

    return docs.mapInArrow(rows, "id long, hash long, at int")


def windows_around(docs: DataFrame) -> DataFrame:
    """Rows (key, id, hash, at) for the windows of (key, id, text, places) that hold an anchor at one of the places."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "id"))
            places = batch.column("places")
            ends = places.offsets.to_numpy()
            flat = places.values.to_numpy()
            for first, last, found in each_words(batch.column("text"), lower=False):
                hashes = window_hashes(found.hashes(), WIDTH)
                own = np.repeat(found.first[:-1], np.diff(ends[first : last + 1])) + flat[ends[first] : ends[last]]
                near = np.zeros(len(found.start) + PERIOD, np.int32)
                np.add.at(near, own, 1)
                total = np.cumsum(near)
                reach = total[PERIOD - 1 :] - np.concatenate([[0], total])[: len(total) - PERIOD + 1]
                chosen = np.flatnonzero(inside(found.first, WIDTH, len(hashes)) & (reach[: len(hashes)] > 0))
                sizes = np.diff(found.first)
                text = np.repeat(np.arange(first, last), sizes)[chosen]
                at = chosen - found.first[:-1][text - first]
                columns = [keys[text], ids[text], hashes[chosen].view(np.int64), at.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "id", "hash", "at"])

    return docs.select("key", "id", "text", "places").mapInArrow(rows, "key long, id long, hash long, at int")


def shared(rows: DataFrame) -> DataFrame:
    """Hashes that several ids have, with the smallest of these."""
    both = rows.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    return both.where("first < last").select("hash", "first")


def remaining(docs: DataFrame) -> DataFrame:
    """Texts of (doc_id, text, starts) without the words of windows at `starts`."""
    names = ["doc_id", "n_words", "n_removed", "kept_text"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = string_buffers(batch.column("text"))
            n, removed, kept = [], [], []
            for a, b, starts in zip(borders, borders[1:], batch.column("starts")):
                words = data[a:b].tobytes().split()
                n.append(len(words))
                if starts.is_valid:
                    change = np.zeros(len(words) + 1, np.int32)
                    at = starts.values.to_numpy()
                    np.add.at(change, at, 1)
                    np.add.at(change, at + WIDTH, -1)
                    words = list(compress(words, np.cumsum(change)[:-1] == 0))
                removed.append(n[-1] - len(words))
                kept.append(b" ".join(words))
            columns = [pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names)

    return docs.mapInArrow(rows, "doc_id long, n_words long, n_removed long, kept_text string")


def without_earlier_passages(docs: DataFrame) -> DataFrame:
    """Each text without the words that lie in a window of 13 words which a smaller doc_id has too.

    Returns one row per input row: doc_id, n_words, n_removed and kept_text, the remaining
    words joined by one blank.  Windows are judged on the input.  A null text counts as
    empty, and a null doc_id as larger than all others.  Rows that share a doc_id take
    nothing from one another; no rows give no rows.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), order.alias("id"), "doc_id", "text")
    common = kept_table(shared(anchors(rows.select("id", "text"))).select("hash"), "shared-anchors")
    held = anchors(rows.select(F.col("key").alias("id"), "text")).join(common, "hash")
    places = held.groupBy(F.col("id").alias("key")).agg(F.collect_set("at").alias("places"))
    places = kept_table(places, "anchor-places")
    windows = kept_table(windows_around(rows.join(places, "key")), "anchored-windows")
    later = windows.join(shared(windows), "hash").where("id > first")
    starts = kept_table(later.groupBy("key").agg(F.collect_set("at").alias("starts")), "repeated-starts")
    return remaining(rows.join(starts, "key", "left").select(F.col("doc_id").cast("long").alias("doc_id"), "text", "starts"))
