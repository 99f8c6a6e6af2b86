"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

Of each document's shingles many seeded minima are taken.  Groups of them form band keys;
documents that share one are candidates.  Of every minimum only the lowest BITS bits are
packed into the signature, and counting equal places estimates the similarity, corrected
for equality by chance.  Pairs near the threshold or above are then compared exactly.

Documents with equal sets are one node from the start.  Candidate groups are compared as a
whole, large ones in blocks, and a pair is skipped only if other confirmed links already
connect it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.llm.tables import kept_table
from parcelspark.llm.words import each_words, inside, mixed, window_hashes
from parcelspark.operators.graph import components

BANDS, ROWS, BITS = 40, 6, 4
MINIMA = BANDS * ROWS
#: Signatures may underestimate by this much (over five standard deviations) before a pair is missed.
MARGIN = 0.15
BLOCK = 2000
draw = np.random.default_rng(11)
FACTORS = (draw.integers(0, 1 << 32, (MINIMA, 1), np.uint32) | np.uint32(1)).astype(np.uint32)
OFFSETS = draw.integers(0, 1 << 32, (MINIMA, 1), np.uint32)
SIGNATURE = "doc_id long, n_shingles long, set_key long, bands array<long>, signature binary"


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; a text with fewer words is one shingle."""
    for _, _, found in each_words(column, lower=True):
        hashes = found.hashes()
        windows = window_hashes(hashes, width)
        for a, b in zip(found.first.tolist(), found.first[1:].tolist()):
            yield np.unique(windows[a : b - width + 1] if b - a >= width else window_hashes(hashes[a:b], b - a)[: b > a])


def minima(shingles: np.ndarray) -> np.ndarray:
    low = shingles.astype(np.uint32)
    found = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(found, (low[at : at + 2048] * FACTORS + OFFSETS).min(axis=1), out=found)
    return found


def packed(least: np.ndarray) -> bytes:
    """The lowest BITS bits of each minimum, in 64-bit words."""
    low = (mixed(least.astype(np.uint64)) & np.uint64((1 << BITS) - 1)).reshape(-1, 64 // BITS)
    return np.bitwise_or.reduce(low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)), axis=1).tobytes()


def similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarity of a signature with others, from the number of equal places."""
    differs = one ^ others
    for shift in (1, 2):
        differs |= differs >> np.uint64(shift)
    unequal = np.bitwise_count(differs & np.uint64(0x1111111111111111)).sum(axis=1)
    by_chance = 2.0**-BITS
    return (1 - unequal / MINIMA - by_chance) / (1 - by_chance)


def signatures(docs: DataFrame, width: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in batches:
            n, sets, bands, signs = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), width):
                n.append(len(shingles))
                sets.append(int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)))
                if len(shingles):
                    least = minima(shingles)
                    keys = window_hashes(least.astype(np.uint64), ROWS)[::ROWS]
                    bands.append(mixed(keys + salts).view(np.int64))
                    signs.append(packed(least))
                else:
                    bands.append(None)
                    signs.append(None)
            columns = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(sets, pa.int64())]
            columns += [pa.array(bands, pa.list_(pa.int64())), pa.array(signs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_key", "bands", "signature"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, SIGNATURE)


def confirmed_links(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Links (a, b) that connect all similar documents of one block or pair of blocks."""
    table = table.sort_by("node")
    nodes = table.column("node").to_numpy()
    signs = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(len(nodes), -1)
    sets = list(shingle_sets(table.column("text").combine_chunks(), width))
    sizes = np.array([len(s) for s in sets])
    group, links = np.arange(len(nodes)), []
    for i in range(len(nodes) - 1):
        others = i + 1 + np.flatnonzero(group[i + 1 :] != group[i])
        near = others[similarity(signs[i], signs[others]) >= percent / 100 - MARGIN]
        near = near[100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i])]
        for at in range(0, len(near), 256):
            some = near[at : at + 256]
            flat = np.concatenate([sets[j] for j in some])
            place = np.minimum(np.searchsorted(sets[i], flat), sizes[i] - 1)
            common = np.add.reduceat(sets[i][place] == flat, np.cumsum(sizes[some]) - sizes[some])
            for j in some[100 * common >= percent * (sizes[i] + sizes[some] - common)]:
                if group[j] != group[i]:
                    links.append((nodes[i], nodes[j]))
                    group[group == group[j]] = group[i]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies that each document belongs to.

    Two documents are linked if their sets of `width`-word shingles have at least `percent`
    % in common; a text of fewer words is one shingle, and a null or blank text has none and
    no links.  Returns one row per input row: doc_id, n_shingles, component_id (the smallest
    doc_id that links lead to) and kept (true for that document).  Rows that share a doc_id
    count as one document.  A row without doc_id is never linked: its component is null and
    it is kept.
    """
    signed = kept_table(signatures(docs, width), "signatures")
    filled = signed.where(F.col("n_shingles").cast("boolean") & F.col("doc_id").isNotNull())
    same_set = ["set_key", "n_shingles"]
    by_set = kept_table(filled.groupBy(*same_set).agg(F.min("doc_id").alias("node")), "distinct-sets")
    first_rows = filled.join(by_set.select(*same_set, "node"), same_set).where("doc_id = node")
    distinct = first_rows.dropDuplicates(["node"]).select("node", "bands", "signature")
    distinct = kept_table(distinct, "distinct-signatures")

    banded = distinct.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    candidates = components(banded.join(shared, "band").where("node > first").select("node", "first"))
    groups = candidates.select(F.col("high").alias("node"), F.col("low").alias("candidates"))
    groups = groups.unionByName(groups.select(F.col("candidates").alias("node"), "candidates").distinct())
    n_blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    blocks = groups.join(groups.groupBy("candidates").agg(n_blocks.alias("n_blocks")), "candidates")
    own = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    members = kept_table(blocks.withColumn("own", own).join(distinct.select("node", "signature"), "node"), "candidates")

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    placed = members.join(texts, "node").select("*", other.alias("other"))
    placed = placed.select(
        "node", "signature", "text", "candidates", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")
    )
    links = placed.groupBy("candidates", "one", "two").applyInArrow(
        lambda table: confirmed_links(table, width, percent), "a long, b long"
    )
    equal = filled.join(by_set, same_set).where("doc_id > node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    linked = components(links.unionByName(equal)).select(F.col("high").alias("doc_id"), F.col("low").alias("component_id"))
    return signed.select("doc_id", "n_shingles").join(linked, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("component_id").isNull().alias("kept"),
    )


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near copies in `docs`, with all its columns.

    It is the one with the smallest doc_id.  Of rows that share a doc_id the one with the least
    text stays.  Rows without doc_id take part too, and stay only if no other copy has one.
    """
    unnamed = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("doc_id"), F.struct("*").alias("row"))
    found = near_copies(rows.select("doc_id", "row.text"), width, percent).where("NOT kept").select("doc_id").distinct()
    rest = rows.join(kept_table(found, "further-copies"), "doc_id", "left_anti")
    # The join and the window both deal rows by doc_id, so texts are shuffled once at most.
    first = Window.partitionBy("doc_id").orderBy("row.text")
    return rest.withColumn("nth", F.row_number().over(first)).where("nth = 1").select("row.*")
