"""Hard negatives: vectors of other labels that score almost as high as an anchor's positives.

Vectors are rotated at random and coded by signs alone: a code has one bit per dimension and
is stored with its alignment, the mean length of the vector along it.  What a code leaves over
is rotated and coded again, LEVELS times.  An anchor is rotated alike and rounded to a few bits
per dimension; popcounts of its bits under a code estimate the inner product, and the
Cauchy-Schwarz bound on what codes and rounding leave over gives an interval that surely holds
it.  Only vectors whose interval may reach the answer are scored exactly, in integers.

Vectors are packed into blocks.  Every block of anchors meets every block of vectors where the
latter is read: no block is copied for its partners before it is sent, and memory is bounded by
a few blocks whatever the size of the table or of a label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.llm.tables import kept_table

LEVELS = 6
BLOCK_ROWS = 8192
WORD_BITS = 64
#: Weights of the bits of an anchor's rounded dimensions, in two's complement.
BIT_WEIGHTS = np.array([1, 2, 4, 8, 16, 32, 64, -128], np.float32)


def record(width: int) -> np.dtype:
    """One packed vector: its components, the codes and alignments of its rotations, and lengths."""
    codes = [("codes", "<u8", (LEVELS, width // WORD_BITS)), ("aligned", "<f8", (LEVELS,))]
    return np.dtype([("id", "<i8"), ("label", "<i8"), ("values", "<i4", (width,)), *codes, ("length", "<f8"), ("rest", "<f8")])


def rotated(values: np.ndarray, level: int) -> np.ndarray:
    """Random signs, then the Hadamard transform, which keeps lengths and inner products."""
    width = values.shape[1]
    out, half = values * np.random.default_rng(level).choice([-1.0, 1.0], width), 1
    while half < width:
        pairs = out.reshape(len(out), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), width)
        half *= 2
    return out / width**0.5


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros; a null vector or component becomes NaN."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    found = np.zeros((len(column), width))
    found[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    found[column.is_null().to_numpy(zero_copy_only=False)] = np.nan
    return found


def packed(table: pa.Table, width: int, scale: int) -> np.ndarray:
    """The usable vectors of a table as records, by label and then id."""
    values = np.floor(matrix(table.column("embedding").combine_chunks(), width) * scale)
    largest = min(2**31 - 1, int((2**62 / width) ** 0.5))
    usable = (np.abs(values) <= largest).all(axis=1)
    made = np.zeros(int(usable.sum()), record(width))
    made["id"] = table.column("vec_id").to_numpy()[usable]
    made["label"] = table.column("label").to_numpy()[usable]
    made["values"] = values[usable]
    if len(np.unique(made["id"])) < len(made):
        made = made[np.lexsort([*made["values"].T[::-1], made["label"], made["id"]])]
        made = made[np.unique(made["id"], return_index=True)[1]]
    made = made[np.lexsort([made["id"], made["label"]])]
    left = made["values"].astype(float)
    made["length"] = np.linalg.norm(left, axis=1)
    for level in range(LEVELS):
        left = rotated(left, level)
        positive, aligned = left >= 0, np.abs(left).mean(axis=1)
        made["codes"][:, level] = np.packbits(positive, axis=1).view(np.uint64)
        made["aligned"][:, level] = aligned
        left = left - np.where(positive, aligned[:, None], -aligned[:, None])
    made["rest"] = np.linalg.norm(left, axis=1)
    return made


class Block:
    """Packed vectors as separate arrays."""

    def __init__(self, data: bytes, width: int):
        rows = np.frombuffer(data, record(width))
        self.width = width
        for name in rows.dtype.names:
            setattr(self, name, np.ascontiguousarray(rows[name]))
        # One run per level and word of the code, so that a bit plane passes over all rows at once.
        self.codes = np.ascontiguousarray(self.codes.transpose(1, 2, 0))

    def __len__(self) -> int:
        return len(self.id)

    def same_label(self, label: int) -> slice:
        return slice(*np.searchsorted(self.label, [label, label + 1]))

    def round_rotations(self) -> None:
        """Round each rotation to signed bytes and keep their bits as planes; for anchors."""
        shape = (len(self), LEVELS)
        self.planes = np.zeros((*shape, len(BIT_WEIGHTS), self.width // WORD_BITS), np.uint64)
        self.step, self.total, self.rounding = np.zeros(shape), np.zeros(shape), np.zeros(shape)
        left = self.values.astype(float)
        for level in range(LEVELS):
            left = rotated(left, level)
            step = np.maximum(np.abs(left).max(axis=1), 1e-9) / 127
            rounded = np.rint(left / step[:, None])
            bits = rounded.astype(np.int8).view(np.uint8)[:, None] >> np.arange(8, dtype=np.uint8)[:, None] & 1
            self.planes[:, level] = np.packbits(bits, axis=2).view(np.uint64)
            self.step[:, level], self.total[:, level] = step, rounded.sum(axis=1)
            self.rounding[:, level] = np.linalg.norm(left - rounded * step[:, None], axis=1)

    def intervals(self, anchors: Block, i: int, rows: slice) -> tuple[np.ndarray, np.ndarray]:
        """Bounds that surely hold the scores of some rows with anchor i."""
        aligned, estimate = self.aligned[rows], 0.0
        for level, codes in enumerate(self.codes[..., rows]):
            common = np.bitwise_count(codes & anchors.planes[i, level, :, :, None])
            common = common[:, 0] if len(codes) == 1 else common.sum(axis=1)
            along = 2 * (BIT_WEIGHTS @ common.astype(np.float32)) - anchors.total[i, level]
            estimate += along * anchors.step[i, level] * aligned[:, level]
        error = aligned @ anchors.rounding[i] * self.width**0.5
        error += (self.rest[rows] + 1e-9 * self.length[rows]) * anchors.length[i]
        return estimate - error, estimate + error

    def scores(self, anchors: Block, i: int, rows: np.ndarray) -> np.ndarray:
        return self.values[rows].astype(np.int64) @ anchors.values[i].astype(np.int64)


def reaching(low: np.ndarray, high: np.ndarray, sure: np.ndarray, n: int) -> np.ndarray:
    """Which intervals may hold one of the n highest scores, given which rows surely count."""
    if np.count_nonzero(sure) <= n:
        return np.ones(len(low), bool)
    return high >= np.partition(low[sure], -n)[-n]


def first(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    return np.lexsort([ids, -scores])[:n]


def positives(rows: Block, anchors: Block, n: int) -> Iterator[tuple]:
    """The best n rows of each anchor's own label."""
    for i in range(len(anchors)):
        own = rows.same_label(anchors.label[i])
        ids = rows.id[own]
        other = ids != anchors.id[i]
        low, high = rows.intervals(anchors, i, own)
        near = np.flatnonzero(other & reaching(low, high, other, n))
        scores = rows.scores(anchors, i, near + own.start)
        for at in first(scores, ids[near], n):
            yield int(anchors.id[i]), int(ids[near][at]), int(scores[at])


def negatives(rows: Block, anchors: Block, asked: dict, n: int, least: int, most: int) -> Iterator[tuple]:
    """The best n rows of other labels within reach of each of an anchor's positives."""
    for i in range(len(anchors)):
        wanted = asked.get(int(anchors.id[i]), [])
        spans = [(positive, score, -(-least * score // 100), most * score // 100) for positive, score in wanted]
        spans = [span for span in spans if span[2] <= span[3]]
        if not spans:
            continue
        low, high = rows.intervals(anchors, i, slice(None))
        other = np.ones(len(rows), bool)
        other[rows.same_label(anchors.label[i])] = False
        within = np.flatnonzero(other & (high >= min(span[2] for span in spans)) & (low <= max(span[3] for span in spans)))
        low, high = low[within], high[within]
        near = np.zeros(len(within), bool)
        for _, _, bottom, top in spans:
            sure = (low >= bottom) & (high <= top)
            near |= (high >= bottom) & (low <= top) & reaching(low, high, sure, n)
        near = within[near]
        scores, ids = rows.scores(anchors, i, near), rows.id[near]
        for positive, score, bottom, top in spans:
            fits = np.flatnonzero((scores >= bottom) & (scores <= top))
            for at in fits[first(scores[fits], ids[fits], n)]:
                yield int(anchors.id[i]), positive, score, int(ids[at]), int(scores[at])


def as_table(rows: Iterator[tuple], names: list[str]) -> pa.Table:
    found = np.array(list(rows), np.int64).reshape(-1, len(names))
    return pa.table({name: found[:, at] for at, name in enumerate(names)})


def best(rows: DataFrame, by: list[str], score: str, key: str, n: int) -> DataFrame:
    """The n rows of highest score of each group, ranked from 1; ties by key."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), key)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame,
    anchor_step: int = 100,
    n_positives: int = 5,
    n_negatives: int = 10,
    least: int = 30,
    most: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Hard negatives of every anchor and positive, best first.

    `vectors` has vec_id, label and embedding.  A score is the inner product of two vectors
    whose components are multiplied by `scale` and rounded down.  Anchors are the rows whose
    vec_id is divisible by `anchor_step`; their positives are the `n_positives` best other rows
    of the same label.  A negative has another label and a score from `least` to `most` % of
    the positive's, so a positive with a score below 0 has none.  Ties go to the smaller vec_id.

    Rows without vec_id, label or vector, with a null or non-finite component, or with one too
    large for 64-bit scores take no part.  Shorter vectors are filled up with zeros.  Of rows
    that share a vec_id the one with the least label, then vector, counts.  Returns anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score; no rows give no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    rows = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
    is_anchor = F.col("vec_id") % anchor_step == 0
    n_rows, n_anchors, size = rows.agg(F.count("*"), F.count_if(is_anchor), F.max(F.size("embedding"))).first()
    width = max(WORD_BITS, 1 << ((size or 1) - 1).bit_length())

    def blocks(some: DataFrame, n: int, name: str) -> DataFrame:
        """One row per block, with the records of its vectors."""
        n_blocks = 1 + n // BLOCK_ROWS

        def pack(key: tuple, table: pa.Table) -> pa.Table:
            return pa.table({name: pa.array([key[0].as_py()], pa.int32()), f"{name}s": [packed(table, width, scale).tobytes()]})

        dealt = some.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias(name))
        return kept_table(dealt.applyInArrow(pack, f"{name} int, {name}s binary"), f"{name}-blocks")

    row_blocks = blocks(rows, n_rows, "row")
    anchor_blocks = blocks(rows.where(is_anchor), n_anchors, "anchor")

    def meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, Block, pa.RecordBatch]]:
        """The vectors and the anchors of each pair of blocks, and its row."""
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1)
                some, anchors = (Block(row.column(name)[0].as_py(), width) for name in ("rows", "anchors"))
                anchors.round_rotations()
                yield some, anchors, row

    scored = ["anchor_id", "positive_id", "positive_score"]

    def near_positives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, anchors, _ in meetings(batches):
            yield from as_table(positives(some, anchors, n_positives), scored).to_batches()

    found = row_blocks.crossJoin(anchor_blocks).mapInArrow(near_positives, ", ".join(f"{name} long" for name in scored))
    found = best(found, ["anchor_id"], "positive_score", "positive_id", n_positives)
    n_anchor_blocks = F.lit(1 + n_anchors // BLOCK_ROWS)
    asked = found.groupBy(F.pmod(F.xxhash64("anchor_id"), n_anchor_blocks).cast("int").alias("anchor"))
    asked = asked.agg(F.collect_list(F.struct(*scored)).alias("asked"))
    asking = kept_table(anchor_blocks.join(asked, "anchor"), "positives")
    mined = [*scored, "negative_id", "negative_score"]

    def near_negatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some, anchors, row in meetings(batches):
            wanted = {}
            for pair in row.column("asked")[0].as_py():
                wanted.setdefault(pair["anchor_id"], []).append((pair["positive_id"], pair["positive_score"]))
            yield from as_table(negatives(some, anchors, wanted, n_negatives, least, most), mined).to_batches()

    found = row_blocks.crossJoin(asking).mapInArrow(near_negatives, ", ".join(f"{name} long" for name in mined))
    found = best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
