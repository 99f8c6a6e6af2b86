"""Toxicity scores from a small convolutional network over hashed words.

A word's embedding is the sum of two rows of hashed tables, one for the whole word and
one for its first bytes, so inflected forms share what their stem has taught.  Rows that too few
labelled texts share stay zero, so a rare word neither teaches nor tells anything.  Filters
over one, two and three words slide over the whole text and each keeps its strongest
response in every segment of some 32 words.  A logistic layer weighs the mean and the
maximum of these: one telling word may be chance, the same in many segments is not, and a
long text is judged by the same measure as a short one.

All labelled texts teach the network.  Spark first counts how many of them use each row, which
gives the network it starts from.  Shards of the texts then train copies of that, whose numbers
are averaged; the average of a row counts the texts that use it.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import kept_table
from parcelspark.llm.words import Words, each_words

BUCKETS = 1 << 16
STEM_BYTES = 5
WIDTHS = (1, 2, 3)
PAD = max(WIDTHS) - 1
SEGMENT = 32
SHRINKAGE = 12
#: Bytes of text from which one copy of the network learns, about.
SHARD_BYTES = 8 << 20
#: Bits for each key that a join looks for, and the most bits in all (32 MB).
SLOTS_PER_KEY, MOST_SLOTS = 8, 1 << 28
#: Numbers are summed up in this unit, as integers, so that their order does not matter.
UNIT = 2.0**-20


class Batch:
    """Hashed words of several texts, each followed by PAD empty places."""

    def __init__(self, found: Words):
        n = np.diff(found.first)
        place = np.arange(len(found.start)) + np.repeat(np.arange(len(n)) * PAD, n)
        size = len(found.start) + len(n) * PAD
        self.begin = found.first[:-1] + np.arange(len(n)) * PAD
        # Segments of nearly equal length; the last one of a text also holds its empty places.
        self.n_segments = np.maximum(1, -(-n // SEGMENT))
        self.first_segment = np.cumsum(self.n_segments) - self.n_segments
        self.text = np.repeat(np.arange(len(n)), self.n_segments)
        within = np.arange(len(self.text)) - self.first_segment[self.text]
        self.segments = self.begin[self.text] + within * n[self.text] // self.n_segments[self.text]
        self.empty = np.ones(size, bool)
        self.empty[place] = False
        self.ids = np.zeros((2, size), np.int64)
        stems = found.span_hash(found.start, np.minimum(found.end, found.start + STEM_BYTES))
        for row, h in enumerate((found.hashes(), stems)):
            self.ids[row, place] = 1 + (h % np.uint64(BUCKETS - 1)).astype(np.int64)


class Network:
    def __init__(self, size: int = 8, filters: int = 8, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.tables = draw.normal(0, 0.1, (2, BUCKETS, size)).astype(np.float32)
        self.filters = [draw.normal(0, 0.5, (w, size, filters)).astype(np.float32) for w in WIDTHS]
        self.weights = draw.normal(0, 0.3, (2, len(WIDTHS) * filters)).astype(np.float32)
        self.bias = np.zeros(len(WIDTHS) * filters, np.float32)
        self.shift = np.zeros(1, np.float32)

    def start_from(self, uses: np.ndarray, toxic_uses: np.ndarray, share: float, least_texts: int) -> None:
        """Let the first dimension tell how much more often toxic texts use a row, shrunk towards no difference.

        The first filter of one word begins by looking at it.
        """
        toxic = (toxic_uses + SHRINKAGE * share) / (uses + SHRINKAGE)
        self.tables[:, :, 0] = np.log(toxic / (1 - toxic)) - np.log(share / (1 - share))
        self.filters[0][0, 0, 0] = 1
        self.weights[:, 0] = 1
        self.kept = uses >= least_texts
        self.tables[~self.kept] = 0

    def _rest(self) -> list[np.ndarray]:
        """All numbers outside the tables."""
        return [*self.filters, self.weights, self.bias, self.shift]

    def numbers(self) -> np.ndarray:
        """All numbers, in rows as long as those of the tables, which come first."""
        size = self.tables.shape[2]
        rest = np.concatenate([value.ravel() for value in self._rest()])
        return np.concatenate([self.tables.reshape(-1, size), np.pad(rest, (0, -len(rest) % size)).reshape(-1, size)])

    def replace(self, rows: np.ndarray, values: np.ndarray) -> None:
        """Set some rows of `numbers`."""
        numbers = self.numbers()
        numbers[rows] = values
        self.tables = numbers[: 2 * BUCKETS].reshape(self.tables.shape)
        rest, at = numbers[2 * BUCKETS :].ravel(), 0
        for value in self._rest():
            value[...] = rest[at : at + value.size].reshape(value.shape)
            at += value.size

    def responses(self, batch: Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embeddings, filter responses at each word, and the strongest response in each segment."""
        words = self.tables[0][batch.ids[0]] + self.tables[1][batch.ids[1]]
        n, k = len(words), self.filters[0].shape[2]
        out = np.zeros((n, k * len(WIDTHS)), np.float32)
        for i, f in enumerate(self.filters):
            for step, kernel in enumerate(f):
                out[: n - step, i * k : (i + 1) * k] += (words @ kernel)[step:]
        out[batch.empty] = 0
        return words, out, np.maximum.reduceat(out, batch.segments, axis=0)

    def pooled(self, batch: Batch, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean and maximum over the segments of each text."""
        mean = np.add.reduceat(active, batch.first_segment, axis=0) / batch.n_segments[:, None]
        return mean, np.maximum.reduceat(active, batch.first_segment, axis=0)

    def logits(self, batch: Batch) -> np.ndarray:
        if not len(batch.begin):
            return np.zeros(0)
        mean, most = self.pooled(batch, np.maximum(self.responses(batch)[2] + self.bias, 0))
        return mean @ self.weights[0] + most @ self.weights[1] + self.shift[0]

    def learn(self, batch: Batch, labels: np.ndarray, rate: float, memory: dict) -> None:
        """One step of gradient descent with per-parameter rates."""
        words, out, top = self.responses(batch)
        active = np.maximum(top + self.bias, 0)
        mean, most = self.pooled(batch, active)
        logits = mean @ self.weights[0] + most @ self.weights[1] + self.shift[0]
        error = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - labels
        leads = active == most[batch.text]
        share = leads / np.add.reduceat(leads.astype(np.float32), batch.first_segment, axis=0)[batch.text]
        pull_back = self.weights[0] / batch.n_segments[batch.text][:, None] + self.weights[1] * share
        back = error[batch.text][:, None] * pull_back * (active > 0)
        length = np.diff(np.append(batch.segments, len(words)))
        hit_at, hit_filter = np.nonzero((out == np.repeat(top, length, axis=0)) & np.repeat(back != 0, length, axis=0))
        segment = np.repeat(np.arange(len(length)), length)[hit_at]
        _, one = np.unique(segment * out.shape[1] + hit_filter, return_index=True)
        segment, at, which = segment[one], hit_at[one], hit_filter[one]
        slope, k = back[segment, which][:, None], self.filters[0].shape[2]
        for i, f in enumerate(self.filters):
            own = (which // k == i) & ~batch.empty[at]
            change = np.zeros_like(f)
            spread = np.zeros((int(own.sum()), k), np.float32)
            spread[np.arange(len(spread)), which[own] % k] = slope[own, 0]
            for step in range(len(f)):
                place = at[own] + step
                change[step] = words[place].T @ spread
                pull = spread @ f[step].T
                for table, ids in enumerate(batch.ids):
                    used = self.kept[table][ids[place]]
                    self._rows(table, ids[place][used], pull[used], rate, memory)
            self._step(f, change / len(labels), rate, memory, ("filter", i))
        self._step(self.weights, np.stack([error @ mean, error @ most]) / len(labels), rate, memory, "weights")
        self._step(self.bias, back.sum(axis=0) / len(labels), rate, memory, "bias")
        self._step(self.shift, np.array([error.mean()]), rate, memory, "shift")

    def _step(self, value: np.ndarray, slope: np.ndarray, rate: float, memory: dict, name) -> None:
        seen = memory.setdefault(name, np.full_like(value, 1e-6))
        seen += slope**2
        value -= rate * slope / np.sqrt(seen)

    def _rows(self, table: int, rows: np.ndarray, slope: np.ndarray, rate: float, memory: dict) -> None:
        seen = memory.setdefault(("table", table), np.full(BUCKETS, 1e-4, np.float32))
        if not len(rows):
            return
        order = np.argsort(rows, kind="stable")
        rows, first = np.unique(rows[order], return_index=True)
        seen[rows] += np.add.reduceat((slope**2).mean(axis=1)[order], first)
        self.tables[table][rows] -= rate * np.add.reduceat(slope[order], first, axis=0) / np.sqrt(seen[rows])[:, None]


def row_uses(column: pa.Array) -> np.ndarray:
    """How many of the texts use each row of the embedding tables."""
    uses = np.zeros((2, BUCKETS), np.int64)
    for _, _, found in each_words(column, lower=True):
        batch = Batch(found)
        text = np.repeat(np.arange(len(batch.begin)), np.diff(np.append(batch.begin, len(batch.empty))))
        for table, ids in enumerate(batch.ids):
            uses[table] += np.bincount(np.unique(text * BUCKETS + ids) % BUCKETS, minlength=BUCKETS)
    uses[:, 0] = 0
    return uses


def fit(network: Network, column: pa.Array, labels: np.ndarray, epochs: int = 2, rate: float = 0.05, seed: int = 5) -> None:
    """Train a network on labelled texts; equal inputs give an equal network."""
    memory, draw = {}, np.random.default_rng(seed)
    for _ in range(epochs):
        order = draw.permutation(len(column))
        for at in range(0, len(order), 32):
            chosen = order[at : at + 32]
            part = column.take(pa.array(chosen))
            for a, b, found in each_words(part, lower=True):
                network.learn(Batch(found), labels[chosen[a:b]], rate, memory)


def count_uses(texts: DataFrame) -> np.ndarray:
    """How many texts, and how many toxic ones, use each row of the tables; for rows (text, toxic)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros((2, 2 * BUCKETS), np.int64)
        for batch in batches:
            text, toxic = batch.column("text"), batch.column("toxic")
            uses[0] += row_uses(text).ravel()
            uses[1] += row_uses(text.filter(pc.equal(toxic, 1))).ravel()
        rows = np.flatnonzero(uses[0])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (rows, *uses[:, rows])], names=["row", "uses", "toxic_uses"])

    found = texts.select("text", "toxic").mapInArrow(counted, "row long, uses long, toxic_uses long")
    found = found.groupBy("row").agg(F.sum("uses").alias("uses"), F.sum("toxic_uses").alias("toxic_uses")).toPandas()
    uses = np.zeros((2, 2 * BUCKETS), np.int64)
    uses[:, found["row"]] = found[["uses", "toxic_uses"]].to_numpy().T
    return uses.reshape(2, 2, BUCKETS)


def each_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each shard; those with the same number in `shard` follow each other."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        borders = [0, *(np.flatnonzero(shards[1:] != shards[:-1]) + 1).tolist(), len(shards)]
        for a, b in zip(borders, borders[1:]):
            if parts and a < b and parts[-1].column("shard")[0].as_py() != shards[a]:
                yield pa.Table.from_batches(parts)
                parts = []
            if a < b:
                parts.append(batch.slice(a, b - a))
    if parts:
        yield pa.Table.from_batches(parts)


def train(texts: DataFrame, least_texts: int = 4) -> Network | None:
    """The network that all rows (key, text, toxic, shard) teach; none without both kinds of texts.

    The rows of a shard must stand together, as `in_shards` leaves them.
    """
    n, n_toxic = texts.agg(F.count("*"), F.sum("toxic")).first()
    if not n or not 0 < n_toxic < n:
        return None
    network = Network()
    network.start_from(*count_uses(texts), n_toxic / n, least_texts)
    shared = texts.sparkSession.sparkContext.broadcast(network)
    width = network.tables.shape[2]
    names = ["row", "texts", *(f"value{i}" for i in range(width))]

    def learnt(table: pa.Table) -> pa.RecordBatch:
        """Each row of numbers after training on a shard, multiplied by the number of texts behind it."""
        table = table.sort_by([("key", "ascending"), ("text", "ascending"), ("toxic", "ascending")])
        column, own = table.column("text").combine_chunks(), copy.deepcopy(shared.value)
        fit(own, column, table.column("toxic").to_numpy().astype(np.float32))
        numbers = own.numbers()
        weight = np.full(len(numbers), len(column))
        weight[: 2 * BUCKETS] = (row_uses(column) * own.kept).ravel()
        rows = np.flatnonzero(weight)
        values = np.rint(numbers[rows].astype(float) / UNIT).astype(np.int64) * weight[rows, None]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (rows, weight[rows], *values.T)], names=names)

    found = texts.select("key", "text", "toxic", "shard")
    found = found.mapInArrow(lambda batches: map(learnt, each_shard(batches)), ", ".join(f"{name} long" for name in names))
    found = found.groupBy("row")
    means = [(F.sum(name) * UNIT / F.sum("texts")).cast("float").alias(name) for name in names[2:]]
    found = kept_table(found.agg(*means), "toxicity-network").toPandas()
    network.replace(found["row"].to_numpy(), found[names[2:]].to_numpy())
    return network


def score_texts(network: Network | None, column: pa.Array) -> np.ndarray:
    scores = np.full(len(column), 0.5)
    if network is not None:
        for a, b, found in each_words(column, lower=True):
            scores[a:b] = 1 / (1 + np.exp(-np.clip(network.logits(Batch(found)), -30, 30)))
    return scores


def best_threshold(table: pa.Table, default: float) -> float:
    """The threshold with the best F1, in the middle of the gap it falls into; `default` without both classes.

    Rows are distinct scores with their numbers of texts and of toxic ones.
    """
    table = table.sort_by([("score", "descending")])
    scores, texts, toxic = (table.column(name).to_numpy() for name in ("score", "texts", "toxic"))
    if not 0 < toxic.sum() < texts.sum():
        return default
    at = int(np.argmax(2 * np.cumsum(toxic) / (np.cumsum(texts) + toxic.sum())))
    return float((scores[at] + np.append(scores, 0)[at + 1]) / 2)


def with_likely_key(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """The rows whose key is in `others`, and about an eighth of all further ones.

    Each key of `others` marks one of SLOTS_PER_KEY times as many bits as there are keys.  The bits
    are small enough to go to every task, so a join that follows need not shuffle most other rows.
    """
    slots = min(max(others.count(), 1) * SLOTS_PER_KEY, MOST_SLOTS)
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(slots))
    bucket, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marked = others.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    is_marked = F.getbit(byte, (place % 8).cast("int")) == 1
    return rows.withColumn("bucket", bucket).join(F.broadcast(marked), "bucket").where(is_marked).select(*rows.columns)


def in_shards(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Rows (key, text, lang, toxic, shard) of the texts of `docs` that have a label in `known`.

    The shuffle that brings texts and labels together also deals them out to the shards, each of
    which is one partition and then one file of the table, so no text is shuffled again to train.
    """
    likely = with_likely_key(docs.select("doc_id", "text", "lang"), known, "doc_id")
    sizes = likely.select("doc_id", F.octet_length("text").alias("size")).join(known, "doc_id")
    size = sizes.where(teaches(F.xxhash64("doc_id"))).agg(F.sum("size")).first()[0]
    n_shards = 1 + (size or 0) // SHARD_BYTES
    labelled = likely.repartition(n_shards, "doc_id").join(known.repartition(n_shards, "doc_id"), "doc_id")
    columns = [F.xxhash64("doc_id").alias("key"), "text", "lang", "toxic", F.spark_partition_id().alias("shard")]
    return kept_table(labelled.select(*columns), "labelled-texts")


def teaches(key: F.Column) -> F.Column:
    """True for four fifths of the keys; the texts of the others set the thresholds."""
    return F.pmod(key, F.lit(5)) != 0


def toxicity_scores(docs: DataFrame, labels: DataFrame, columns: list[str], threshold: float = 0.3) -> DataFrame:
    """`columns` of every row of `docs` with score, predicted, and flagged.

    `labels` has doc_id and toxic (0 or 1; null is no label).  All labelled texts are used: four
    fifths of them, by hashed doc_id, teach the network, and the others set the threshold of
    each lang, from scores rounded to four decimals.  The score is the probability of label 1
    given the text alone.  predicted is 1 from `threshold` on; flagged compares with the
    threshold of the row's lang instead.  Null and empty texts are scored as a text without
    words.  Without labels of both kinds among the texts that teach every score is 0.5.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    labelled = in_shards(docs, known)
    shared = docs.sparkSession.sparkContext.broadcast(train(labelled.where(teaches(F.col("key")))))

    def scored(rows: DataFrame, names: list[str]) -> DataFrame:
        out = rows.select(*names).schema.add("score", "double")

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = [batch.column(name) for name in names]
                found = score_texts(shared.value, batch.column("text"))
                yield pa.RecordBatch.from_arrays([*kept, pa.array(found)], names=out.names)

        return rows.mapInArrow(score, out)

    def best(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({"lang": pa.array([key[0].as_py()], pa.string()), "threshold": [best_threshold(table, threshold)]})

    judged = scored(labelled.where(~teaches(F.col("key")) & F.col("lang").isNotNull()), ["lang", "toxic"])
    judged = judged.groupBy("lang", F.round("score", 4).alias("score"))
    judged = judged.agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic")).groupBy("lang")
    thresholds = judged.applyInArrow(best, "lang string, threshold double").collect()
    own = F.lit(threshold)
    if thresholds:
        table = F.create_map(*[F.lit(x) for pair in sorted(thresholds) for x in pair])
        own = F.coalesce(F.try_element_at(table, F.coalesce("lang", F.lit(""))), own)
    return scored(docs, [*columns, "lang"]).select(
        *columns, "score", (F.col("score") >= threshold).cast("int").alias("predicted"), (F.col("score") >= own).alias("flagged")
    )
