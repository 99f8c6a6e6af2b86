"""Scoring text with a hierarchical Pitman-Yor language model.

Each context, a hash of the preceding word, has a restaurant in which the words that follow it
are seated.  Contexts whose words end alike share a parent restaurant, and all parents share
the one of single words; the tables of a restaurant are the customers of its parent.  A Gibbs
sweep seats the customers of every word anew at both levels, given all other seatings, and the
probabilities that a word has after each sweep are averaged.

Documents are handled in chunks.  A chunk asks once for each of its words, with the contexts
it needs, so a frequent word costs a row per chunk and not per occurrence.  The tokens of a
chunk are sorted in parts, which keeps a task's memory near that of its texts.  Words are seated
in buckets.  How many customers and tables each restaurant has over all buckets passes through
the driver (at most CONTEXTS rows per sweep); then the same seatings are drawn again from the
same seeds, and give the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.tables import kept_table
from parcelspark.llm.words import each_words
from parcelspark.session import discard

#: Parents by the last letters of the preceding word, and contexts below each of them.
PARENTS, PER_PARENT = 512, 128
CONTEXTS = PARENTS * PER_PARENT
SUFFIX_BYTES = 3
STRENGTH = 1.0
END = np.uint64(1)
CHUNK_BYTES = 24 << 20
#: Parts of a chunk's tokens, by the first bits of their words.
PART_BITS = 4
BUCKET_ROWS = 400_000
SINGLE_STEPS = 32
#: Log10 probabilities travel as whole multiples of one part in so many.
PRECISION = 4096
TOTALS = "sweep int, level int, place int, customers double, tables double, ones double, twos double"


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hash and context of every token, and where texts begin; each text ends with END."""
    words, contexts, lengths = [], [], []
    for _, _, found in each_words(column, lower=True):
        n = np.diff(found.first)
        place = np.arange(len(found.start)) + np.repeat(np.arange(len(n)), n)
        word = np.full(len(place) + len(n), END)
        hashes = word[place] = found.hashes()
        suffix = found.span_hash(np.maximum(found.start, found.end - SUFFIX_BYTES), found.end)
        parent = 1 + (suffix % np.uint64(PARENTS - 1)).astype(np.int64)
        context = np.zeros(len(word), np.uint16)
        context[place + 1] = parent * PER_PARENT + (hashes >> np.uint64(32)).astype(np.int64) % PER_PARENT
        words.append(word)
        contexts.append(context)
        lengths.append(n + 1)
    return np.concatenate(words), np.concatenate(contexts), np.concatenate(lengths)


def parts(words: np.ndarray) -> Iterator[np.ndarray]:
    """Places of the tokens of each part; parts follow one another in the order of their words."""
    part = (words >> np.uint64(64 - PART_BITS)).astype(np.uint8)
    for number in range(1 << PART_BITS):
        places = np.flatnonzero(part == number)
        if len(places):
            yield places


def binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary per row, which holds the values up to the row's end."""
    offsets = pa.py_buffer((ends * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, offsets, pa.py_buffer(values.tobytes())])


def values_of(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of binaries, and where rows end among them."""
    column = column.combine_chunks()
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]].view(kind)
    return values, (ends - ends[0]) // values.itemsize


def asked(table: pa.Table) -> pa.Table:
    """The distinct words of a chunk, each with its contexts and their counts in training texts."""
    word, context, lengths = tokens(table.column("text").combine_chunks())
    learns, found = np.repeat(table.column("learns").to_numpy(zero_copy_only=False), lengths), []
    for places in parts(word):
        distinct, rank = np.unique(word[places], return_inverse=True)
        pairs, which = np.unique(rank * CONTEXTS + context[places], return_inverse=True)
        ends = np.searchsorted(pairs, np.arange(len(distinct) + 1) * CONTEXTS)
        contexts = binaries((pairs % CONTEXTS).astype("<u2"), ends)
        counts = binaries(np.bincount(which, learns[places], len(pairs)).astype("<u4"), ends)
        chunk = np.full(len(distinct), table.column("chunk")[0].as_py(), np.int32)
        columns = [pa.array(distinct.view(np.int64)), pa.array(chunk), contexts, counts]
        found.append(pa.table(columns, names=["word", "chunk", "contexts", "counts"]))
    return pa.concat_tables(found)


class Level:
    """The restaurants of one level: customers, tables, and words with one and two customers, by place."""

    def __init__(self, customers: np.ndarray, tables: np.ndarray, ones: float, twos: float):
        self.customers, self.tables, self.ones, self.twos = customers, tables, ones, twos
        #: Estimated from how many words have one and two customers.
        self.discount = float(np.clip(ones / max(ones + 2 * twos, 1), 0.05, 0.95))

    @classmethod
    def counted(cls, place: np.ndarray, customers: np.ndarray, tables: np.ndarray, n_places: int) -> Level:
        by = lambda weights: np.bincount(place, weights, n_places)
        return cls(by(customers), by(tables), np.count_nonzero(customers == 1), np.count_nonzero(customers == 2))

    def new_table(self) -> np.ndarray:
        """Weight of a new table, by place, before the parent's probability."""
        return STRENGTH + self.discount * self.tables

    def probability(self, place: np.ndarray, customers: np.ndarray, tables: np.ndarray, parent: np.ndarray) -> np.ndarray:
        own = customers - self.discount * tables + self.new_table()[place] * parent
        return own / (STRENGTH + self.customers[place])


class Seating:
    """Customers and tables of the words of one bucket, in their contexts and the parents of these."""

    def __init__(self, table: pa.Table, seed: int):
        self.words, self.of_row = np.unique(table.column("word").to_numpy(), return_inverse=True)
        contexts, self.ends = values_of(table.column("contexts"), "<u2")
        counts, _ = values_of(table.column("counts"), "<u4")
        pairs, self.of_asked = np.unique(np.repeat(self.of_row, np.diff(self.ends)) * CONTEXTS + contexts, return_inverse=True)
        self.context = pairs % CONTEXTS
        self.customers = np.bincount(self.of_asked, counts, len(pairs)).astype(np.int64)
        above, self.above = np.unique(pairs // PER_PARENT, return_inverse=True)
        self.parent, self.word = above % PARENTS, above // PARENTS
        self.tables = np.minimum(self.customers, 1)
        self.parent_customers = np.bincount(self.above, self.tables, len(above)).astype(np.int64)
        self.parent_tables = np.minimum(self.parent_customers, 1)
        self.draw = np.random.default_rng([seed, int(np.abs(self.words[:1]).sum())])

    def levels(self) -> list[Level]:
        """The bucket's totals: contexts, parents, and single words, each of which has one table."""
        single = self.single_words()
        return [
            Level.counted(self.context, self.customers, self.tables, CONTEXTS),
            Level.counted(self.parent, self.parent_customers, self.parent_tables, PARENTS),
            Level.counted(np.zeros(len(single), int), single, single > 0, 1),
        ]

    def single_words(self) -> np.ndarray:
        return np.bincount(self.word, self.parent_tables, len(self.words))

    def parent_probabilities(self, levels: list[Level]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each word by itself and in the parents; unknown words count as one word."""
        _, parents, single = levels
        customers = self.single_words()
        known = (customers - single.discount) / (STRENGTH + single.customers[0])
        alone = np.where(customers > 0, known, single.new_table()[0] / (STRENGTH + single.customers[0]))[self.word]
        return alone, parents.probability(self.parent, self.parent_customers, self.parent_tables, alone)

    def probabilities(self, levels: list[Level]) -> np.ndarray:
        """Probability of each word in each of its contexts."""
        _, above = self.parent_probabilities(levels)
        return levels[0].probability(self.context, self.customers, self.tables, above[self.above])

    def seated(self, customers: np.ndarray, new_table: np.ndarray, discount: float) -> np.ndarray:
        """Tables of each word in each restaurant after its customers have come in one after another."""
        tables = np.minimum(customers, 1)
        rows = np.flatnonzero(customers > 1)
        rows = rows[np.argsort(-customers[rows], kind="stable")]
        waiting, weight, taken, seated = customers[rows], new_table[rows], np.ones(len(rows), np.int64), 1
        while live := int(np.searchsorted(-waiting, -seated)):
            group = 1 if seated < SINGLE_STEPS else seated
            arriving = np.minimum(waiting[:live] - seated, group)
            chance = weight[:live] / (weight[:live] + seated - discount * taken[:live])
            taken[:live] += self.draw.binomial(arriving, np.clip(chance, 0, 1))
            seated += group
        tables[rows] = taken
        return tables

    def sweep(self) -> None:
        """Seat all customers anew; the bucket's own totals stand for all, as only ratios matter."""
        levels = self.levels()
        alone, above = self.parent_probabilities(levels)
        self.tables = self.seated(self.customers, levels[0].new_table()[self.context] * above[self.above], levels[0].discount)
        self.parent_customers = np.bincount(self.above, self.tables, len(self.parent)).astype(np.int64)
        self.parent_tables = self.seated(self.parent_customers, levels[1].new_table()[self.parent] * alone, levels[1].discount)

    def samples(self, burn_in: int, n: int) -> Iterator[int]:
        for step in range(burn_in + n):
            self.sweep()
            if step >= burn_in:
                yield step - burn_in


def seated_totals(table: pa.Table, burn_in: int, samples: int, seed: int) -> pa.Table:
    """Totals of a bucket after each sampled sweep, without empty restaurants."""
    seating, rows = Seating(table, seed), []
    for sample in seating.samples(burn_in, samples):
        for at, level in enumerate(seating.levels()):
            place = np.flatnonzero(level.customers)
            once = np.zeros((2, len(place)))
            once[:, :1] = [[level.ones], [level.twos]]
            same = np.full((2, len(place)), [[sample], [at]])
            rows.append(np.vstack([same, place, level.customers[place], level.tables[place], once]))
    found = np.hstack(rows)
    names = [part.split()[0] for part in TOTALS.split(", ")]
    return pa.table([pa.array(c.astype(np.int32) if i < 3 else c) for i, c in enumerate(found)], names=names)


def summed_levels(rows: list, samples: int) -> list[list[Level]]:
    """The three levels over all buckets, for each sample, from rows of TOTALS."""
    found = []
    table = np.array([tuple(row) for row in rows], float).reshape(-1, 7)
    for sample in range(samples):
        levels = []
        for at, size in enumerate((CONTEXTS, PARENTS, 1)):
            own = table[(table[:, 0] == sample) & (table[:, 1] == at)]
            customers, tables = np.zeros(size), np.zeros(size)
            customers[own[:, 2].astype(int)], tables[own[:, 2].astype(int)] = own[:, 3], own[:, 4]
            levels.append(Level(customers, tables, own[:, 5].sum(), own[:, 6].sum()))
        found.append(levels)
    return found


def answers(table: pa.Table, levels: list[list[Level]], burn_in: int, seed: int) -> pa.Table:
    """For each word that a chunk asked for: its count, and its log10 probability in each context."""
    seating = Seating(table, seed)
    mean = np.zeros(len(seating.context))
    for sample in seating.samples(burn_in, len(levels)):
        mean += seating.probabilities(levels[sample]) / len(levels)
    steps = np.clip(np.rint(-np.log10(mean) * PRECISION), 0, 65535).astype("<u2")
    count = np.bincount(seating.word[seating.above], seating.customers, len(seating.words)).astype(np.int64)
    columns = [table.column("word"), table.column("chunk"), pa.array(count[seating.of_row])]
    return pa.table([*columns, binaries(steps[seating.of_asked], seating.ends)], names=["word", "chunk", "count", "steps"])


def scored(texts: pa.Table, answered: pa.Table, n_tokens: float, n_types: float) -> pa.Table:
    word, context, lengths = tokens(texts.column("text").combine_chunks())
    order = np.argsort(answered.column("word").to_numpy().view(np.uint64))
    answered = answered.take(pa.array(order))
    words, counts = answered.column("word").to_numpy().view(np.uint64), answered.column("count").to_numpy()
    steps, ends = values_of(answered.column("steps"), "<u2")
    alone = np.log10((counts + 1) / (n_tokens + n_types + 1))
    known, single, own = np.empty(len(word), bool), np.empty(len(word)), np.empty(len(word), steps.dtype)
    for places in parts(word):
        rank = np.searchsorted(words, word[places])
        known[places], single[places] = counts[rank] > 0, alone[rank]
        _, which = np.unique(rank * CONTEXTS + context[places], return_inverse=True)
        own[places] = steps[ends[rank.min()] + which]
    begin = np.cumsum(lengths) - lengths
    total = lambda values, kind: np.add.reduceat(values, begin, dtype=kind)
    columns = [
        texts.column("doc_id"),
        texts.column("held_out"),
        pa.array(lengths.astype(np.int64)),
        pa.array(total(known, np.int64)),
        pa.array(np.full(len(texts), int(n_tokens), np.int64)),
        pa.array(total(single, np.float64)),
        pa.array(total(own, np.int64) / -PRECISION),
    ]
    return pa.table(columns, names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def text_scores(docs: DataFrame, held_out: F.Column, burn_in: int = 1, samples: int = 3, seed: int = 3) -> DataFrame:
    """Log10 probability of every text under a model of those that are not held out.

    Returns one row per input row: doc_id, held_out, n_tokens (words and one end), n_known
    (tokens that training texts have), train_tokens, base_score (single words, add-one) and
    score.  Both scores count all unknown words as one word.  `score` divided by `n_tokens`
    is minus the log10 of the perplexity.  A null text counts as empty; repeated rows are
    scored alike; no rows give no rows.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_chunks = 1 + n_bytes // CHUNK_BYTES
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks)).cast("int").alias("chunk"),
    )
    asking = rows.select("chunk", "text", (~F.col("held_out")).alias("learns")).groupBy("chunk")
    requests = kept_table(asking.applyInArrow(asked, "word long, chunk int, contexts binary, counts binary"), "asked-words")
    n_buckets = 1 + requests.count() // BUCKET_ROWS
    buckets = requests.groupBy(F.pmod("word", F.lit(n_buckets)))
    totals = buckets.applyInArrow(lambda table: seated_totals(table, burn_in, samples, seed), TOTALS)
    sums = [F.sum(c).alias(c) for c in ("customers", "tables", "ones", "twos")]
    totals = kept_table(totals.groupBy("sweep", "level", "place").agg(*sums), "seating-totals")
    levels = summed_levels(totals.collect(), samples)
    shared = docs.sparkSession.sparkContext.broadcast(levels)
    answered = buckets.applyInArrow(
        lambda table: answers(table, shared.value, burn_in, seed), "word long, chunk int, count long, steps binary"
    )
    answered = kept_table(answered, "answered-words")
    discard(requests)
    n_tokens, n_types = float(levels[0][0].customers.sum()), float(levels[0][2].tables[0])
    return (
        rows.groupBy("chunk")
        .cogroup(answered.groupBy("chunk"))
        .applyInArrow(
            lambda texts, own: scored(texts, own, n_tokens, n_types),
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
