"""Language-model scores: single-word scores against brute force, and laws of the model."""

from __future__ import annotations

import collections
import math
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from parcelspark.llm import scoring

DRAW = random.Random(6)
VOCABULARY = ["".join(DRAW.choice("abcdefgh") for _ in range(DRAW.randint(1, 5))) for _ in range(300)]


def prose(n: int) -> str:
    """Words that depend on the one before, so that contexts tell something."""
    at, words = DRAW.randrange(300), []
    for _ in range(n):
        at = (at * 7 + DRAW.choice([1, 1, 1, 2, 5, DRAW.randrange(300)])) % 300
        words.append(VOCABULARY[at])
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    twice = " ".join(f"rare{i}" for i in range(60))
    return [None, "", "ÉA Éa unheard-of", twice, twice, *[prose(DRAW.randint(1, 300)) for _ in range(200)]]


@pytest.fixture(scope="module")
def rows(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts), (7, texts[7])], "doc_id long, text string").repartition(3)
    return scoring.text_scores(docs, docs["doc_id"] % 5 == 2).collect()


def test_single_word_scores_equal_brute_force(rows, texts):
    learned = [text for i, text in enumerate(texts) if i % 5 != 2] + [texts[7]] * (7 % 5 != 2)
    counts = collections.Counter(word for text in learned for word in words_of(text))
    n = sum(counts.values())
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = words_of(texts[row.doc_id])
        assert (row.held_out, row.n_tokens, row.train_tokens) == (row.doc_id % 5 == 2, len(words), n)
        assert row.n_known == sum(counts[word] > 0 for word in words)
        expected = sum(math.log10((counts[word] + 1) / (n + len(counts) + 1)) for word in words)
        assert row.base_score == pytest.approx(expected, rel=1e-9)


def test_contexts_tell_more_than_single_words(rows):
    held = [row for row in rows if row.held_out]
    assert sum(row.score for row in held) > 0.9 * sum(row.base_score for row in held)
    twice = next(row for row in rows if row.doc_id == 3)
    assert twice.score / twice.n_tokens > 0.5 * twice.base_score / twice.n_tokens
    assert all(row.score < 0 for row in rows)


def test_probabilities_in_a_context_sum_to_one(texts):
    table = pa.table({"text": [*texts, "never learned"], "learns": [True] * len(texts) + [False], "chunk": [0] * (len(texts) + 1)})
    request = scoring.asked(table)
    # Every word is asked for in every context of interest, with the count that it has there.
    words = request.column("word").to_pylist()
    contexts, ends = scoring.values_of(request.column("contexts"), "<u2")
    counts, _ = scoring.values_of(request.column("counts"), "<u4")
    wanted = np.unique(contexts)[:40]
    all_contexts, all_counts, sizes = [], [], [0]
    for a, b in zip(ends, ends[1:]):
        own = dict(zip(contexts[a:b].tolist(), counts[a:b].tolist()))
        own |= {c: own.get(c, 0) for c in wanted.tolist()}
        all_contexts += sorted(own)
        all_counts += [own[c] for c in sorted(own)]
        sizes.append(len(all_contexts))
    ends = np.array(sizes)
    full = pa.table({
        "word": words, "chunk": [0] * len(words),
        "contexts": scoring.binaries(np.array(all_contexts, "<u2"), ends), "counts": scoring.binaries(np.array(all_counts, "<u4"), ends),
    })
    totals = scoring.seated_totals(full, 1, 2, 3)
    levels = scoring.summed_levels(list(zip(*[c.to_pylist() for c in totals.columns])), 2)
    seating = scoring.Seating(full, 3)
    for sample in seating.samples(1, 2):
        found = seating.probabilities(levels[sample])
        known = (np.bincount(seating.word[seating.above], seating.customers) > 0)[seating.word[seating.above]]
        for context in wanted:
            here = seating.context == context
            assert found[here & known].sum() + found[here & ~known].max() == pytest.approx(1, abs=1e-9)
    assert seating.tables.max() > 1 and (seating.tables <= seating.customers).all()


def test_a_chunk_takes_little_more_memory_than_its_texts():
    draw = np.random.default_rng(4)
    texts = [" ".join(map(str, draw.integers(10**4, 10**5, 500))) for _ in range(2000)]
    table = pa.table({"text": texts, "learns": [True] * len(texts), "chunk": [0] * len(texts)})
    scoring.asked(table.slice(0, 1))
    tracemalloc.start()
    try:
        request = scoring.asked(table)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 8 * table.column("text").nbytes
    words = request.column("word").to_numpy().view(np.uint64)
    assert (words[1:] > words[:-1]).all()
    assert scoring.values_of(request.column("counts"), "<u4")[0].sum() == 501 * len(texts)


def test_no_rows_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert scoring.text_scores(docs, docs["doc_id"] > 0).collect() == []
