"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import collections
import random

import pytest

from parcelspark.llm import spelling

DRAW = random.Random(11)


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute_force(counts: dict[str, int]) -> set[tuple]:
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        most = min(others, key=lambda other: (-counts[other], other), default=None)
        if most and counts[most] >= 2 * counts[word]:
            form[word] = most
    found = set()
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        found.add((word, form.get(word), root, n, len(near[word]), counts[form[word]] if word in form else None))
    return found


def made_up_counts() -> dict[str, int]:
    """Words of few letters, so that many are near each other; each step of a chain is twice as frequent."""
    words = {"".join(DRAW.choice("abé") for _ in range(DRAW.randint(5, 8))) for _ in range(500)}
    counts = {word: DRAW.choice([3, 3, 4, 6, 9, 20, 50]) for word in sorted(words)}
    chain = {"m" * 5 + "n" * k: 3 * 2**k for k in range(7)}
    return counts | chain | {"lonely": 5, "漢字漢字漢": 3, "漢字漢字字": 7}


def test_variants_equal_brute_force(spark):
    counts = made_up_counts()
    rows = [(word, i) for word, n in counts.items() for i in range(n)]
    rows += [("abab", 0)] * 9 + [("rarely", 0)] * 2 + [(None, 0)] * 5 + [("ab\0abab", 0)] * 4
    words = spark.createDataFrame(rows, "word string, n int").repartition(5)
    got = spelling.spelling_variants(words)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(row) for row in got.collect()} == brute_force(counts)
    assert got.count() == len(counts)


def test_words_are_runs_of_latin_letters(spark):
    rows = [(1, "Écoles ÉCOLES don't naïveté×x under_score ab12cdefg"), (2, None), (3, "")]
    got = spelling.words_of(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = ["Écoles", "Écoles", "naïveté×x", "under", "score", "cdefg"]
    assert collections.Counter(row.word for row in got) == collections.Counter(expected)


@pytest.mark.parametrize("rows", [[], [("single",)] * 3])
def test_few_words(spark, rows):
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()
    assert [tuple(row) for row in got] == [("single", None, "single", 3, 0, None)][: len(rows)]
