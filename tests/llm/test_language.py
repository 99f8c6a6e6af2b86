"""Cross-parsing against a naive parse, and languages with large or unknown vocabularies."""

from __future__ import annotations

import random

import numpy as np

from parcelspark.llm import language

DRAW = random.Random(8)


def naive_phrases(text: str, sample: str) -> int:
    """Longest phrases of `sample` that make up `text`, a stretch at a time."""
    count = 0
    for begin in range(0, len(text), language.STRETCH):
        part = text[begin : begin + language.STRETCH]
        count += 1
        start = 0
        for at in range(1, len(part) + 1):
            if part[start:at] not in sample:
                count, start = count + 1, at - 1
    return count


def test_phrases_equal_a_naive_parse():
    sample = "".join(DRAW.choice("abc") for _ in range(400)) + "xyzxyz"
    texts = ["".join(DRAW.choice(letters) for _ in range(n)) for letters, n in (("abc", 700), ("abcx", 90), ("xyz", 256), ("a", 257), ("b", 1))]
    alphabet = language.Alphabet("abcxyz")
    automaton = language.suffix_automaton(alphabet.codes(sample), alphabet.size)
    borders = np.cumsum([0, *map(len, texts)])
    found = language.phrases(alphabet.codes("".join(texts)), borders, automaton)
    assert found.tolist() == [naive_phrases(text, sample) for text in texts]


def made_up_language(first: int, n_letters: int, length: int = 3):
    """Texts of words that use letters of their own, from a code point on."""
    words = ["".join(chr(first + DRAW.randrange(n_letters)) for _ in range(length)) for _ in range(400)]
    return lambda n: " ".join(DRAW.choice(words) for _ in range(n))


def test_languages_of_thousands_of_letters_are_told_apart(spark):
    kinds = {"one": made_up_language(0x4E00, 3000), "two": made_up_language(0x6000, 3000)}
    rows = [(i, kinds[lang](60), lang) for i, lang in enumerate(["one", "two"] * 75)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs, docs.where("doc_id % 3 > 0"), ["doc_id", "lang"]).where("doc_id % 3 = 0").collect()
    assert len(found) == 50 and all(row.lang_pred == row.lang for row in found)


def test_unknown_languages_are_left_out(spark):
    kinds = {lang: made_up_language(ord("a"), 20, 7) for lang in ("one", "two", "unlabelled")}
    rows = [(i, kinds[lang](200), lang, "kept", i) for i, lang in enumerate(["one", "two", "unlabelled"] * 30)]
    rows += [(90, None, "one", "", 0), (91, "12 34", "one", "", 0), (92, kinds["one"](2), None, "short", 0), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, lang_pred long")
    found = language.in_known_languages(docs, docs.where("lang <> 'unlabelled'"))
    assert found.columns == docs.columns
    expected = [row for row in rows if row[2] != "unlabelled" and row[0] not in (90, 91)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert language.in_known_languages(docs, docs.where("false")).collect() == []
    assert language.in_known_languages(docs.where("false"), docs).collect() == []
