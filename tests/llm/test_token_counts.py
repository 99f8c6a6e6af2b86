"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from parcelspark.llm import token_counts

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(FOLDER is None, reason="TOKENIZER_DIR names no folder of vocabularies")
DRAW = random.Random(3)
PARTS = ["'s", "'ll", "'", "'re", "don't", " ", "  ", "\n", "\t", "a", "Zé", "12", "½", "!", "<|endoftext|>", "<|endoftext"]
PARTS += ["|>", " ", "　", "漢字", "🎉", "'S", " 's", "''s", "'d3", "\x1c", "\x85", "\U000105c0", "Ᲊ", "é"]


def odd_texts() -> list[str | None]:
    mixed = ["".join(DRAW.choice(PARTS) for _ in range(DRAW.randint(0, 12))) for _ in range(4000)]
    return [None, "", " ", "x" * 5000, " " * 3000 + "a", "ab" * 40_000, "word " * 300_000, *mixed]


def test_counts_equal_the_library(spark):
    texts = odd_texts()
    rows = [(i, text, "extra") for i, text in enumerate(texts)] + [(3, texts[3], "repeated"), (None, "no id", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    got = token_counts.token_counts(docs, limit=1000).collect()
    library = Tokenizer.from_file(os.path.join(FOLDER, token_counts.VOCABULARY_FILE))
    encoded = library.encode_batch([text or "" for _, text, _ in rows], add_special_tokens=False)
    expected = [(i, len((t or "").encode()), len(e.ids), len(e.ids) > 1000) for (i, t, _), e in zip(rows, encoded)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_no_rows_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.token_counts(docs).collect() == []
