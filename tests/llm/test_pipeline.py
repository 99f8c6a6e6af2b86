"""The corpus pipeline on odd rows."""

from __future__ import annotations

import collections
import os
import random

import corpus_pipeline
from parcelspark.session import work_path

DRAW = random.Random(4)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string, dropped long, "
SCHEMA += "leaked long, kept boolean, row int, foreign boolean"


def made_up_texts(first: str):
    """Texts of long words, so that languages made this way have few phrases in common."""
    words = ["".join(chr(ord(first) + DRAW.randrange(13)) for _ in range(7)) for _ in range(900)]
    return lambda n: " ".join(DRAW.choice(words) for _ in range(n))


def run(spark, rows: list[tuple], items: list[tuple]) -> list:
    folder = work_path(spark, "pipeline-tables")
    filled = [(*row, 5, 0.5, "x", 1, 2, False, 3, True) for row in rows]
    spark.createDataFrame(filled, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [part.split()[0] for part in SCHEMA.split(", ")]
    return result.collect()


def test_each_stage_takes_effect_on_odd_rows(spark):
    known, other = made_up_texts("a"), made_up_texts("n")
    item = known(30)
    texts = [known(150) for _ in range(60)]
    rows = [(i, text, "aa", f"s{i % 2}") for i, text in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[4], None, None), (None, texts[5] + " more", None, "s1")]  # copies
    lonely = known(150)
    rows += [(None, lonely, None, None)] * 2
    rows += [(100, other(200), None, "s0"), (101, None, "aa", "s0"), (102, "", None, None), (103, "12 34", "aa", "s1")]
    rows += [(104, known(40) + " " + item + " " + known(40), "aa", "s0")]
    rows += [(105, known(100) + " write to jane.roe@example.org " + known(50), "aa", "s1")]
    found = run(spark, rows, [(1, item)])
    times = collections.Counter((row["doc_id"], row["text"]) for row in found)
    assert max(times.values()) <= 2  # the mix repeats a document at most twice
    by_id = collections.defaultdict(set)
    for doc_id, text in times:
        by_id[doc_id].add(text)
    assert set(by_id) <= {None, *range(60), 105}
    assert by_id[None] <= {lonely}
    assert len(by_id) > 45
    assert not any("jane.roe@" in text for text in by_id[105])


def test_an_empty_table_stays_empty(spark):
    assert run(spark, [], []) == []
