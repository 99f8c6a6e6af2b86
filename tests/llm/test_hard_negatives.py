"""Hard negatives against scoring every pair of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from parcelspark.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, positive_id string"


def vectors(n: int, width: int, seed: int) -> list[tuple]:
    """Clustered vectors; a third are copies of one, and every tenth has another scale."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(0, 0.1, (4, width))
    values = centres[draw.integers(0, 4, n)] + draw.normal(0, 0.1, (n, width))
    values[:: 3] = values[0]
    values[:: 10] *= 3
    return [(int(i), values[i].astype(np.float32).tolist(), int(draw.integers(0, 3)), "extra") for i in range(n)]


def brute_force(rows: list[tuple], step: int) -> list[tuple]:
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    values = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(np.int64)
    found = []
    for i in np.flatnonzero(ids % step == 0):
        scores = values @ values[i]
        order = np.lexsort([ids, -scores])
        for p in [j for j in order if labels[j] == labels[i] and j != i][:5]:
            fits = (30 * scores[p] <= 100 * scores[order]) & (100 * scores[order] <= 90 * scores[p])
            for rank, j in enumerate(order[fits & (labels[order] != labels[i])][:10], 1):
                found.append((ids[i], ids[p], rank, ids[j], scores[p], scores[j]))
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize("width,block", [(64, 8192), (100, 97)])
def test_mined_equal_brute_force(spark, monkeypatch, width, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    rows = vectors(600, width, seed=width)
    odd = [(None, rows[1][1], 1, ""), (900, None, 1, ""), (1000, rows[1][1], None, ""), rows[20], rows[21]]
    odd += [(1100, [float("nan")] * width, 1, ""), (1200, [None] * width, 1, ""), (1300, [float("inf")] * width, 0, "")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    got = hard_negatives.hard_negatives(table, anchor_step=20)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(row) for row in got.collect()) == brute_force(rows, 20)


def test_intervals_hold_the_scores_and_leave_most_rows_out():
    draw = np.random.default_rng(1)
    values = draw.normal(0, 0.125, (2000, 64))
    table = pa.table({"vec_id": np.arange(2000), "label": np.zeros(2000, int), "embedding": list(values)})
    block = hard_negatives.Block(hard_negatives.packed(table, 64, 256).tobytes(), 64)
    block.round_rotations()
    left = 0
    for i in range(50):
        low, high = block.intervals(block, i, slice(None))
        scores = block.scores(block, i, np.arange(2000))
        assert (low <= scores).all() and (scores <= high).all()
        left += hard_negatives.reaching(low, high, np.ones(2000, bool), 10).mean() / 50
    assert left < 0.1


def test_blocks_are_not_multiplied_before_they_are_sent(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    mined = hard_negatives.hard_negatives(spark.createDataFrame(vectors(600, 64, seed=3), SCHEMA), anchor_step=20)
    assert "Generate" not in mined._jdf.queryExecution().executedPlan().toString()


def test_no_rows_give_no_rows(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []
