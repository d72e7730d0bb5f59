"""Hard negatives against a search through all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import hard_negatives
from ledgerloom.llm.hard_negatives import Block, LabelledIndex, ScoreWindow, cells_by_bound, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, cell string"


def made_rows():
    """Groups around a few centres, with copies and ties."""
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 8))
    x = (centres[random.integers(6, size=500)] + random.normal(size=(500, 8)) * 0.3).astype("float32")
    x[100:160] = x[100]
    return [(i, v.tolist(), int(random.integers(4)), "clash") for i, v in enumerate(x)]


def expected(rows, anchor, positives=5, negatives=10):
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    x = np.floor(np.array([r[1] for r in rows], dtype=float) * 256).astype("int64")
    found = set()
    for a in np.flatnonzero(ids % anchor == 0):
        scores = x @ x[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:positives]:
            fit = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            found |= {(ids[a], ids[p], rank, ids[i], scores[p], scores[i]) for rank, i in enumerate(fit[:negatives], 1)}
    return found


def test_mining_is_exact(spark, monkeypatch):
    rows = made_rows()
    odd = [(900, None, 1, ""), (901, [None] + [1.0] * 7, 1, ""), (902, [float("nan")] * 8, 1, ""), (903, [float("inf")] * 8, 1, ""), (904, [1.0] * 8, None, ""), (None, [1.0] * 8, 1, ""), (905, [1.0] * 3, 1, ""), (906, [], 1, ""), rows[0]]
    df = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    got = mine_hard_negatives(df, F.col("vec_id") % 25 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert {tuple(r) for r in got.collect()} == expected(rows, 25)

    # Several rounds of anchors and many small blocks give the same rows.
    best = LabelledIndex.best
    monkeypatch.setattr(hard_negatives.LabelledIndex, "best", lambda *a, **k: best(*a, **k, anchors_at_once=7, block_rows=60, visit_rows=5))
    assert {tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 25 == 0).collect()} == expected(rows, 25)


def test_empty_and_single_tables(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(0, [1.0, 2.0], 1, "")], SCHEMA), F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(0, [1.0], 1, ""), (1, [1.0], 1, ""), (2, [0.5], 2, "")], SCHEMA), F.col("vec_id") == 0).count() == 1


def test_cells_come_by_falling_bound():
    first, second = np.array([3.0, 9.0, 1.0]), np.array([2.0, 2.0, 5.0, 0.0])
    seen = list(cells_by_bound(first, second))
    assert [b for b, _, _ in seen] == sorted((first[:, None] + second).ravel(), reverse=True)
    assert {(i, j) for _, i, j in seen} == {(i, j) for i in range(3) for j in range(4)}


def test_far_cells_are_never_scored():
    """In clear clusters, a search is certain after a few of the cells."""
    import pandas as pd

    random = np.random.default_rng(5)
    codebooks = [np.eye(6)[:, :3].repeat(1, 0) * 1000 - 300, np.eye(6)[:, 3:] * 1000 - 300]
    i, j = random.integers(6, size=(2, 3000))
    x = np.hstack([codebooks[0][i], codebooks[1][j]]) + random.integers(-5, 5, size=(3000, 6))
    block = Block(pd.DataFrame({"vec_id": range(3000), "embedding": list(x), "label": 0, "cell": i * 6 + j}), codebooks)
    query, scored = x[:1], []
    window = ScoreWindow(10, -np.inf, np.inf)
    offer = block._offer
    block._offer = lambda q, rows, *rest: (scored.append(len(rows)), offer(q, rows, *rest))
    first, second = block.bounds(query)
    block.search(query[0], first[0], second[0], np.ones(3000, dtype=bool), [window], visit_rows=50)
    assert window.ids.tolist() == np.lexsort((np.arange(3000), -(x @ query[0])))[:10].tolist()
    assert sum(scored) < 1500


@pytest.mark.parametrize("least,most,want", [(100, 300, [4, 2, 3]), (float("-inf"), float("inf"), [0, 1, 4]), (301, 399, [])])
def test_score_window(least, most, want):
    window = ScoreWindow(3, least, most)
    for part in np.array_split(np.arange(7), 3):
        window.offer(np.array([9.0, 5.0, 2.0, 2.0, 3.0, 1.0, -4.0])[part], part)
    assert window.ids.tolist() == want
