"""Keyword search, nearest vectors and language-model scores against brute force."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

from ledgerloom.llm import multi_index
from ledgerloom.llm.language_model import score_texts

SCHEMA = "doc_id long, text string, term string, n long"


def made_texts(n):
    random.seed(4)
    words = [f"w{int(random.paretovariate(0.6))}" for _ in range(4000)]
    return [" ".join(random.choices(words, k=random.choice([0, 1, 5, 40, 300]))) for _ in range(n)] + [None, "", "W1, w1!"]


def split(text):
    return re.findall(r"\w+", (text or "").lower())


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_plain_counts(spark, order):
    texts = made_texts(60) + ["same words here"] * 3 + ["", "Same_words", "same words here"]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, "w1 w2 w1", None, None), (5, texts[5], "clash", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    bags = [re.findall(r"[^\W_]+", (r[1] or "").lower()) for r in rows]
    counts = collections.Counter(tuple(bag[i : i + n]) for bag in bags for n in range(1, order + 1) for i in range(len(bag) - n + 1))
    total = sum(map(len, bags))

    def score(gram):
        if len(gram) == 1:
            return max(counts[gram] - 1, 0.5) / total
        return (counts[gram] - 1) / (counts[gram[:-1]] - 1) if counts[gram] > 1 else 0.4 * score(gram[1:])

    expected = []
    for (doc_id, *_), bag in zip(rows, bags):
        logs = [math.log(score(tuple(bag[max(0, i - order + 1) : i + 1]))) for i in range(len(bag))]
        expected.append((-1 if doc_id is None else doc_id, len(bag), pytest.approx(sum(logs) / len(logs)) if logs else None))
    found = score_texts(docs, order=order, block_chars=3000, part_ngrams=700).collect()
    got = [(-1 if r["doc_id"] is None else r["doc_id"], r["n_words"], r["log_score"]) for r in found]
    assert sorted(got, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def test_nearest_vectors(spark):
    random_points = np.random.default_rng(1).normal(size=(600, 8))
    rows = [(i, p.tolist(), "clash") for i, p in enumerate(random_points)]
    rows += [(700 + i, random_points[3].tolist(), None) for i in range(3)]
    odd = [(800, None, None), (801, [0.0] * 8, None), (802, [None] * 8, None), (803, [float("nan")] * 8, None), (804, [1.0], None), (None, [1.0] * 8, None), (3, random_points[3].tolist(), None)]
    vectors = multi_index.usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cell string"))
    found = multi_index.MultiIndex(vectors).search(vectors.where("vec_id % 50 = 3"), k=4, scan_share=1.0).collect()
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    for q in range(3, 600, 50):
        apart = np.sqrt(((points - points[q]) ** 2).sum(1))
        wanted = [(int(ids[i]), float(apart[i])) for i in np.lexsort((ids, apart)) if ids[i] != q][:4]
        assert [(r["vec_id"], pytest.approx(r["score"])) for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q] == wanted


def test_most_rows_are_skipped_and_most_neighbours_found(spark):
    random_points = np.random.default_rng(2)
    points = random_points.normal(size=(40, 16))[random_points.integers(40, size=3000)] + random_points.normal(size=(3000, 16)) * 0.2
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    index, queries = multi_index.MultiIndex(vectors, codebook_size=24), vectors.where("vec_id % 20 = 0")
    assert index.measured_share(queries) < 0.5
    found = {(r["query_id"], r["vec_id"]) for r in index.search(queries).collect()}
    true = set()
    for q in range(0, 3000, 20):
        apart = ((points - points[q]) ** 2).sum(1)
        true |= {(q, int(i)) for i in np.argsort(apart)[1:11]}
    assert len(found) == len(true) and len(found & true) >= 0.9 * len(true)
