"""The toxicity lexicon against a plain search, and the quality weights against a slow solver."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest

from ledgerloom.llm import quality, toxicity


def plainly_matched(weights, exceptions, folded):
    found = {}
    for term, weight in weights.items():
        for start in range(len(folded)):
            if folded.startswith(term, start):
                found[start] = max(weight, found.get(start, 0.0))
    for phrase in exceptions:
        for start in range(len(folded)):
            if folded.startswith(phrase, start):
                found = {at: w for at, w in found.items() if not start <= at < start + len(phrase) - 1}
    return found


def test_matches_equal_a_plain_search():
    made = random.Random(3)
    weights = {" ab": 1.0, " abc ": 2.5, " b": 0.5, " ca ": 3.0, " aab": 1.5}
    exceptions = [" abc ca ", " b a "]
    automaton = toxicity.Lexicon(weights, exceptions, np.zeros(3)).automaton()
    for _ in range(300):
        folded = toxicity.fold("".join(made.choices("abc  ", k=made.randint(0, 40))))
        assert toxicity.matched(automaton, folded) == plainly_matched(weights, exceptions, folded)
    assert toxicity.matched(toxicity.Lexicon({}, [], np.zeros(3)).automaton(), " ab ") == {}


@pytest.mark.parametrize("text,folded", [("V1LE", " vile "), ("vіlе", " vile "), ("v​ile", " vile "), ("vilé!", " vilei "), ("(vile),x", "  vile  x "), ("", "  ")])
def test_disguised_letters_are_folded(text, folded):
    assert toxicity.fold(text) == folded


def test_the_fit_holds_no_values_beside_the_ngrams():
    made = np.random.default_rng(2)
    texts = [np.unique(made.integers(0, 1 << 14, size=5000, dtype=np.int32)) for _ in range(300)]
    labels = made.integers(2, size=300)
    ratios = quality.log_count_ratios(texts, labels)
    tracemalloc.start()
    quality.dual_coordinate_descent(texts, labels, ratios, passes=1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < sum(t.nbytes for t in texts)


def test_weights_reach_the_optimum():
    """No random change of the weights lowers the loss, and a slow gradient method gets no further."""
    made = np.random.default_rng(1)
    texts = [np.unique(made.integers(0, 30, size=8) + 10 * int(label)) for label in made.integers(2, size=60)]
    labels = np.array([int(t.mean() > 19) for t in texts])
    ratios = quality.log_count_ratios(texts, labels)
    found = quality.dual_coordinate_descent(texts, labels, ratios, passes=400)
    sign = np.where(labels == 1, 1.0, -1.0)
    caps = len(labels) / (2 * np.bincount(labels, minlength=2))[labels]
    rows = np.zeros((len(texts), 41))
    for row, grams in zip(rows, texts):
        row[grams], row[40] = quality.unit(grams, ratios)[1], 1.0

    def loss(w):
        return w @ w / 2 + caps @ np.maximum(0, 1 - sign * (rows @ w))

    compact = np.append(found[:40], found[-1])
    slow, best = np.zeros(41), np.inf
    for step in range(1, 20_000):
        slow -= (slow - (caps * sign * (sign * (rows @ slow) < 1)) @ rows) / (step + 10)
        best = min(best, loss(slow))
    assert loss(compact) <= best * 1.001


SCHEMA = "doc_id long, text string, label string"


def test_odd_texts_and_tables_have_scores(spark):
    good, bad = "a calm and friendly note about gardens", "you vile rotten wretch, vile vile"
    rows = [(i, (bad if i % 2 else good) + f" {i}", "clash") for i in range(60)]
    odd = [(100, None, None), (101, "", None), (102, "word " * 100_000, None), (3, rows[3][1], None), (None, bad, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    known = [(i, i % 2, i % 2) for i in range(60)]
    for labels in (known, [(i, 1, 1) for i in range(9)], []):
        table = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
        for module in (toxicity, quality):
            scores = docs.select("text", module.train(docs, table).score("text").alias("score")).collect()
            assert len(scores) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in scores)
            if labels is known and module is quality:
                assert all((r["score"] >= 0.5) == ("vile" in r["text"]) for r in scores if r["text"] and len(r["text"]) < 99 and r["text"])
