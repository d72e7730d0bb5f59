"""Bounded labelled samples and a small logistic fit, shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold_of(doc_id: str, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, *, rows: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``rows`` labelled documents, each text once.

    The documents are chosen by a hash of their id, so the sample is the same on
    every run.  A document with contradicting labels counts as 1; rows without a
    label, id or text are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < F.lit(share * 1_000_000))
    # The sample is bounded by ``rows``, so it can be sent to every task.
    found = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("text").agg(F.max("label").alias("label"))


def fit_logistic(x: np.ndarray, y: np.ndarray, *, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic model by Newton's method; the last one is the intercept.

    With one class only, the intercept alone says so.
    """
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    if not len(y) or y.min() == y.max():
        weights[-1] = 5.0 if len(y) and y.max() else -5.0
        return weights
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - ridge * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += np.clip(step, -5, 5)
        if abs(step).max() < 1e-8:
            break
    return weights


def probability(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
