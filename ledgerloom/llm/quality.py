"""Text quality by naive Bayes support vectors over byte n-grams.

A text is the set of its byte n-grams.  Each indicator is scaled by the log-count
ratio of the two classes, the vector is brought to unit length, and a linear
hinge-loss model is fitted to it by dual coordinate descent.  The margin is
turned into a probability on texts that the fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.labelled import fit_logistic, fold_of, labelled_sample, probability

BITS = 18


def ngrams(text: str) -> np.ndarray:
    """Hashed 2-, 3- and 4-grams of the text's bytes, each once; ends are padded with zero bytes."""
    raw = np.frombuffer(b"\0" + text.encode("utf-8", "replace") + b"\0\0\0", dtype=np.uint8).astype(np.uint32)
    two = raw[:-3] << 8 | raw[1:-2]
    three = two << 8 | raw[2:-1]
    four = three << 8 | raw[3:]
    seeded = [(x * np.uint32(2654435761) + np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)) >> np.uint32(32 - BITS) for n, x in enumerate((two, three, four))]
    return np.unique(np.concatenate(seeded)).astype(np.int32)


def log_count_ratios(texts: list[np.ndarray], labels: np.ndarray, smooth: float = 1.0) -> np.ndarray:
    counts = np.full((2, 1 << BITS), smooth)
    for grams, label in zip(texts, labels):
        counts[label, grams] += 1
    counts /= counts.sum(axis=1, keepdims=True)
    return np.log(counts[1] / counts[0])


def dual_coordinate_descent(texts: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, *, cost: float = 1.0, passes: int = 12, seed: int = 7) -> np.ndarray:
    """Weights of a linear hinge-loss model over scaled indicators of unit length.

    Each class's cost is raised by its rarity.  The last weight belongs to a
    constant feature.
    """
    sign = np.where(labels == 1, 1.0, -1.0)
    caps = cost * len(labels) / (2 * np.maximum(np.bincount(labels, minlength=2), 1))[labels]
    weights, alphas = np.zeros(len(ratios) + 1), np.zeros(len(labels))
    random = np.random.default_rng(seed)
    for _ in range(passes):
        for i in random.permutation(len(texts)):
            grams, values = unit(texts[i], ratios)  # kept for all texts, the values would take twice their n-grams' memory
            slope = sign[i] * (weights[grams] @ values + weights[-1]) - 1
            changed = min(max(alphas[i] - slope / 2, 0.0), caps[i])  # a row's squared length is 2
            if changed != alphas[i]:
                step, alphas[i] = (changed - alphas[i]) * sign[i], changed
                weights[grams] += step * values
                weights[-1] += step
    return weights


def unit(grams: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = ratios[grams]
    return grams, values / max(np.sqrt(values @ values), 1e-12)


@dataclass
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    scale: np.ndarray

    def margin(self, grams: np.ndarray) -> float:
        grams, values = unit(grams, self.ratios)
        return self.weights[grams] @ values + self.weights[-1]

    def score(self, text: Column | str) -> Column:
        """Probability of label 1 for each text; a null text counts as empty."""
        sent = SparkSession.active().sparkContext.broadcast(self)  # two arrays of 2 ** BITS numbers

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = sent.value
            for texts in batches:
                margins = np.array([model.margin(ngrams(t or "")) for t in texts]).reshape(-1, 1)
                yield pd.Series(probability(model.scale, margins))

        return score(F.col(text) if isinstance(text, str) else text)


def fit(texts: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """Fit on four of five texts and scale the margins on the fifth.

    With fewer than two classes among the labels, every text gets the only class
    (class 0 if there are no labels).
    """
    checked = np.arange(len(labels)) % 5 == 0
    seen = [t for t, c in zip(texts, checked) if not c]
    if len(np.unique(labels[~checked])) < 2:
        return QualityModel(np.zeros(1 << BITS), np.zeros((1 << BITS) + 1), fit_logistic(np.zeros((len(labels), 1)), labels))
    ratios = log_count_ratios(seen, labels[~checked])
    model = QualityModel(ratios, dual_coordinate_descent(seen, labels[~checked], ratios), np.zeros(2))
    margins = np.array([[model.margin(t)] for t, c in zip(texts, checked) if c])
    both = len(np.unique(labels[checked])) == 2
    model.scale = fit_logistic(margins, labels[checked], ridge=0.1) if both else np.array([4.0, 0.0])
    return model


def train(docs: DataFrame, labels: DataFrame, *, rows: int = 8000) -> QualityModel:
    """A model from about ``rows`` documents with a ``quality`` label."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"grams": [ngrams(t).tobytes() for t in batch["text"]], "label": batch["label"], "order": pd.util.hash_array(batch["text"].to_numpy()).astype("int64")})

    sample = labelled_sample(docs, labels, "quality", rows=rows).mapInPandas(extract, "grams binary, label int, order long").toArrow()
    # The n-grams are read where Arrow holds them, so the sample is in memory only once.
    grams, order = sample["grams"], np.argsort(sample["order"].to_numpy())
    return fit([np.frombuffer(grams[i].as_buffer(), dtype=np.int32) for i in order.tolist()], sample["label"].to_numpy()[order])


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from two of three folds of the labels."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = fold_of("doc_id", 3) == 1
    model = train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
