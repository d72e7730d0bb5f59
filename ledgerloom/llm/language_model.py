"""Stupid-backoff language-model scores from count tables that are joined to the texts.

The corpus itself is the training text.  A word is scored by how often it follows
the words before it; where that occurs nowhere else, it backs off to one word of
context less, times ``backoff``.  Each occurrence is left out of the counts it is
scored with, so a text can't vouch for itself.

Texts are stored in blocks of word hashes.  Every block sends each of its distinct
n-grams once to the count table, which is partitioned by n-gram hash, and gets the
corpus counts back by block, where they are summed for each document.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.tables import materialize

WORD = re.compile(r"[^\W_]+")

#: Odd multiplier that makes the hash of an n-gram depend on the order of its words.
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """XXH64 of every word seen; emptied at ``most`` words, which bounds a worker's memory."""

    def __init__(self, most: int = 1_000_000):
        self.most = most

    def __missing__(self, word: str) -> int:
        if len(self) >= self.most:
            self.clear()
        hashed = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return hashed


def pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def unpack(packed: bytes, dtype: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), dtype=dtype)


def block_row(doc_ids: list, sizes: list[int], hashes: array) -> dict:
    vocabulary, places = np.unique(np.frombuffer(hashes, dtype="<u8"), return_inverse=True)
    return {"doc_ids": doc_ids, "sizes": sizes, "vocabulary": vocabulary.tobytes(), "places": pack(places.astype("<u4")), "n_words": len(hashes)}


def ngrams(block: pd.Series, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the n-grams that end at each word, for 1 to ``order`` words, and each word's place in its text."""
    words = np.frombuffer(block["vocabulary"], dtype="<u8")[unpack(block["places"], "<u4")]
    sizes = np.asarray(block["sizes"], dtype=np.int64)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = [words]
    for _ in range(1, order):
        longer = words.copy()
        longer[1:] += found[-1][:-1] * MIX
        found.append(longer)
    return found, place


def distinct_ngrams(found: list[np.ndarray], place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes, the place of every n-gram among them, and how often each occurs."""
    whole = np.concatenate([hashes[place >= n] for n, hashes in enumerate(found)])
    return np.unique(whole, return_inverse=True, return_counts=True)


def word_scores(found: list[np.ndarray], place: np.ndarray, counts: np.ndarray, total: int, backoff: float) -> np.ndarray:
    """Log score of every word; ``counts`` holds the corpus count of each n-gram, shortest first."""
    seen, at = [], 0
    for n in range(len(found)):
        held = np.flatnonzero(place >= n)
        count = np.zeros(len(place))
        count[held] = counts[at : at + len(held)]
        seen.append(count)
        at += len(held)
    score = np.maximum(seen[0] - 1, 0.5) / total
    for n in range(1, len(found)):
        context = np.concatenate([[0.0], seen[n - 1][:-1]])
        score = np.where(seen[n] > 1, (seen[n] - 1) / np.maximum(context - 1, 1), np.where(place >= n, backoff, 1.0) * score)
    return np.log(score)


def score_texts(docs: DataFrame, *, order: int = 2, backoff: float = 0.4, block_chars: int = 8_000_000, part_ngrams: int = 4_000_000) -> DataFrame:
    """``doc_id``, ``n_words`` and ``log_score`` (the mean log score a word) of every row.

    Words are lower-cased runs of letters and digits; n-grams have up to ``order``
    words and don't cross texts.  Repeated rows count as often as they occur.  Null
    texts and texts without a word have no words and a null score.  A task holds one
    block of texts or about ``part_ngrams`` entries of the count table at a time.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        doc_ids, sizes, hashes, chars = [], [], array("Q"), 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                before = len(hashes)
                hashes.extend(map(known.__getitem__, WORD.findall(text.lower())))
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                sizes.append(len(hashes) - before)
                chars += len(text)
                if chars >= block_chars:
                    yield pd.DataFrame([block_row(doc_ids, sizes, hashes)])
                    doc_ids, sizes, hashes, chars = [], [], array("Q"), 0
        if doc_ids:
            yield pd.DataFrame([block_row(doc_ids, sizes, hashes)])

    blocks = texts.mapInPandas(gather, "doc_ids array<long>, sizes array<long>, vocabulary binary, places binary, n_words long")
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()), "word-blocks")
    total = blocks.agg(F.sum("n_words")).first()[0] or 1
    parts = -(-total * order // part_ngrams)
    bounds = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                hashes, _, counts = distinct_ngrams(*ngrams(block, order))
                cuts = np.searchsorted(hashes, bounds)
                split = [(part, h, c) for part, (h, c) in enumerate(zip(np.split(hashes, cuts), np.split(counts, cuts))) if len(h)]
                yield pd.DataFrame({"block": block["block"], "part": [p for p, _, _ in split], "hashes": [h.tobytes() for _, h, _ in split], "counts": [pack(c.astype("<i8")) for _, _, c in split]})

    def count(asked: pd.DataFrame) -> pd.DataFrame:
        _, places = np.unique(np.frombuffer(b"".join(asked["hashes"]), dtype="<u8"), return_inverse=True)
        counts = np.bincount(places, weights=np.concatenate([unpack(c, "<i8") for c in asked["counts"]])).astype("<i8")[places]
        ends = np.cumsum(asked["hashes"].map(len) // 8)
        return pd.DataFrame({"block": asked["block"], "part": asked["part"], "counts": [pack(c) for c in np.split(counts, ends[:-1])]})

    def score(held: pd.DataFrame, counted: pd.DataFrame) -> pd.DataFrame:
        block = held.iloc[0]
        sizes = np.asarray(block["sizes"], dtype=np.int64)
        sums = np.zeros(len(sizes))
        if len(counted):
            found, place = ngrams(block, order)
            _, places, _ = distinct_ngrams(found, place)
            counts = np.concatenate([unpack(c, "<i8") for c in counted.sort_values("part")["counts"]])
            logs = word_scores(found, place, counts[places], total, backoff)
            sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights=logs, minlength=len(sizes))
        means = pd.array([s / n if n else None for s, n in zip(sums.tolist(), sizes.tolist())], dtype="Float64")
        return pd.DataFrame({"doc_id": pd.array(list(block["doc_ids"]), dtype="Int64"), "n_words": sizes, "log_score": means})

    asked = blocks.select("block", "sizes", "vocabulary", "places").mapInPandas(ask, "block long, part int, hashes binary, counts binary")
    counted = asked.groupBy("part").applyInPandas(count, "block long, part int, counts binary")
    return blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInPandas(score, "doc_id long, n_words long, log_score double")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean log score and perplexity of every document; null for documents without a word."""
    scored = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return scored.withColumn("perplexity", F.exp(-F.col("log_score")))
