"""Hard negatives for contrastive training, found exactly with an inverted multi-index.

For an anchor and one of its nearest rows of the same label, a hard negative is a
row of another label that scores a good part of what the positive does, but not
so much that it is probably mislabelled.  Scores are inner products.

Each vector is cut into two halves and each half is quantised by its own
codebook; a pair of centroids names a cell.  A half's centroid and radius bound
the half-score of every row in the cell.  A heap yields the cells by their
summed bounds, and a search ends once no further cell can change any of its
score windows.  So the result is exact, however the rows are spread.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.fixed_point import fixed_point, whole_vectors
from ledgerloom.llm.multi_index import kmeans, squared_distances
from ledgerloom.sources.tables import materialize

FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def cells_by_bound(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs (i, j) with ``first[i] + second[j]``, from the largest sum down."""
    order1, order2 = np.argsort(-first), np.argsort(-second)
    a, b = first[order1].tolist(), second[order2].tolist()
    heap = [(-a[0] - b[0], 0, 0)]
    while heap:
        bound, i, j = heapq.heappop(heap)
        yield -bound, order1[i], order2[j]
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


class Half:
    """One half of a block's vectors: the centroids in use and how far their rows lie from them."""

    def __init__(self, points: np.ndarray, codes: np.ndarray, codebook: np.ndarray):
        used, self.codes = np.unique(codes, return_inverse=True)
        self.centroids = codebook[used]
        apart = np.linalg.norm(points - self.centroids[self.codes], axis=1)
        self.radii = np.zeros(len(used))
        np.maximum.at(self.radii, self.codes, apart)
        # Room for rounding, so that a bound is never below a score.
        self.radii += 1e-9 * (self.radii + np.linalg.norm(self.centroids, axis=1))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that rows of each centroid can have with each query."""
        return queries @ self.centroids.T + np.linalg.norm(queries, axis=1)[:, None] * self.radii


class ScoreWindow:
    """The best ``k`` rows seen with a score from ``least`` to ``most`` hundredths."""

    def __init__(self, k: int, least: float, most: float):
        self.k, self.least, self.most = k, least, most
        self.scores, self.ids = np.empty(0), np.empty(0, dtype="int64")

    def needed(self) -> float:
        """Rows below this score can't enter the window any more."""
        least = self.least / 100 - 1e-9 * abs(self.least) if np.isfinite(self.least) else -np.inf
        return max(least, self.scores[-1]) if len(self.scores) == self.k else least

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (100 * scores >= self.least) & (100 * scores <= self.most) & (scores >= self.needed())
        scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
        if len(scores) > 4 * self.k:
            near = scores >= np.partition(scores, -self.k)[-self.k]
            scores, ids = scores[near], ids[near]
        best = np.lexsort((ids, -scores))[: self.k]
        self.scores, self.ids = scores[best], ids[best]


class Block:
    """Some rows of the index in memory, sorted by cell."""

    def __init__(self, rows: pd.DataFrame, codebooks: list[np.ndarray]):
        rows = rows.sort_values("cell", kind="stable")
        self.points = np.vstack(rows["embedding"]).astype(float)
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.cut = self.points.shape[1] // 2
        codes = np.divmod(rows["cell"].to_numpy(), len(codebooks[1]))
        parts = self.points[:, : self.cut], self.points[:, self.cut :]
        self.halves = [Half(*x) for x in zip(parts, codes, codebooks)]
        cells = self.halves[0].codes * len(self.halves[1].centroids) + self.halves[1].codes
        self.starts = np.searchsorted(cells, np.arange(len(self.halves[0].centroids) * len(self.halves[1].centroids) + 1))

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.halves[0].bounds(queries[:, : self.cut]), self.halves[1].bounds(queries[:, self.cut :])

    def search(self, query: np.ndarray, first: np.ndarray, second: np.ndarray, wanted: np.ndarray, windows: list[ScoreWindow], visit_rows: int) -> None:
        """Offer the ``wanted`` rows to the windows, cell by cell, until all windows are certain."""
        waiting: list[np.ndarray] = []
        held, needed = 0, min(w.needed() for w in windows)
        for bound, i, j in cells_by_bound(first, second):
            if bound < needed:
                break
            cell = i * len(second) + j
            if self.starts[cell] < self.starts[cell + 1]:
                waiting.append(np.arange(self.starts[cell], self.starts[cell + 1]))
                held += len(waiting[-1])
            if held >= visit_rows:
                self._offer(query, np.concatenate(waiting), wanted, windows)
                waiting, held, needed = [], 0, min(w.needed() for w in windows)
        if waiting:
            self._offer(query, np.concatenate(waiting), wanted, windows)

    def _offer(self, query: np.ndarray, rows: np.ndarray, wanted: np.ndarray, windows: list[ScoreWindow]) -> None:
        rows = rows[wanted[rows]]
        scores = self.points[rows] @ query
        for window in windows:
            window.offer(scores, self.ids[rows])


def _blocks(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held)
            held = []
    if sum(map(len, held)):
        yield pd.concat(held)


class LabelledIndex:
    """Labelled vectors, each with its cell of the multi-index.

    ``rows`` has ``vec_id``, ``embedding`` and ``label``.  Left out are rows
    with a null in any of them, with a NaN or infinite component, or of an
    unusual length.  An id that occurs more than once counts once, with its
    smallest vector.  Components are held as ``floor(scale * c)``, so scores are
    whole numbers, exact up to 2**53 / 100.  The codebooks are fitted on about
    ``sample_rows`` rows, chosen by a hash of the id; every row is indexed.
    """

    def __init__(self, rows: DataFrame, *, scale: float = 256, codebook_size: int = 16, sample_rows: int = 20_000):
        named = rows.select(F.col("vec_id").cast("long"), fixed_point("embedding", scale).alias("embedding"), F.col("label").cast("long"))
        usable = whole_vectors(named.where("vec_id IS NOT NULL AND label IS NOT NULL"), "embedding")
        one = usable.groupBy("vec_id").agg(F.min(F.struct("embedding", "label")).alias("row"))
        self.table = materialize(one.select("vec_id", "row.embedding", "row.label"), "labelled-vectors")
        self.rows = self.table.count()
        if not self.rows:
            return
        share = min(1.0, sample_rows / self.rows)
        chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000))
        sample = self.table.where(chosen).orderBy("vec_id").select("embedding").toPandas()["embedding"]
        points = np.vstack(sample if len(sample) else [self.table.first()["embedding"]]).astype(float)
        cut = points.shape[1] // 2
        self.codebooks = [kmeans(part, min(codebook_size, len(points))) for part in (points[:, :cut], points[:, cut:])]
        celled = self.table.mapInPandas(self._assign(cut), "vec_id long, embedding array<long>, label long, cell int")
        # Neighbouring cells share a partition; a crowded cell is spread over several.
        parts = max(celled.sparkSession.sparkContext.defaultParallelism, self.rows // 100_000)
        self.table = materialize(celled.repartitionByRange(parts, "cell", "vec_id"), "labelled-index")

    def _assign(self, cut: int):
        codebooks = self.codebooks

        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    x = np.vstack(batch["embedding"]).astype(float)
                    i, j = (squared_distances(p, c).argmin(1) for p, c in zip((x[:, :cut], x[:, cut:]), codebooks))
                    yield batch.assign(cell=(i * len(codebooks[1]) + j).astype("int32"))

        return assign

    def best(self, asked: DataFrame, k: int, *, same_label: bool, anchors_at_once: int = 20_000, block_rows: int = 50_000, visit_rows: int = 4096) -> DataFrame:
        """The best ``k`` rows for each anchor and score window, as anchor_id, positive_id, vec_id, score and rank.

        ``asked`` has one row per anchor: ``vec_id``, ``embedding``, ``label``
        and ``windows``, an array of (name, least, most) with scores in
        hundredths.  Only rows of the anchor's label count, or only others.  At
        most ``anchors_at_once`` anchors are sent to the tasks at a time.
        """
        rounds, found = max(1, -(-asked.count() // anchors_at_once)), []
        for turn in range(rounds):
            part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == turn).toPandas()
            if len(part):
                sent = asked.sparkSession.sparkContext.broadcast(part)
                found.append(materialize(self.table.mapInPandas(self._search(sent, k, same_label, block_rows, visit_rows), FOUND), "window-rows"))
                sent.unpersist()
        if not found:
            return asked.sparkSession.createDataFrame([], f"{FOUND}, rank int")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def _search(self, sent, k: int, same_label: bool, block_rows: int, visit_rows: int):
        codebooks = self.codebooks

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            asked = sent.value
            queries = np.vstack(asked["embedding"]).astype(float)
            windows = [[(w["name"], ScoreWindow(k, w["least"], w["most"])) for w in ws] for ws in asked["windows"]]
            for rows in _blocks(batches, block_rows):
                block = Block(rows, codebooks)
                first, second = block.bounds(queries)
                for n, (anchor, label) in enumerate(zip(asked["vec_id"], asked["label"])):
                    wanted = ((block.labels == label) == same_label) & (block.ids != anchor)
                    block.search(queries[n], first[n], second[n], wanted, [w for _, w in windows[n]], visit_rows)
            for anchor, held in zip(asked["vec_id"], windows):
                for name, window in held:
                    if len(window.ids):
                        yield pd.DataFrame({"anchor_id": anchor, "positive_id": name, "vec_id": window.ids, "score": window.scores.astype("int64")})

        return search


def mine_hard_negatives(rows: DataFrame, anchors: Column, *, scale: float = 256, positives: int = 5, negatives: int = 10, share: tuple[int, int] = (30, 90)) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``rows`` is as in ``LabelledIndex``; ``anchors`` says which rows are anchors.
    An anchor's positives are its ``positives`` best-scoring other rows of the
    same label.  Its negatives are the ``negatives`` best-scoring rows of other
    labels whose score is from ``share[0]`` to ``share[1]`` percent of the
    positive's.  Equal scores are ordered by vec_id.  Returned are anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.
    Anchors without positives, and positives without negatives, have no rows.
    """
    spark = rows.sparkSession
    index = LabelledIndex(rows, scale=scale)
    if not index.rows:
        columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return spark.createDataFrame([], columns)
    asking = index.table.where(anchors).select("vec_id", "embedding", "label")
    anything = F.array(F.struct(F.lit(None).cast("long").alias("name"), F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most")))
    same = index.best(asking.withColumn("windows", anything), positives, same_label=True)
    same = materialize(same.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    score = F.col("positive_score").cast("double")
    window = F.struct(F.col("positive_id").alias("name"), (score * share[0]).alias("least"), (score * share[1]).alias("most"))
    windows = same.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("windows"))
    others = index.best(materialize(asking.join(windows, "vec_id"), "windows"), negatives, same_label=False)
    return others.join(same, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
