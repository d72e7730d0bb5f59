"""Approximate nearest neighbours with an inverted multi-index.

Every vector is cut into two halves and each half is quantised by its own
codebook, so a pair of centroids names one cell of a fine grid.  A query walks
the cells in order of summed centroid distance, taken from a heap, until the
cells it has seen hold enough rows.  The rows of those cells are then ranked by
their exact distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.sources.tables import materialize

NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


def usable_vectors(df: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows that can be compared.

    Left out are rows without an id and vectors that are null, zero, or hold a
    null, NaN or infinite component.  A repeated id keeps its smallest vector.
    When lengths differ, the most frequent length is searched (the longer one
    on a tie).
    """
    vectors = (
        df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"))
        .where(
            F.col("vec_id").isNotNull()
            & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
            & F.exists("embedding", lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return vectors.where(F.size("embedding") == F.lit(lengths["n"] if lengths else 0))


def kmeans(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from ``k`` evenly spaced rows; an empty centroid stays where it is."""
    centroids = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1)[None] - 2 * a @ b.T, 0)


def traversal_radius(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> float:
    """Summed distance at which a query may stop.

    ``first`` and ``second`` are its distances to both codebooks, ``sizes[i, j]``
    the rows of each cell.  Cells are popped by summed distance until they hold
    ``wanted`` rows; a cell enters the heap once its neighbour towards the
    origin has been popped.
    """
    order1, order2 = np.argsort(first), np.argsort(second)
    d1, d2, held = first[order1].tolist(), second[order2].tolist(), sizes[np.ix_(order1, order2)].tolist()
    heap, seen, reached = [(d1[0] + d2[0], 0, 0)], 0, 0.0
    while heap and seen < wanted:
        reached, i, j = heapq.heappop(heap)
        seen += held[i][j]
        if j + 1 < len(d2):
            heapq.heappush(heap, (d1[i] + d2[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(d1):
            heapq.heappush(heap, (d1[i + 1] + d2[0], i + 1, 0))
    return reached


class MultiIndex:
    """Two codebooks and the table of rows with their cells.

    ``sample_rows`` bounds the rows that the codebooks are fitted on (about that
    many, chosen by a hash of the id); every row is indexed.
    """

    def __init__(self, vectors: DataFrame, *, codebook_size: int = 128, sample_rows: int = 20_000):
        self.rows = vectors.count()
        share = min(1.0, sample_rows / max(self.rows, 1))
        chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000) or 1)
        sample = vectors.where(chosen).orderBy("vec_id").toPandas()
        if not len(sample):
            sample = vectors.limit(1).toPandas()
        self.codebooks: list[np.ndarray] = []
        self.table = vectors.select("vec_id", "embedding", F.lit(0).alias("cell"))
        if not self.rows:
            return
        points = np.vstack(sample["embedding"])
        self.half = max(1, points.shape[1] // 2)
        k = max(1, min(codebook_size, int(self.rows**0.5), len(points)))
        self.codebooks = [kmeans(part, k) for part in (points[:, : self.half], points[:, self.half :])]
        assign = self._assign()
        cells = vectors.mapInPandas(assign, "vec_id long, embedding array<double>, cell int")
        self.table = materialize(cells.repartitionByRange("cell", "vec_id").sortWithinPartitions("cell"), "multi-index")
        self.sizes = np.zeros(k * k, dtype=np.int64)
        for cell, n in self.table.groupBy("cell").count().collect():  # at most codebook_size ** 2 rows
            self.sizes[cell] = n

    def _assign(self):
        codebooks, half = self.codebooks, self.half

        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    x = np.vstack(batch["embedding"])
                    i, j = (squared_distances(p, c).argmin(1) for p, c in zip((x[:, :half], x[:, half:]), codebooks))
                    yield batch.assign(cell=(i * len(codebooks[1]) + j).astype("int32"))

        return assign

    def search(self, queries: DataFrame, *, k: int = 10, scan_share: float | None = None, block_rows: int = 4096) -> DataFrame:
        """The ``k`` nearest rows found for each query, as query_id, rank, vec_id and score.

        ``queries`` has vec_id and embedding; a query never finds its own id.
        ``scan_share`` is the share of all rows that the visited cells must
        hold, by default that of ``measured_share``.  Queries are sent to the
        index in blocks of about ``block_rows``, so what is broadcast stays bounded.
        Equal distances are ranked by the smaller vec_id.
        """
        spark = queries.sparkSession
        if not self.rows:
            return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
        if scan_share is None:
            scan_share = self.measured_share(queries, k=k)
        walked = materialize(queries.mapInPandas(self._walk(max(k + 1, scan_share * self.rows)), "vec_id long, embedding array<double>, radius double"), "multi-index-queries")
        blocks = max(1, -(-walked.count() // block_rows))
        found = []
        for block in range(blocks):
            part = walked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toPandas()
            if len(part):
                found.append(self.table.mapInPandas(self._rerank(spark, part, k), NEIGHBOUR_SCHEMA))
        if not found:
            return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
        nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return (
            reduce(DataFrame.union, found)
            .withColumn("rank", F.row_number().over(nearest))
            .where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score")
        )

    def measured_share(self, queries: DataFrame, *, k: int = 10, wanted: float = 0.97, sample_queries: int = 200) -> float:
        """The share of rows to visit so that ``wanted`` of all neighbours are found.

        Measured on the true neighbours of at most ``sample_queries`` queries,
        chosen by a hash of their id: a neighbour is found once the cells up to
        its own have been visited.
        """
        some = materialize(queries.orderBy(F.xxhash64("vec_id")).limit(sample_queries), "sample-queries")
        true = self.search(some, k=k, scan_share=1.0).join(self.table.select("vec_id", "cell"), "vec_id")
        cells = true.groupBy("query_id").agg(F.collect_list("cell").alias("cells")).withColumnRenamed("query_id", "vec_id")
        needed: list[float] = []
        for row in some.join(cells, "vec_id").collect():
            x = np.array([row["embedding"]])
            first, second = (squared_distances(p, c)[0] for p, c in zip((x[:, : self.half], x[:, self.half :]), self.codebooks))
            apart = (first[:, None] + second).ravel()
            order = np.argsort(apart)
            visited = np.cumsum(self.sizes[order])
            needed += [visited[np.searchsorted(apart[order], apart[cell], side="right") - 1] / self.rows for cell in row["cells"]]
        return float(np.quantile(needed, wanted)) if needed else 1.0

    def _walk(self, wanted: float):
        codebooks, half, sizes = self.codebooks, self.half, self.sizes.reshape(len(self.codebooks[0]), -1)

        def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    x = np.vstack(batch["embedding"])
                    near = [squared_distances(p, c) for p, c in zip((x[:, :half], x[:, half:]), codebooks)]
                    yield batch.assign(radius=[traversal_radius(a, b, sizes, wanted) for a, b in zip(*near)])

        return walk

    def _rerank(self, spark: SparkSession, part: pd.DataFrame, k: int):
        codebooks, half = self.codebooks, self.half
        sent = spark.sparkContext.broadcast((part["vec_id"].to_numpy(), np.vstack(part["embedding"]), part["radius"].to_numpy()))

        def rerank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            ids, points, radius = sent.value
            near = [squared_distances(p, c) for p, c in zip((points[:, :half], points[:, half:]), codebooks)]
            best = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
            for batch in batches:
                parts = [best]
                for cell, rows in batch.groupby("cell"):
                    i, j = divmod(cell, len(codebooks[1]))
                    visiting = np.flatnonzero(near[0][:, i] + near[1][:, j] <= radius * (1 + 1e-12))
                    entries, names = np.vstack(rows["embedding"]), rows["vec_id"].to_numpy()
                    for some in np.array_split(visiting, len(visiting) * len(names) // 100_000 + 1):
                        apart = np.sqrt(((points[some, None] - entries[None]) ** 2).sum(-1))
                        pairs = pd.DataFrame({"query_id": np.repeat(ids[some], len(names)), "vec_id": np.tile(names, len(some)), "score": apart.ravel()})
                        parts.append(pairs[pairs["query_id"] != pairs["vec_id"]])
                best = pd.concat(parts).sort_values(["query_id", "score", "vec_id"]).groupby("query_id").head(k)
            yield best

        return rerank


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth row of ``embeddings``."""
    vectors = materialize(usable_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet")), "vectors")
    return MultiIndex(vectors).search(vectors.where(F.col("vec_id") % 100 == 0))
