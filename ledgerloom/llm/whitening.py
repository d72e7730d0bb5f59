"""Embedding whitening: uncorrelated leading components of equal variance.

Sums and centred products of the distinct vectors are added up on the cluster;
only the covariance matrix, whose size depends on the dimensions alone, reaches
the driver.  There its leading eigenvalues and eigenvectors are found, and every
vector is projected on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.fixed_point import whole_vectors
from ledgerloom.sources.tables import materialize


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal ``q`` with ``matrix = q t q'``, by Householder reflections."""
    a, size = matrix.astype(float).copy(), len(matrix)
    q = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each bound (Sturm counts)."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, below = np.ones_like(bounds), np.zeros(len(bounds), dtype=int)
    for d, square in zip(diagonal, np.append(0, off**2)):
        pivot = d - bounds - square / pivot
        pivot = np.where(abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, many: int) -> np.ndarray:
    """The ``many`` largest eigenvalues, falling, each by bisection down to neighbouring doubles."""
    reach = abs(np.append(0, off)) + abs(np.append(off, 0))
    low, high = np.full(many, (diagonal - reach).min()), np.full(many, (diagonal + reach).max())
    high += abs(high) * 1e-12 + np.finfo(float).tiny
    wanted = len(diagonal) - np.arange(1, many + 1)
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = eigenvalues_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def leading_components(matrix: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``many`` largest eigenvalues of a symmetric matrix, and unit eigenvectors as columns.

    Vectors come from inverse iteration.  Those of close eigenvalues are made
    orthogonal to each other at every step, since they would fall together.
    """
    diagonal, off, q = tridiagonalise(matrix)
    values = leading_eigenvalues(diagonal, off, many)
    t = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    norm = abs(t).sum(axis=0).max() or 1.0
    vectors, start = np.zeros((len(matrix), many)), np.random.default_rng(0)
    for i, value in enumerate(values):
        close = vectors[:, :i][:, abs(values[:i] - value) <= 1e-3 * norm]
        shifted = t - (value + (i + 1) * np.finfo(float).eps * norm) * np.eye(len(t))
        v = start.standard_normal(len(t))
        for _ in range(5):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v -= close @ (close.T @ v)
        vectors[:, i] = v / np.linalg.norm(v)
    return values, q @ vectors


def _added_up(rows: DataFrame, vector: str, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of ``part``, whose size depends on the dimensions alone."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(np.vstack(batch[vector])).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"place": np.arange(len(total)), "total": total})

    parts = rows.select(vector).mapInPandas(partial, f"place int, total {kind}")
    return parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").toPandas()["total"].to_numpy()


@dataclass
class Whitening:
    """A fitted projection.

    ``rows`` distinct vectors have the sums ``sums``.  Column i of ``axes`` is
    the i-th component, with variance ``variances[i]`` and the share
    ``explained[i]`` of the whole variance.  ``identity_error`` is the largest
    difference between the covariance of the whitened vectors and the identity.
    """

    rows: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, x: np.ndarray) -> np.ndarray:
        # The whole part of the mean goes first, while the numbers are exact.
        near = self.sums // self.rows
        return ((x - near) - (self.sums - near * self.rows) / self.rows) @ self.axes / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> pd.Series:
        """Squared distance from the mean times the squared number of rows; null beyond the range of long."""
        about = ((x.astype(float) * self.rows - self.sums) ** 2).sum(axis=1)
        exact = ((x * self.rows - self.sums) ** 2).sum(axis=1)
        return pd.Series(exact, dtype="Int64").where(about < 2.0**63 * 0.999)

    def apply(self, vector: Column | str) -> Column:
        """A struct of ``deviation`` (long) and ``whitened`` (array of doubles) for every vector."""
        model = self

        @F.pandas_udf("deviation long, whitened array<double>")
        def whitened(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                x = np.vstack(batch) if len(batch) else np.zeros((0, len(model.sums)), dtype="int64")
                yield pd.DataFrame({"deviation": model.deviations(x), "whitened": list(model.project(x))})

        return whitened(F.col(vector) if isinstance(vector, str) else vector)


def fit(vectors: DataFrame, vector: str, *, components: int = 16) -> Whitening | None:
    """A whitening fitted on every distinct ``vector`` once; None without vectors.

    Vectors are whole numbers (``fixed_point``), all of one length.  Components
    without variance are left out, so there may be fewer than ``components``.
    """
    distinct = materialize(vectors.select(vector).distinct(), "distinct-vectors")
    rows = distinct.count()
    if not rows:
        return None
    sums = _added_up(distinct, vector, lambda x: x.sum(axis=0), "long")
    near = sums // rows
    rest = (sums - near * rows) / rows

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - near).astype(float) - rest
        return centred.T @ centred

    covariance = _added_up(distinct, vector, products, "double").reshape(len(sums), -1) / rows
    variances, axes = leading_components((covariance + covariance.T) / 2, min(components, len(sums)))
    held = variances > 1e-12 * max(np.trace(covariance), np.finfo(float).tiny)
    model = Whitening(rows, sums, axes[:, held], variances[held], variances[held] / (np.trace(covariance) or 1.0))
    if held.any():
        checked = _added_up(distinct, vector, lambda x: (z := model.project(x)).T @ z, "double").reshape(held.sum(), -1) / rows
        model.identity_error = float(abs(checked - np.eye(held.sum())).max())
    return model


def whitened_components(df: DataFrame, vector: str, *, components: int = 16) -> DataFrame:
    """One row for each row of ``df`` and leading component, beside the row's other columns.

    Adds ``component`` (from 1), ``whitened``, ``deviation`` (see
    ``Whitening.deviations``), ``explained``, ``n`` (distinct vectors) and
    ``identity_error``; columns of these names are replaced.  Rows whose vector
    is null, empty, of an unusual length or holds a null are left out; repeated
    rows are all returned.  Without any variance there are no rows.
    """
    added = ["component", "whitened", "deviation", "explained", "n", "identity_error"]
    usable = whole_vectors(df, vector)
    kept = [f"`{c}`" for c in df.columns if c not in [vector, *added]]
    model = fit(usable, vector, components=components)
    shares = [float(s) for s in model.explained] if model else []
    if not shares:
        empty = "1 AS component, 0D AS whitened, 0L AS deviation, 0D AS explained, 0L AS n, 0D AS identity_error"
        return usable.where("false").select(*kept, *(F.expr(e) for e in empty.split(", ")))
    row, place = (f"{name} of {' '.join(df.columns)}" for name in ("row", "place"))  # names that no column has
    found = usable.withColumn(row, model.apply(vector))
    found = found.select(*kept, F.col(f"`{row}`.deviation").alias("deviation"), F.posexplode(f"`{row}`.whitened").alias(place, "whitened"))
    component = F.col(f"`{place}`") + 1
    return found.select(
        *kept,
        component.alias("component"),
        "whitened",
        "deviation",
        F.element_at(F.array(*map(F.lit, shares)), component).alias("explained"),
        F.lit(model.rows).cast("long").alias("n"),
        F.lit(model.identity_error).alias("identity_error"),
    )
