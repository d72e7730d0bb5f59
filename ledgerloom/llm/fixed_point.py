"""Vectors in fixed point, whose sums and products are exact and don't depend on their order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 2.0**40


def fixed_point(vector: Column | str, scale: float) -> Column:
    """``floor(scale * c)`` of every component, as long.

    Null, NaN and infinite components become null; those beyond 2**40 after
    scaling count as 2**40.
    """

    def whole(c: Column) -> Column:
        scaled = F.least(F.greatest(c.cast("double") * scale, F.lit(-LARGEST)), F.lit(LARGEST))
        return F.when(~F.isnan(c) & (F.abs(c) < float("inf")), F.floor(scaled).cast("long"))

    return F.transform(vector, whole)


def whole_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose ``vector`` can be compared.

    Left out are null and empty vectors and those with a null component.  Where
    lengths differ, the most frequent one stays (the longer one on a tie).
    """
    usable = df.where(F.forall(vector, lambda c: c.isNotNull()) & (F.size(vector) > 0))
    most = usable.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return usable.where(F.size(vector) == F.lit(most["n"] if most else 0))
