"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for each node that isn't its own component.

    ``links`` has two columns of long ids; direction, repeats and self-links
    don't matter, and links with a null end are ignored.  Each round hangs the
    larger neighbours of a node below its smallest one, then does the same
    with the smaller neighbours, until the links form stars around the smallest
    nodes.  The rounds grow with the logarithm of a component's size, and every
    round is written out, so no executor holds the only copy.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges = materialize(edges, "links")
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before:
        before = state
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.first("node"), F.min("near")).alias("root"))
        hung = both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("root").alias("low"))
        roots = hung.groupBy("high").agg(F.min("low").alias("root"))
        joined = hung.join(roots, "high")
        lower = joined.where("low != root").select(F.col("low").alias("high"), F.col("root").alias("low"))
        edges = materialize(lower.union(roots.toDF("high", "low")).distinct(), "links")
    return edges.toDF("node", "component")
