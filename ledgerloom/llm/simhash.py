"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

Two fingerprints that differ in at most ``d`` bits, cut into ``d // 2 + 1``
segments, differ in at most one bit in one of the segments.  So every segment is
indexed once for each of its bits, with that bit left out: such a pair shares one
of these signatures.  An equality join on the signatures finds the pairs, and the
whole fingerprints are compared in the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.sources.tables import materialize


def fingerprint(text: str, shingle_words: int, seed: int = 42) -> int:
    """The signed 64-bit SimHash of a text's word shingles."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)[: len(words) - n + 1]
    hashed = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts.tolist(), ends[n - 1 :].tolist())], dtype=">u8")
    ones = np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashed)).view(">i8")[0])


def fingerprints(text: Column | str, shingle_words: int = 4) -> Column:
    """The SimHash of each text; null, empty and blank texts have fingerprint zero."""

    @F.pandas_udf("long")
    def compute(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t or "", shingle_words) for t in texts], dtype="int64")

    return compute(F.col(text) if isinstance(text, str) else text)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def segments(max_bits: int) -> list[int]:
    """Bit masks of the segments, of which one differs by at most a bit."""
    many = max_bits // 2 + 1
    cuts = [64 * i // many for i in range(many + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]


def similar_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has one row for each distinct ``fingerprint``.  First every
    fingerprint is compared with the smallest one under each of its signatures,
    which connects dense groups by as many links as they have members.  Then all
    pairs under a signature are compared, but only pairs whose ends aren't
    connected yet are returned.
    """
    masks = segments(max_bits)
    wild = [(mask, 1 << bit) for mask in masks for bit in range(64) if mask >> bit & 1]
    signatures = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(_signed(mask & ~bit))) for mask, bit in wild)))
    indexed = prints.select("*", signatures.alias("variant", "rest"))

    def near(a: str, b: str) -> Column:
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits

    hubs = indexed.groupBy("variant", "rest").agg(F.min("fingerprint").alias("hub"), F.count("*").alias("n")).where("n > 1")
    # Size estimates leave out that each row is repeated for its 64 signatures, so such a side must never be broadcast.
    stars = indexed.join(hubs.hint("merge"), ["variant", "rest"]).where((F.col("fingerprint") != F.col("hub")) & near("fingerprint", "hub"))
    stars = materialize(stars.select("fingerprint", "hub").distinct(), "simhash-stars")
    grouped = prints.join(connected_components(stars).withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    grouped = materialize(grouped.select("fingerprint", F.coalesce("component", "fingerprint").alias("group")), "simhash-groups")
    left = grouped.select("*", signatures.alias("variant", "rest")).alias("a")
    right = grouped.select("*", signatures.alias("variant", "rest")).alias("b")
    same = (F.col("a.variant") == F.col("b.variant")) & (F.col("a.rest") == F.col("b.rest"))
    apart = (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.col("a.group") != F.col("b.group"))
    links = left.join(right.hint("merge"), same & apart & near("a.fingerprint", "b.fingerprint"))
    return stars.toDF("a", "b").union(links.select("a.group", "b.group")).union(grouped.where("fingerprint != group"))


def near_duplicates(docs: DataFrame, *, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document, as in ``near_duplicate_groups``."""
    return near_duplicate_groups(docs, shingle_words=shingle_words, max_bits=max_bits).drop("root")


def near_duplicate_groups(docs: DataFrame, *, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long), ``root`` and ``component_id`` of every document.

    ``root`` is a fingerprint that names the group, also where groups share a doc_id.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id that a document reaches.
    Copies share a fingerprint and are handled as one, so a large group of
    copies adds no pairs.  Repeated rows are returned as often as they occur.
    A row without a doc_id takes the component of its fingerprint, null if no
    document in it has an id.
    """
    marked = materialize(docs.select(F.col("doc_id").cast("long"), fingerprints("text", shingle_words).alias("fingerprint")), "fingerprints")
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    groups = connected_components(similar_pairs(prints.select("fingerprint"), max_bits))
    rooted = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("component", "fingerprint"))
    rooted = materialize(rooted.select("fingerprint", "root", "first_doc"), "rooted-fingerprints")
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_doc").alias("component_id")), "root")
    return marked.join(named.select("fingerprint", "root", "component_id"), "fingerprint").select("doc_id", "fingerprint", "root", "component_id")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document, 4 words a shingle and 4 bits apart at most."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
