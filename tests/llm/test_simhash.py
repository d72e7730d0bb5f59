"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.simhash import near_duplicates, similar_pairs

SCHEMA = "doc_id long, text string, fingerprint string, component long"


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashed = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashed) > len(hashed))


def reached(prints, max_bits):
    """Smallest id that each id reaches, by comparing all pairs until nothing changes."""
    least = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if ((prints[a] ^ prints[b]) % (1 << 64)).bit_count() <= max_bits and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def test_documents_match_brute_force(spark):
    random.seed(3)
    words = [f"w{i}" for i in range(300)] + ["É\xa0x", " "]
    texts = [" ".join(random.choices(words, k=random.choice([0, 1, 3, 4, 60, 200]))) for _ in range(60)]
    texts += [t.replace("w7", "W8").replace(" ", "\n", 2) for t in texts[:40]] + [None, "", " \t", texts[5]]
    rows = [(i * 3, t, "clash", None) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = {d: plain_fingerprint(t) for d, t, _, _ in rows}
    assert {d: r["fingerprint"] % (1 << 64) for d, r in got.items()} == prints
    assert {d: r["component_id"] for d, r in got.items()} == reached(prints, 4)


def test_chains_and_dense_groups_stay_connected(spark):
    random.seed(5)
    values = set()
    for _ in range(12):
        value = random.getrandbits(64)
        for _ in range(25):
            values.add(value)
            for bit in random.sample(range(64), random.choice([1, 3, 4, 5, 6])):
                value ^= 1 << bit
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    prints = spark.createDataFrame(signed, "fingerprint long")
    groups = {r["node"]: r["component"] for r in connected_components(similar_pairs(prints, 4)).collect()}
    assert {v: groups.get(v, v) for (v,) in signed} == reached({v: v for (v,) in signed}, 4)


def test_a_long_chain_of_links(spark):
    links = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(1, 400)}


def test_rows_without_ids_repeated_rows_and_an_empty_table(spark):
    rows = [(None, "same text here", None, None), (4, "same text here", None, None), (4, "same text here", None, None), (None, "another one", None, None)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in got) == [("4", "4"), ("4", "4"), ("None", "4"), ("None", "None")]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_signatures_are_never_broadcast(spark):
    prints = spark.createDataFrame([(1,), (2,), (1 << 40,)], "fingerprint long")
    plan = similar_pairs(prints, 4)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
