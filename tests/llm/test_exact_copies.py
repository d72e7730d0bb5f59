"""Exact duplicates against a plain grouping."""

from __future__ import annotations

import hashlib
import re

import pytest

from ledgerloom.llm.exact_copies import drop_copies, mark_copies

SCHEMA = "doc_id long, text string, kept string, bits int, doc int"


def rows():
    spaced = ["one two", "one \t two", "one\n\x0btwo", "one two", " one two", "One two"]
    many = ["copied"] * 300 + [None, "", " ", "\r\n", "x " * 40_000, "x  " * 40_000] + [f"text {i}" for i in range(400)]
    texts = spaced + many
    found = [(i, t, f"k{i}", i, 1) for i, t in enumerate(texts, 10)]
    return found + [(3, "copied", "again", 0, 0), (3, "copied", "again", 0, 0), (3, "other", None, 0, 0), (None, "copied", "none", 0, 0), (None, "alone", None, 0, 0), (None, "alone", None, 0, 0)]


def plain(text):
    return re.sub("[ \t-\r]+", " ", text or "")


@pytest.mark.parametrize("most_filter_bits", [1 << 29, 1])
def test_groups_match_a_plain_grouping(spark, most_filter_bits):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    # Eight bits a text fill the filter, so that single texts pass it too.
    marked = mark_copies(docs, bits_a_text=8, most_filter_bits=most_filter_bits)
    assert marked.columns == ["doc_id", "text", "bits", "doc", "keep_id", "group_size", "kept", "text_sha256"]
    groups = {}
    for doc_id, text, *_ in rows():
        groups.setdefault(plain(text), []).append(doc_id)
    got = marked.collect()
    assert len(got) == len(rows())
    kept = {}
    for r in got:
        ids = groups[plain(r["text"])]
        assert r["keep_id"] == min((i for i in ids if i is not None), default=None)
        assert r["group_size"] == len(ids)
        assert r["text_sha256"] == hashlib.sha256(plain(r["text"]).encode()).hexdigest()
        if r["kept"]:
            assert r["doc_id"] == r["keep_id"]
            kept[plain(r["text"])] = kept.get(plain(r["text"]), 0) + 1
    assert kept == dict.fromkeys(groups, 1)


def test_kept_rows_are_whole(spark):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(5)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == len({plain(r[1]) for r in rows()})
    assert left.where("text = 'copied'").collect() == [(3, "copied", "again", 0, 0)]


def test_only_possible_repeats_are_shuffled(spark):
    marked = mark_copies(spark.createDataFrame([(i, f"text {i}") for i in range(500)], "doc_id long, text string"))
    assert marked.where("kept AND group_size = 1 AND keep_id = doc_id").count() == 500
    assert mark_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
