"""Licence phrases against a plain search over the words, and notices with changes."""

from __future__ import annotations

import random
import re

from ledgerloom.llm.licences import NOTICES, PHRASES, licences_in_documents


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def scan(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string, label string, hash string").write.parquet(f"{tmp_path}/documents.parquet")
    return licences_in_documents(spark, str(tmp_path)).collect()


def test_phrases_match_a_plain_search(spark, tmp_path):
    random.seed(2)
    parts = ["CC", "by", "all", "rights", "Reserved", "general", "public", "license", "é", "lİcense", "\n", "-", "x_y"]
    texts = [" ".join(random.choices(parts, k=random.choice([0, 1, 2, 30, 400]))) for _ in range(200)]
    texts += [None, "", texts[0], texts[3], texts[3], "cc by", "cc by " * 20_000, "K by cc by"]
    rows = [(i, t, "clash", "clash") for i, t in enumerate(texts)]
    got = {r["doc_id"]: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in scan(spark, tmp_path, rows)}
    assert got == {i: plain(t) for i, t, _, _ in rows}


def test_notices_may_differ_a_little(spark, tmp_path):
    apache, bsd = next(iter(NOTICES)), next(n for n, label in NOTICES.items() if label == "bsd")
    words = bsd.split()
    texts = [f"x {apache} y", " ".join([*words[:6], "put", "in", *words[6:]]), " ".join(words[:5]), "the of and under the of", " ".join(reversed(words))]
    got = {r["doc_id"]: r["labels"] for r in scan(spark, tmp_path, [(i, t, None, None) for i, t in enumerate(texts)])}
    assert got == {0: "apache", 1: "bsd", 2: "", 3: "", 4: ""}


def test_usual_short_notices_are_found(spark, tmp_path):
    cases = {
        "Licensed under the MIT License": "mit",
        "Released under the terms of the MIT license": "mit",
        "Available under the MIT license": "mit",
        "Licensed under the Apache License 2.0": "apache",
        "Released under the very short MIT license": "mit",
        "Released under the Foo license": "",
        "Licensed under CC BY-SA": "cc-by",
        "Unlike the MIT license": "",
    }
    got = {r["doc_id"]: r["labels"] for r in scan(spark, tmp_path, [(i, t, None, None) for i, t in enumerate(cases)])}
    assert [got[i] for i in range(len(cases))] == list(cases.values())


def test_long_passages_are_found_by_themselves(spark, tmp_path):
    long = {n: label for n, label in NOTICES.items() if len(n.split()) > 65}
    texts = [f"x {n.replace('liability', 'duty')} y" for n in long] + [" ".join(n.split()[:60]) for n in long]
    got = {r["doc_id"]: r["labels"] for r in scan(spark, tmp_path, [(i, t, None, None) for i, t in enumerate(texts)])}
    assert set(long.values()) == {"mit", "bsd"} and [got[i] for i in range(len(texts))] == [*long.values(), *[""] * len(long)]


def test_empty_table(spark, tmp_path):
    assert scan(spark, tmp_path, []) == []
