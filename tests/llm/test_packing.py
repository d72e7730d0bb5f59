"""Packing keeps every token once, leaves no gaps and holds the mixture."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.byte_tokens import TextEncoder, read_ranks
from ledgerloom.llm.packing import pack, with_checksum

SCHEMA = "doc_id long, text string, source string, ids string"


def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


@pytest.mark.parametrize(
    "text",
    ["", " ", "  ", "a", " a", "a  b", "a   b", "a \n\nb", "a\n \nb", "a\n  b", "end  ", "end\n ", "it's we'll", "x\t y  z", "<|endoftext|>", "naïve 東京 👩‍🚀 1234", "a\x1c b \x85 c", "é" * 3000],
)
def test_memoised_ids_equal_the_library(text):
    got = np.frombuffer(TextEncoder(read_ranks()).encode(text), dtype="<u2").tolist()
    assert got == tokenizer().encode(text, add_special_tokens=False).ids


def check_packed(rows, expected, sequence_tokens):
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert set(by_doc) == set(expected)
    for doc_id, pieces in by_doc.items():
        at, ids = 0, np.array(expected[doc_id], dtype="<u4")
        for r in sorted(pieces, key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : at].tobytes())
        assert at == len(ids)
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for sequence_id, pieces in by_sequence.items():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at == sequence_tokens or sequence_id == len(by_sequence) - 1
    return by_sequence


def test_every_window_holds_the_mixture(spark):
    texts = [(i, "word and " * (i % 37 * (9 if i % 3 else 40)), "ab"[i % 3 == 0], "clash") for i in range(400)]
    texts += [(900, None, None, None), (901, "", "c", None), (902, "one " * 9000, "c", None)]
    docs = spark.createDataFrame(texts, SCHEMA).repartition(7)
    rows = with_checksum(pack(docs, read_ranks(), sequence_tokens=1024, packet_tokens=64)).collect()
    library = tokenizer()
    expected = {d: library.encode(t or "", add_special_tokens=False).ids + [1] for d, t, _, _ in texts}
    windows = check_packed(rows, expected, 1024)
    total = sum(map(len, expected.values()))
    for source in "abc":
        share = sum(r["length"] for r in rows if r["source"] == source) / total
        for window in range(len(windows) - 1):
            held = sum(r["length"] for r in windows[window] if r["source"] == source)
            assert abs(held - 1024 * share) <= 2 * 64


def test_targets_steer_the_first_windows(spark):
    docs = spark.createDataFrame([(i, "some words here " * 50, "ab"[i % 2], None) for i in range(200)], SCHEMA)
    rows = pack(docs, read_ranks(), sequence_tokens=2048, packet_tokens=64, shares={"a": 0.75, "b": 0.25}).collect()
    early = [r for r in rows if r["sequence_id"] < 8]
    assert abs(sum(r["length"] for r in early if r["source"] == "a") / (8 * 2048) - 0.75) < 0.02


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], SCHEMA), read_ranks()).count() == 0
