"""Corpus encoding against the tokenizer library, and an exact round trip."""

from __future__ import annotations

import numpy as np

from ledgerloom.llm.byte_bpe import decode_corpus, encode_corpus
from ledgerloom.llm.byte_tokens import encoding, read_ranks

SCHEMA = "doc_id long, text string, block string, ids string"


def test_ids_equal_the_library_and_decode_to_the_text(spark):
    texts = [None, "", " ", "a  b", "it's <|endoftext|>", "naïve 東京 👩‍🚀 12345 ½²", "x\n \n  y\t", "word " * 30_000, "é" * 20_000]
    texts += [f"some words {i} and {i % 7}" for i in range(300)] + ["repeated row"] * 3
    rows = [(None if i == 5 else min(i, 308), t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = decode_corpus(encode_corpus(docs, read_ranks(), block_chars=2000), read_ranks()).collect()
    library = encoding(read_ranks())
    expected = sorted((str(d), library.encode_ordinary(t or ""), (t or "").encode()) for d, t, _, _ in rows)
    assert sorted((str(r["doc_id"]), np.frombuffer(r["ids"], dtype="<u4").tolist(), bytes(r["decoded"])) for r in got) == expected


def test_rows_that_share_an_id_keep_their_own_words(spark):
    rows = [(i, t, None, None) for i in (None, 7) for t in ("foo bar", "baz qux", "baz qux")]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), SCHEMA)
    got = decode_corpus(encode_corpus(docs, read_ranks()), read_ranks()).collect()
    assert sorted((str(r["doc_id"]), bytes(r["decoded"]).decode()) for r in got) == sorted((str(i), t) for i, t, _, _ in rows)


def test_empty_table(spark):
    assert encode_corpus(spark.createDataFrame([], SCHEMA), read_ranks()).count() == 0
