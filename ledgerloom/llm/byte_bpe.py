"""Byte-level BPE over a whole corpus, encoding every distinct word once.

Texts are cut into pre-tokens.  The documents of a task are gathered into blocks
that each keep a list of distinct words and, for every document, the positions of
its words in that list.  The lists are cut up by a hash of the word and shuffled, so
all places of a word meet and it is encoded once.  The ids go back to their blocks,
where each document is put together again by position.
"""

from __future__ import annotations

import hashlib
import pickle
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.byte_tokens import SPLIT_PATTERN, encoding, read_ranks, tokens_by_rank

PLACED_SCHEMA = "block long, doc_id long, n_words long, places binary"
ENCODED_SCHEMA = "doc_id long, ids binary"
MOST_KNOWN = 2_000_000  # words that a task remembers at a time


def blocks(batches: Iterator[pd.DataFrame], block_chars: int) -> Iterator[tuple[int, list[str], list[tuple]]]:
    """Name, distinct words and documents of each block of about ``block_chars`` characters.

    The name is a digest of what the block holds, so the same rows always get
    the same name.
    """
    find = regex.compile(SPLIT_PATTERN).findall
    words, docs, size, digest = {}, [], 0, hashlib.md5()

    def name() -> int:
        return int.from_bytes(digest.digest()[:8], signed=True)

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
            places = array("I", [words.setdefault(w, len(words)) for w in find(text)])
            docs.append((None if pd.isna(doc_id) else int(doc_id), places))
            digest.update(f"{doc_id} {len(text)} {text},".encode())
            size += len(text)
            if size >= block_chars:
                yield name(), list(words), docs
                words, docs, size, digest = {}, [], 0, hashlib.md5()
    if docs:
        yield name(), list(words), docs


def dealt(words: list[str], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that each word is dealt to, and the order that lists the words part by part."""
    part = np.fromiter((zlib.crc32(w.encode()) % parts for w in words), dtype=np.int64, count=len(words))
    return part, np.argsort(part, kind="stable")


def _packed(*columns: array | np.ndarray | bytes) -> bytes:
    return zstandard.compress(pickle.dumps([c if isinstance(c, bytes) else c.tobytes() for c in columns]))


def _unpacked(held: bytes) -> list[bytes]:
    return pickle.loads(zstandard.decompress(held))


def encode_corpus(docs: DataFrame, rank_file: bytes, *, block_chars: int = 8_000_000, parts: int | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (binary, little-endian unsigned 32-bit) of every document.

    A null text counts as empty and has no ids; repeated rows are encoded as
    often as they occur.  Words are dealt to ``parts`` tasks by their hash (by
    default as many as there are shuffle partitions); a block sends all its words
    of one part in one compressed row, and gets their ids back the same way.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name, words, _ in blocks(batches, block_chars):
            part, order = dealt(words, parts)
            rows = []
            for some in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                if len(some):
                    held = [words[i] for i in some]
                    rows.append((name, part[some[0]], _packed(array("I", map(len, held)), "".join(held).encode())))
            yield pd.DataFrame(rows, columns=["block", "part", "words"])

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for name, words, held in blocks(batches, block_chars):
            order = dealt(words, parts)[1]
            place = np.empty(len(words), dtype="<u4")
            place[order] = np.arange(len(words))
            ids = pd.array([d for d, _ in held], dtype="Int64")
            placed = [pack(place[np.frombuffer(p, dtype=np.uint32)].tobytes()) for _, p in held]
            yield pd.DataFrame({"block": name, "doc_id": ids, "n_words": [len(p) for _, p in held], "places": placed})

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode_word, known = encoding(rank_file).encode_ordinary, {}
        for batch in batches:
            coded = []
            for held in batch["words"]:
                sizes, text = _unpacked(held)
                text, start, many, ids = text.decode(), 0, array("I"), array("I")
                for size in np.frombuffer(sizes, dtype=np.uint32).tolist():
                    word = text[start : start + size]
                    start += size
                    found = known.get(word)
                    if found is None:
                        if len(known) >= MOST_KNOWN:
                            known.clear()
                        found = known[word] = encode_word(word)
                    many.append(len(found))
                    ids.extend(found)
                coded.append(_packed(many, ids))
            yield pd.DataFrame({"block": batch["block"], "part": batch["part"], "ids": coded})

    def assemble(held: pd.DataFrame, coded: pd.DataFrame) -> pd.DataFrame:
        unpack = zstandard.ZstdDecompressor().decompress
        found = [_unpacked(c) for c in coded.sort_values("part")["ids"]]
        many = np.frombuffer(b"".join(m for m, _ in found), dtype=np.uint32).astype(np.int64)
        ids, starts = np.frombuffer(b"".join(i for _, i in found), dtype="<u4"), np.cumsum(many) - many

        def of(places: bytes, n_words: int) -> bytes:
            if not n_words:
                return b""
            place = np.frombuffer(unpack(places), dtype="<u4")
            sizes = many[place]
            return ids[np.arange(sizes.sum()) + np.repeat(starts[place] - np.cumsum(sizes) + sizes, sizes)].tobytes()

        return pd.DataFrame({"doc_id": held["doc_id"].astype("Int64"), "ids": list(map(of, held["places"], held["n_words"]))})

    words = texts.mapInPandas(lists, "block long, part int, words binary")
    encoded = words.repartition(parts, "part").mapInPandas(encode, "block long, part int, ids binary")
    placed = texts.mapInPandas(places, PLACED_SCHEMA)
    return placed.groupBy("block").cogroup(encoded.groupBy("block")).applyInPandas(assemble, ENCODED_SCHEMA)


def decode_corpus(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` with the bytes that its ids stand for, as ``decoded``; null ids stay null."""

    @F.pandas_udf("binary")
    def decode(batch: pd.Series) -> pd.Series:
        token = tokens_by_rank(rank_file).__getitem__
        return pd.Series([None if ids is None else b"".join(map(token, np.frombuffer(ids, dtype="<u4").tolist())) for ids in batch], dtype=object)

    return encoded.withColumn("decoded", decode("ids"))


def digest_of_ids(ids: str) -> Column:
    """SHA-256 of the decimal ids, joined by blanks."""

    @F.pandas_udf("string")
    def digest(batch: pd.Series) -> pd.Series:
        return batch.map(lambda x: hashlib.sha256(" ".join(map(str, np.frombuffer(x, dtype="<u4").tolist())).encode()).hexdigest())

    return digest(ids)


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of ids and digests of ids and bytes."""
    ranks = read_ranks(tokenizer_dir)
    coded = decode_corpus(encode_corpus(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), digest_of_ids("ids").alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
