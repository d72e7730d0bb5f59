"""Byte-level BPE with a public rank file, and a memo for whole texts."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache
from io import BytesIO

import tiktoken

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that the split pattern would not cut in front of each blank.
_JOINED_BLANKS = re.compile(r"\s (?:\s|\Z)")


def read_ranks(tokenizer_dir: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file of ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=4)
def token_ranks(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, BytesIO(rank_file))}


@lru_cache(maxsize=4)
def tokens_by_rank(rank_file: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in token_ranks(rank_file).items()}


@lru_cache(maxsize=4)
def encoding(rank_file: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks(rank_file), special_tokens={})


class TextEncoder(dict):
    """Encodes texts to unsigned ids of ``typecode``, remembering every blank-led chunk.

    The split pattern never joins what stands on both sides of a single blank,
    so a text is the concatenation of its chunks.  Texts in which blanks meet
    other white space are encoded as a whole.  The memo is emptied at
    ``most_chunks``, which bounds a worker's memory.
    """

    def __init__(self, rank_file: bytes, typecode: str = "H", most_chunks: int = 1_000_000):
        self.encode_ordinary = encoding(rank_file).encode_ordinary
        self.typecode = typecode
        self.most_chunks = most_chunks

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= self.most_chunks:
            self.clear()
        ids = self[chunk] = self.whole(" " + chunk)
        return ids

    def whole(self, text: str) -> bytes:
        return array(self.typecode, self.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        if _JOINED_BLANKS.search(text):
            return self.whole(text)
        first, *rest = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def text_encoder(rank_file: bytes) -> TextEncoder:
    """One encoder for each Python worker, kept between its tasks."""
    return TextEncoder(rank_file)
