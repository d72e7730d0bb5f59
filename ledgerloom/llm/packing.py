"""Mixture-controlled packing of documents into training sequences.

Each source is a queue of tokens, cut into packets of one size.  The queues are
served by deficit round-robin: a round credits every queue in proportion to its
target share, and a queue sends a packet once its credit covers one, keeping
the rest for later rounds.  The packets, laid end to end, are cut into windows
of the sequence length, so every window holds the target proportions to within
one packet a source.

Packets are of one size, so the round in which a queue sends its n-th packet, and
what the other queues have sent by then, follow from the credits by arithmetic.
Deficits therefore carry across windows and partitions without any task waiting
for another: a document needs only its position in its queue.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.byte_tokens import read_ranks, text_encoder
from ledgerloom.sources.tables import materialize

ENCODED_SCHEMA = "doc_id long, source string, task int, task_start long, doc_tokens long, ids binary"
PIECE_SCHEMA = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
CREDIT = 1 << 20


@dataclass
class Schedule:
    """The order in which queues of ``tokens`` tokens send their packets."""

    tokens: np.ndarray
    shares: np.ndarray
    packet: int

    def __post_init__(self):
        #: What a round adds to each queue's credit; a packet costs CREDIT.
        self.quantum = np.maximum(1, np.round(self.shares / self.shares.max() * CREDIT)).astype(np.int64)

    def position(self, queue: int, packets: np.ndarray) -> np.ndarray:
        """Tokens sent by all queues before each of these packets of ``queue``."""
        rounds = -(-(packets + 1) * CREDIT // self.quantum[queue])
        before = packets * self.packet
        for other in range(len(self.tokens)):
            if other != queue:
                sent = (rounds - (other > queue)) * self.quantum[other] // CREDIT
                before = before + np.minimum(sent * self.packet, self.tokens[other])
        return before


def encode_documents(docs: DataFrame, rank_file: bytes, end_id: int) -> DataFrame:
    """Ids of every text and ``end_id``, with their place among the task's tokens of the same source."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task, sent = text_encoder(rank_file), TaskContext.get().partitionId(), {}
        end = np.array([end_id], dtype=encoder.typecode).tobytes()
        for batch in batches:
            ids = [encoder.encode(text) + end for text in batch["text"]]
            sizes, starts = [len(x) // 2 for x in ids], []
            for source, size in zip(batch["source"], sizes):
                starts.append(sent.get(source, 0))
                sent[source] = starts[-1] + size
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "source": batch["source"], "task": task, "task_start": starts, "doc_tokens": sizes, "ids": ids})

    texts = docs.select(F.col("doc_id").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "source")))
    return texts.mapInPandas(encode, ENCODED_SCHEMA)


def pack(
    docs: DataFrame,
    rank_file: bytes,
    *,
    sequence_tokens: int = 2048,
    packet_tokens: int = 256,
    end_id: int = 1,
    shares: dict[str, float] | None = None,
    most_queues: int = 1000,
) -> DataFrame:
    """Pack all documents into sequences of ``sequence_tokens``, as one row per piece.

    ``docs`` has doc_id, text and source; other columns are ignored.  A null text
    counts as empty and yields its end id alone; null sources share the queue of
    the empty name.  Repeated rows are packed as often as they occur.  Every id
    lies in exactly one piece, and only the last sequence may be short.

    ``shares`` sets target proportions by source; by default a source's target is
    its share of the corpus, so all queues end together.  A source without a
    target gets its corpus share, and when a queue runs dry the others fill the
    windows.  Sources beyond the ``most_queues`` largest share one queue.

    Returns doc_id, source, start (the document's ids before the piece), length,
    doc_tokens, sequence_id, offset (in the sequence) and ids (binary,
    little-endian unsigned 32-bit).
    """
    encoded = materialize(encode_documents(docs, rank_file, end_id), "encoded-documents")
    runs = encoded.groupBy("source", "task").agg(F.sum("doc_tokens").alias("run_tokens"))
    largest = runs.groupBy("source").agg(F.sum("run_tokens").alias("n")).orderBy(F.desc("n"), "source").limit(most_queues).collect()
    names = sorted(row["source"] for row in largest)
    queue = F.coalesce(F.array_position(F.lit(names), F.col("source")), F.lit(0)).cast("int") if names else F.lit(0)
    in_queue = Window.partitionBy("queue").orderBy("task", "source").rowsBetween(Window.unboundedPreceding, -1)
    runs = materialize(
        runs.withColumn("queue", queue).withColumn("run_start", F.coalesce(F.sum("run_tokens").over(in_queue), F.lit(0))),
        "packing-runs",
    )
    tokens = np.zeros(len(names) + 1, dtype=np.int64)
    for row in runs.groupBy("queue").agg(F.sum("run_tokens").alias("n")).collect():
        tokens[row["queue"]] = row["n"]
    targets = tokens / max(tokens.sum(), 1)
    for name, share in (shares or {}).items():
        if name in names:
            targets[names.index(name) + 1] = share
    schedule = Schedule(tokens, np.maximum(targets, 1e-12), packet_tokens)
    placed = encoded.join(runs.select("source", "task", "queue", "run_start"), ["source", "task"])
    placed = placed.select("doc_id", "source", "queue", (F.col("run_start") + F.col("task_start")).alias("at"), "ids")
    return placed.mapInPandas(lambda batches: _cut(batches, schedule, sequence_tokens), PIECE_SCHEMA)


def _cut(batches: Iterator[pd.DataFrame], schedule: Schedule, sequence_tokens: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for queue, docs in batch.groupby("queue"):
            ids = [np.frombuffer(x, dtype="<u2").astype("<u4").tobytes() for x in docs["ids"]]
            sizes, at = np.array([len(x) // 4 for x in ids]), docs["at"].to_numpy()
            doc, start, where, length = _pieces(at, sizes, schedule, queue, sequence_tokens)
            yield pd.DataFrame(
                {
                    "doc_id": docs["doc_id"].astype("Int64").to_numpy()[doc],
                    "source": pd.Series(docs["source"].to_numpy(dtype=object)[doc], dtype=object),
                    "start": start,
                    "length": length,
                    "doc_tokens": sizes[doc],
                    "sequence_id": where // sequence_tokens,
                    "offset": where % sequence_tokens,
                    "ids": [ids[d][4 * a : 4 * b] for d, a, b in zip(doc.tolist(), start.tolist(), (start + length).tolist())],
                }
            )


def _pieces(at: np.ndarray, sizes: np.ndarray, schedule: Schedule, queue: int, sequence_tokens: int) -> tuple[np.ndarray, ...]:
    """Document number, start, position among all tokens and length of every piece.

    ``at`` and ``sizes`` place the documents in their queue.
    """
    first, last = at // schedule.packet, (at + sizes - 1) // schedule.packet
    many = last - first + 1
    doc = np.repeat(np.arange(len(at)), many)
    packet = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + first[doc]
    begin = np.maximum(packet * schedule.packet, at[doc])
    end = np.minimum((packet + 1) * schedule.packet, (at + sizes)[doc])
    where = schedule.position(queue, packet) + begin - packet * schedule.packet
    # A packet that crosses the end of a sequence is cut there.
    inside = np.minimum(end - begin, sequence_tokens - where % sequence_tokens)
    over = np.flatnonzero(inside < end - begin)
    doc = np.insert(doc, over + 1, doc[over])
    begin = np.insert(begin, over + 1, (begin + inside)[over])
    where = np.insert(where, over + 1, (where + inside)[over])
    end = np.append(begin[1:], 0)
    final = np.append(doc[1:] != doc[:-1], True)
    end[final] = (at + sizes)[doc[final]]
    # Packets that a queue sends in a row make one piece.
    new = np.append(True, (doc[1:] != doc[:-1]) | (where[1:] != where[:-1] + (end - begin)[:-1]) | (where[1:] % sequence_tokens == 0))
    keep = np.flatnonzero(new)
    return doc[keep], begin[keep] - at[doc[keep]], where[keep], np.add.reduceat(end - begin, keep)


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids instead of the ids."""
    checksum: Column = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset", "source")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens with the corpus's own mixture of sources."""
    return with_checksum(pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_ranks(tokenizer_dir)))
