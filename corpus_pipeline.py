"""Turns raw documents into packed training sequences.

Toxic and poor documents are dropped, one document of each group of near-copies
stays, personal data is taken out of the texts, and what is left is packed.
``run`` writes every stage as Parquet under the session's checkpoint folder and
reads it back for the next one, so a failed stage never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import packing, privacy, quality, simhash, toxicity
from ledgerloom.llm.byte_tokens import read_ranks
from ledgerloom.sources.tables import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon, learned from ``labels``, doesn't reject.

    A null text counts as empty; repeated rows share one decision.
    """
    lexicon = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(lexicon.score("text") < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality by the classifier learned from ``labels``.

    A null text counts as empty; repeated rows share one decision.
    """
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(model.score("text") >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, once.

    Documents without a doc_id can't stand for a group and stay as they are.
    """
    found = materialize(simhash.near_duplicate_groups(docs), "near-duplicate-groups")
    first = found.where(F.col("doc_id") == F.col("component_id")).groupBy("root", "doc_id").agg(F.min("fingerprint").alias("fingerprint"))
    repeated = found.groupBy("doc_id").agg((F.count("*") > 1).alias("repeated"))
    kept = materialize(first.join(repeated, "doc_id"), "kept-documents")
    single = docs.join(kept.where(~F.col("repeated")).select("doc_id"), "doc_id", "left_semi")
    # Rows that share a doc_id are told apart by their fingerprints.
    shared = materialize(kept.where("repeated").select("doc_id", "fingerprint"), "shared-ids")
    mark = " ".join(["fingerprint", *docs.columns])  # a name that no column has
    several = docs.join(shared, "doc_id", "left_semi").withColumn(mark, simhash.fingerprints("text"))
    several = several.join(shared.withColumnRenamed("fingerprint", mark), ["doc_id", mark], "left_semi").dropDuplicates(["doc_id", mark])
    return single.select(docs.columns).union(several.select(docs.columns)).union(docs.where(F.col("doc_id").isNull()))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the terms that reveal it replaced in their texts.

    Repeated rows all stay, and ``n_chars``, where there is such a column, follows the new text.
    """
    cleaned = privacy.sanitise(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of sequences of 2048 tokens that hold the corpus's mixture of sources.

    A null text counts as empty and is packed as its end id; repeated rows are all packed.
    """
    return packing.pack(docs, read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
