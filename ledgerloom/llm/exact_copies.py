"""Exact duplicate texts, found with two passes over a Bloom filter.

The first pass sets two bits of a filter for every text's digest and keeps only
the bits that were hit more than once.  The second pass looks every text up in
that filter: where one of its two bits is missing, no other text can be equal,
and the row passes straight through.  Only the other rows are shuffled, as
digests, to be grouped exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.sources.tables import materialize

ADDED = ["keep_id", "group_size", "kept", "text_sha256"]
BITMAP_BITS = 32_768  # bits in one bitmap of Spark's bitmap functions
HEAVY_GROUPS = 1000


def text_digest(text: Column | str) -> Column:
    """SHA-256 of a text in which every run of ASCII white space counts as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\t-\\r]+", " "), 256)


def _filter_bits(digest: str, bitmaps: int) -> tuple[Column, Column, Column]:
    """The bitmap of a digest and its two bits there."""
    bits = F.xxhash64(F.lit("bits"), digest)
    first, second = bits.bitwiseAND(F.lit(BITMAP_BITS - 1)), F.shiftright(bits, 15).bitwiseAND(F.lit(BITMAP_BITS - 1))
    return F.pmod(F.xxhash64(digest), F.lit(bitmaps)), first, second


def _is_set(bitmap: str, bit: Column) -> Column:
    byte = F.col(bitmap).substr((F.floor(bit / 8) + 1).cast("int"), F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.getbit(value, (bit % 8).cast("int")) == 1


def repeated_bits(digests: DataFrame, bitmaps: int) -> DataFrame:
    """The filter: for each ``bitmap`` number the ``bits`` that more than one row of ``digests`` sets."""
    bitmap, first, second = _filter_bits("text_sha256", bitmaps)
    hit = digests.select(bitmap.alias("bitmap"), F.explode(F.array(first, second)).alias("bit"))
    repeated = hit.groupBy("bitmap", "bit").count().where("count > 1")
    # Dealt by bitmap first, so that every bitmap is built once and not in parts by every task.
    return repeated.repartition("bitmap").groupBy("bitmap").agg(F.bitmap_construct_agg(F.col("bit")).alias("bits"))


def _decided(docs: DataFrame, columns: list[str], bits_a_text: int, most_filter_bits: int) -> DataFrame:
    """``doc`` (a struct of ``columns``) and the added columns, one row per document."""
    read = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in columns)).alias("doc"),
        F.col("doc_id").cast("long").alias("id"),
        F.monotonically_increasing_id().alias("place"),
        text_digest("text").alias("text_sha256"),
    )
    read = materialize(read, "text-digests")
    rows = read.count()
    bitmaps = max(1, -(-min(rows * bits_a_text, most_filter_bits) // BITMAP_BITS))
    # At most ``most_filter_bits`` are sent, whatever the size of the corpus.
    sent = F.broadcast(materialize(repeated_bits(read, bitmaps), "repeated-bits"))
    bitmap, first, second = _filter_bits("text_sha256", bitmaps)
    looked_up = read.withColumn("bitmap", bitmap).join(sent, "bitmap", "left")
    looked_up = looked_up.withColumn("maybe", F.coalesce(_is_set("bits", first) & _is_set("bits", second), F.lit(False))).drop("bitmap", "bits")

    maybe = looked_up.where("maybe")
    # The smallest id stays; a row without an id only where no row of the group has one.
    first_row = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "place")).alias("first")
    groups = materialize(maybe.groupBy("text_sha256").agg(first_row, F.count("*").alias("size")), "text-groups")
    # A group with more than a thousandth of all rows never meets in one task; there are under a thousand of them.
    heavy = F.col("size") * HEAVY_GROUPS > rows
    few = F.broadcast(groups.where(heavy))
    found = maybe.join(few, "text_sha256").unionByName(
        maybe.join(few, "text_sha256", "left_anti").join(groups.where(~heavy), "text_sha256")
    )
    single = looked_up.where("NOT maybe").select("doc", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    grouped = found.select("doc", F.col("first.id").alias("keep_id"), F.col("size").alias("group_size"), (F.col("place") == F.col("first.place")).alias("kept"), "text_sha256")
    return single.unionByName(grouped)


def mark_copies(docs: DataFrame, columns: list[str] | None = None, *, bits_a_text: int = 16, most_filter_bits: int = 1 << 29) -> DataFrame:
    """Every document with the group of equal texts it is in.

    ``docs`` has ``doc_id`` and ``text``.  Returned are its ``columns`` (all of
    them by default) and:

    - ``text_sha256``: digest of the text with white space evened out;
    - ``group_size``: rows with that text, this one included;
    - ``keep_id``: smallest doc_id among them, null if none has an id;
    - ``kept``: true for exactly one row of each group, one that has ``keep_id``.

    Null texts count as empty.  Rows that share an id are told apart, and
    columns of ``docs`` named like an added one are replaced.  The filter takes
    ``bits_a_text`` bits for each row but never more than ``most_filter_bits``
    (64 MB); a fuller filter lets more single rows be shuffled, with the same
    result.
    """
    columns = [c for c in (docs.columns if columns is None else columns) if c not in ADDED]
    return _decided(docs, columns, bits_a_text, most_filter_bits).select("doc.*", *ADDED)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows and columns of ``docs`` that ``mark_copies`` keeps: one for each text."""
    return _decided(docs, docs.columns, 16, 1 << 29).where("kept").select("doc.*")


def copies_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of equal texts of every document, and whether the document stays."""
    return mark_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"), ["doc_id"])
