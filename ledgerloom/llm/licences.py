"""Licence notices found by diagonal voting.

Every run of ``k`` words in a text is hashed and joined to the places where the
same run stands in a template.  Hits of one copy of a template lie on one
diagonal: their position in the text minus their position in the template is the
same.  The words found are gathered by diagonal, neighbouring diagonals are merged,
since a word put in or left out shifts the rest, and spans that hold enough of the
template stay.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.sources.tables import materialize

#: What stands between words: ASCII characters other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that count only where they stand word for word.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Customary wording of licence notices, which may be quoted with small changes.
#: Words in capitals tell the licence from others and must be there.
NOTICES = {
    "licensed under the APACHE license version 2 0": "apache",
    "licensed under the APACHE license": "apache",
    "released under the MIT license": "mit",
    "licensed under the MIT license": "mit",
    "released under the terms of the MIT license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "licensed under the gnu LESSER general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the MOZILLA public license v 2 0": "mpl",
    "this work is licensed under a CREATIVE COMMONS attribution": "cc",
    "licensed under CC BY NC": "cc-by-nc",
    # Passages from the licences themselves, for texts that quote one without its first sentence.
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability "
    "fitness for a particular purpose and noninfringement in no event shall the authors or copyright holders be liable for any claim damages or other "
    "liability whether in an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings "
    "in the software": "mit",
    "this software is provided by the copyright holders and contributors as is and any express or implied warranties including but not limited to the "
    "implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall the copyright holder or contributors "
    "be liable for any direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute "
    "goods or services loss of use data or profits or business interruption however caused and on any theory of liability whether in contract strict "
    "liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such "
    "damage": "bsd",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without "
    "warranties or conditions of any kind either express or implied": "apache",
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or "
    "fitness for a particular purpose": "gpl",
}


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def word_runs(words: Column, k: int) -> Column:
    """All runs of ``k`` words, joined by blanks; the last ones are shorter."""
    return F.transform(words, lambda word, i: F.concat_ws(" ", word, *(F.get(words, i + j) for j in range(1, k))))


def bits(places: list[int], longs: int) -> list[int]:
    """``longs`` signed 64-bit numbers in which the bits at ``places`` are set."""
    number = sum(1 << place for place in places)
    return [int.from_bytes((number >> 64 * i & (1 << 64) - 1).to_bytes(8), signed=True) for i in range(longs)]


def find_notices(docs: DataFrame, phrases: dict[str, str], notices: dict[str, str], *, k: int = 2, slack: int = 3, least_share: float = 0.8) -> DataFrame:
    """Every place of a phrase or notice, by text.

    ``phrases`` and ``notices`` map wording (at least ``k`` words, of any length) to
    a label.  Phrases must stand word for word; of a notice, ``least_share`` of the
    words and all words in capitals must be there, in runs of ``k`` words or more, on
    diagonals at most ``slack`` apart.

    Returns text_key (the MD5 of the text), label, exact (a phrase), first_word and
    last_word (counted from 0) and share (of the wording found).  A null text
    counts as empty; copies of a text share one set of rows.
    """
    spark = docs.sparkSession
    wordings = [(wording.split(), label, i < len(phrases)) for i, (wording, label) in enumerate([*phrases.items(), *notices.items()])]
    if any(len(words) < k for words, *_ in wordings):
        raise ValueError(f"a wording needs at least {k} words")
    # A bit for each word of the longest wording, in as many longs as that takes.
    longs = -(-max(len(words) for words, *_ in wordings) // 64)
    found, named = [f"found_{i}" for i in range(longs)], [f"named_{i}" for i in range(longs)]
    held = [(i, label, exact, len(words), *bits([p for p, w in enumerate(words) if w.isupper()], longs)) for i, (words, label, exact) in enumerate(wordings)]
    templates = spark.createDataFrame(held, "template int, label string, exact boolean, size int, " + ", ".join(f"{c} long" for c in named))
    wanted = [(i, p, " ".join(words[p : p + k]).lower(), *bits(range(p, p + k), longs)) for i, (words, *_) in enumerate(wordings) for p in range(len(words) - k + 1)]
    places = spark.createDataFrame(wanted, "template int, place int, wanted string, " + ", ".join(f"{c} long" for c in found)).withColumn("hash", F.xxhash64("wanted"))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.md5(text.cast("binary")).alias("text_key"), words_of(text).alias("words"))
    runs = texts.select("text_key", F.posexplode(word_runs(F.col("words"), k)).alias("at", "run"))
    # The templates are the caller's own short list.
    hits = runs.withColumn("hash", F.xxhash64(F.lower("run"))).join(F.broadcast(places), "hash")
    hits = hits.where(F.translate("run", string.ascii_uppercase, string.ascii_lowercase) == F.col("wanted"))

    # Copies of a text vote for the same bits.
    votes = [F.bit_or(c).alias(c) for c in found]
    diagonals = hits.groupBy("text_key", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(*votes, F.min("at").alias("first_word"), (F.max("at") + k - 1).alias("last_word"))
    diagonals = materialize(diagonals.join(F.broadcast(templates), "template"), "licence-diagonals")
    share = reduce(add, map(F.bit_count, found)) / F.col("size")
    exact = diagonals.where(F.col("exact") & (share == 1)).withColumn("share", share)

    along = Window.partitionBy("text_key", "template").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(along) > slack).cast("int")
    merged = (
        diagonals.where(~F.col("exact"))
        .withColumn("apart", F.coalesce(apart, F.lit(0)))
        .withColumn("group", F.sum("apart").over(along))
        .groupBy("text_key", "template", "group", "label", "exact", "size", *named)
        .agg(*votes, F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
        .withColumn("share", share)
        .where((F.col("share") >= least_share) & reduce(and_, (F.col(f).bitwiseAND(F.col(n)) == F.col(n) for f, n in zip(found, named))))
    )
    columns = ["text_key", "label", "exact", "first_word", "last_word", "share"]
    return exact.select(columns).union(merged.select(columns))


def licences_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices of every document; score is the largest share of a wording found."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    start = F.when(F.col("exact"), F.col("first_word")).cast("long")
    labels = F.array_join(F.array_sort(F.collect_set("label")), ",")
    base = F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",")
    found = find_notices(docs, PHRASES, NOTICES).groupBy("text_key").agg(
        F.count(start).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"), base.alias("base_labels"), labels.alias("labels"), F.max("share").alias("score")
    )
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", F.md5(text.cast("binary")).alias("text_key"), F.size(words_of(text)).cast("long").alias("n_words"))
    return sized.join(found, "text_key", "left").drop("text_key").fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
