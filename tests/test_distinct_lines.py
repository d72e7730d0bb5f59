"""Each landed file line once, without shuffling the files that hold no repeated line."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.sources.feed import distinct_lines


def test_only_files_with_a_repeated_line_are_shuffled(spark):
    made = spark.range(0, 4000, 1, 4).select(
        F.concat(F.lit("f"), F.col("id") % 40).alias("load_file"), F.col("id").cast("int").alias("line_no"), F.spark_partition_id().alias("read_by")
    )
    once = distinct_lines(made.unionByName(made.where("load_file = 'f7'")))
    rows = once.withColumn("written_by", F.spark_partition_id()).collect()
    assert sorted(r["line_no"] for r in rows) == list(range(4000))
    assert all(r["read_by"] == r["written_by"] for r in rows if r["load_file"] != "f7")


def test_null_keys_are_compared_like_others(spark):
    keys = [(None, 1), (None, 1), (None, 2), ("a", None), ("a", None), ("a", 1), ("b", 1), ("b", 2)]
    once = distinct_lines(spark.createDataFrame(keys, "load_file string, line_no int"))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(set(keys), key=str)
    assert distinct_lines(spark.createDataFrame([], "load_file string, line_no int")).count() == 0
