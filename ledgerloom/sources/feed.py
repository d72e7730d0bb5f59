"""Readers for the landed inputs: the sales feed, the delivery log and holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.lookup import bounded_broadcast
from ledgerloom.schemas import FEED_FIELDS, RAW_FEED_SCHEMA
from ledgerloom.sources.tables import materialize

# What a feed line is known by; lines that share it are copies.
LINE_KEY = ["load_file", "line_no"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def bind_by_position(df: DataFrame, schema=RAW_FEED_SCHEMA) -> DataFrame:
    """Rename and cast columns by position to a declared schema.

    Header names of a landed export are not trusted; the n-th field is the
    n-th declared column.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"expected {len(schema.fields)} fields, found {len(df.columns)}: {df.columns}"
        )
    return df.select(
        *[
            F.col(f"`{src}`").cast(field.dataType).alias(field.name)
            for src, field in zip(df.columns, schema.fields)
        ]
    )


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has task slots.

    A feed landed as a few large row groups is read by a few tasks; typing
    its text is the expensive step, so the rows are dealt round-robin to
    every slot first.  A feed of many files already has enough partitions
    and is left alone (no shuffle).
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_sales_feed(spark: SparkSession, path: str) -> DataFrame:
    """The landed feed (Parquet), bound by position to the declared 19 fields."""
    return spread(bind_by_position(spark.read.parquet(path)))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each file line once, whichever copy it is.

    The keys are compared first, so only files that hold a repeated line are
    shuffled with all their fields.  File names are compared by their hash: if
    two share one, an intact file is looked at as well, and nothing is lost.
    Rows are dealt out before they are grouped, since grouping them where they
    are read would sort a task's whole input.
    """
    file = F.xxhash64("load_file")
    keys = lines.select(file.alias("_file"), "line_no").repartition("_file", "line_no").groupBy("_file", "line_no").count()
    repeated = materialize(keys.where("count > 1").select("_file").distinct(), "repeated-files")
    repeated = bounded_broadcast(repeated)
    copies = lines.join(repeated, file == F.col("_file"), "left_semi").repartition(*LINE_KEY).dropDuplicates(LINE_KEY)
    return lines.join(repeated, file == F.col("_file"), "left_anti").union(copies)


def read_feed_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("delivery_id").cast("long"),
        F.col("load_file").cast("string"),
        F.col("store_code").cast("string"),
        F.col("business_date").cast("date"),
        F.col("delivered_at").cast("timestamp_ntz"),
        F.col("row_count").cast("int"),
    )


def read_holiday_list(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("holiday_key").cast("int"), F.col("holiday_name").cast("string")
    )


__all__ = [
    "FEED_FIELDS",
    "LINE_KEY",
    "bind_by_position",
    "distinct_lines",
    "read_feed_files",
    "read_holiday_list",
    "read_sales_feed",
    "table_path",
]
