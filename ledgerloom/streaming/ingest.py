"""Streaming ingestion and monitors of the sales feed.

Sinks are idempotent per micro-batch: every batch writes into its own
``batch_id=<n>`` folder with overwrite, so a batch that Spark re-runs after a
restart replaces what a failed attempt left behind, and together with the
checkpointed source offsets no row is lost or repeated.  Nothing is dropped
for lateness: validity does not depend on arrival time, so no watermark
discards rows.  The running aggregates keep one state row per key (sale day
and branch, or file day), which grows with the calendar, not with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.money import sales_price_exact
from ledgerloom.functions.parsing import file_date
from ledgerloom.plans.normalized import (
    BAD_TIMESTAMP,
    NULL_VALUE,
    accepted_sales,
    quarantined_rows,
    screen,
    typed_feed,
)
from ledgerloom.schemas import RAW_FEED_SCHEMA

BATCH = "batch_id"


def feed_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed feed files in ``folder`` as a stream, read with the declared schema."""
    reader = spark.readStream.schema(RAW_FEED_SCHEMA).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def start_feed_ingest(
    stream: DataFrame,
    clean_path: str,
    quarantine_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Type and screen each micro-batch; append clean sales and quarantined lines."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        screened = screen(typed_feed(batch)).persist()
        try:
            accepted_sales(screened).write.mode("overwrite").parquet(_batch_path(clean_path, batch_id))
            quarantined_rows(screened).write.mode("overwrite").parquet(
                _batch_path(quarantine_path, batch_id)
            )
        finally:
            screened.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Every committed batch of an append sink (batch folders are replaced, not added to)."""
    return spark.read.parquet(path).select(*columns)


def daily_branch_totals(stream: DataFrame) -> DataFrame:
    """Running lines, units and gross per (sale day, branch) of accepted lines."""
    accepted = accepted_sales(screen(typed_feed(stream)))
    return accepted.groupBy(F.to_date("dt").alias("sale_date"), "branch").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("long")).alias("quantity"),
        F.sum(sales_price_exact(F.col("unitprice"), F.col("quantity"))).alias("gross"),
    )


def quarantine_counters(stream: DataFrame) -> DataFrame:
    """Running typed lines and quarantined lines per reason, per file day."""
    screened = screen(typed_feed(stream))
    reason = F.col("_reason")
    return screened.groupBy(file_date(F.col("load_file")).alias("file_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason == F.lit(NULL_VALUE)).alias(NULL_VALUE),
        F.count_if(reason == F.lit(BAD_TIMESTAMP)).alias(BAD_TIMESTAMP),
    )


def start_running_totals(
    aggregated: DataFrame, path: str, checkpoint: str, *, available_now: bool = True
) -> StreamingQuery:
    """Write the keys a micro-batch changed, with their new totals, to its batch folder."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(path, batch_id))

    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_totals(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current value of every key: its row from the latest batch that changed it."""
    rows = spark.read.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", BATCH)


def quarantine_monitor_view(counters: DataFrame) -> DataFrame:
    """Counters per file day as rows per (file day, reason) with any quarantined line."""
    stacked = counters.select(
        "file_date",
        "lines",
        F.explode(
            F.array(
                F.struct(F.lit(NULL_VALUE).alias("reason"), F.col(NULL_VALUE).alias("quarantined")),
                F.struct(F.lit(BAD_TIMESTAMP).alias("reason"), F.col(BAD_TIMESTAMP).alias("quarantined")),
            )
        ).alias("s"),
    )
    return stacked.select("file_date", "s.reason", "lines", "s.quarantined").where(F.col("quarantined") > 0)
