"""Streaming jobs: final results, restarts and late lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import reference_sql as ref
from ledgerloom.schemas import ACCEPTED_COLUMNS, TYPED_COLUMNS
from ledgerloom.streaming import ingest

from .helpers import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("name", ["stream_feed_ingest", "stream_daily_branch_totals", "stream_quarantine_monitor"])
def test_against_sql(spark, small_dir, name):
    job, sql = getattr(jobs, name), getattr(ref, name.upper() + "_SQL")
    assert_same_rows(spark_rows(job(spark, small_dir)), duckdb_rows(small_dir, sql))


def _land_parts(spark, small_dir, folder, parts):
    """Split the small feed into ``parts`` files by line number (late lines included)."""
    feed = jobs.sales_feed(spark, small_dir).withColumn("_p", F.abs(F.hash("load_file", "line_no")) % parts)
    for p in range(parts):
        feed.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"part{p}"))
    return [os.path.join(folder, f"part{p}") for p in range(parts)]


def test_restart_neither_loses_nor_repeats(spark, small_dir, scratch_dir):
    staged = _land_parts(spark, small_dir, os.path.join(scratch_dir, "staged"), 4)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    clean, quarantine, ck = (os.path.join(scratch_dir, n) for n in ("clean", "quarantine", "ck"))

    def land(part):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(landing, os.path.basename(part) + ".parquet"))

    land(staged[0])
    land(staged[1])
    first = ingest.start_feed_ingest(ingest.feed_stream(spark, landing, max_files_per_trigger=1), clean, quarantine, ck)
    first.awaitTermination()
    # Stopped; more files land; the job restarts from its checkpoint.
    land(staged[2])
    land(staged[3])
    second = ingest.start_feed_ingest(ingest.feed_stream(spark, landing, max_files_per_trigger=1), clean, quarantine, ck)
    second.awaitTermination()

    assert_same_rows(
        spark_rows(ingest.read_batches(spark, clean, ACCEPTED_COLUMNS)),
        duckdb_rows(small_dir, ref.ACCEPTED_SALES_SQL),
    )
    assert_same_rows(
        spark_rows(ingest.read_batches(spark, quarantine, TYPED_COLUMNS + ["reject_reasons"])),
        duckdb_rows(small_dir, ref.QUARANTINED_ROWS_SQL),
    )


def test_running_totals_take_late_lines(spark, small_dir, scratch_dir):
    staged = _land_parts(spark, small_dir, os.path.join(scratch_dir, "staged"), 3)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    out, ck = os.path.join(scratch_dir, "totals"), os.path.join(scratch_dir, "ck")
    for i, part in enumerate(staged):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(landing, f"p{i}.parquet"))
        q = ingest.start_running_totals(
            ingest.daily_branch_totals(ingest.feed_stream(spark, landing, max_files_per_trigger=1)), out, ck
        )
        q.awaitTermination()
    totals = ingest.latest_totals(spark, out, ["sale_date", "branch"]).select(
        "sale_date", "branch", "lines", "quantity", "gross"
    )
    assert_same_rows(spark_rows(totals), duckdb_rows(small_dir, ref.STREAM_DAILY_BRANCH_TOTALS_SQL))
