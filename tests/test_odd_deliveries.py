"""Loads and streams over folders of part files, empty batches and extreme amounts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import checks, loads
from ledgerloom.sources.tables import write_partitioned

from .helpers import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir, tmp_path_factory):
    """The small tables with the feed stored as a folder of part files."""
    root = tmp_path_factory.mktemp("landing")
    spark.read.parquet(f"{small_dir}/sales_feed.parquet").repartition(3).write.parquet(f"{root}/sales_feed.parquet")
    for name in ("feed_files", "holiday_list"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("name", ["stream_feed_ingest", "stream_daily_branch_totals", "stream_quarantine_monitor"])
def test_streams_read_a_folder(spark, small_dir, folder_dir, name):
    job = getattr(jobs, name)
    assert_same_rows(spark_rows(job(spark, folder_dir)), spark_rows(job(spark, small_dir)))


def test_an_overflowing_line_differs_from_its_register_total(spark):
    rows = [("f", 1, "999999999999999999.00", 9, "0.0000", "5.0000"), ("f", 2, "2.00", 2, "0.2000", "4.2000")]
    lines = spark.createDataFrame(rows, "load_file string, line_no int, price string, quantity int, tax_text string, register_total_text string")
    typed = lines.withColumns({"unitprice": F.col("price").cast("decimal(20,2)"), "tax": F.col("tax_text").cast("decimal(20,4)"), "_reason": F.lit(None).cast("string")})
    found = checks.register_total_mismatches(typed).collect()
    assert [(r["line_no"], r["computed"]) for r in found] == [(1, None)]


def test_one_large_month_is_written_by_several_tasks(spark, scratch_dir):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(0, 200_000, 1, 8).select(F.rand(1).alias("x"), F.lit(201901).alias("month_key"))
        for _ in range(2):
            write_partitioned(rows, f"{scratch_dir}/fact", ["month_key"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = [f for f in os.listdir(f"{scratch_dir}/fact/month_key=201901") if f.endswith(".parquet")]
    assert len(files) > 1 and spark.read.parquet(f"{scratch_dir}/fact").count() == 200_000
