"""Store edits, partitioned publishing, CSV and JDBC round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import maintenance
from ledgerloom.plans import reference_sql as ref
from ledgerloom.sources.tables import write_partitioned

from .helpers import assert_same_rows, duckdb_rows, spark_rows

SQL_CASES = [
    "delete_city_restrict",
    "city_key_cascade",
    "publish_fact_by_month",
    "quarantine_csv_export",
    "jdbc_round_trip",
]


@pytest.mark.parametrize("name", SQL_CASES)
def test_against_sql(spark, small_dir, name):
    job, sql = getattr(jobs, name), getattr(ref, name.upper() + "_SQL")
    assert_same_rows(spark_rows(job(spark, small_dir)), duckdb_rows(small_dir, sql))


def test_refused_delete_leaves_city_table(spark):
    city = spark.createDataFrame([(0, "A"), (1, "B")], "city_id long, city string")
    branch = spark.createDataFrame([(0, 0, "X")], "branch_id long, city_id long, branch string")
    asked = spark.createDataFrame([("A",), ("B",)], "city string")
    report, after = maintenance.delete_cities(city, branch, "R", asked)
    assert {r["outcome"] for r in report.collect()} == {"refused"}
    assert sorted(after.collect()) == sorted(city.collect())
    report, after = maintenance.delete_cities(city, branch, "R", asked.where("city = 'B'"))
    assert [r["outcome"] for r in report.collect()] == ["deleted"]
    assert [r["city"] for r in after.collect()] == ["A"]


def test_cascade_keeps_parents(spark):
    city = spark.createDataFrame([(0, "A"), (1, "B")], "city_id long, city string")
    branch = spark.createDataFrame([(0, 0, "X"), (1, 1, "Y"), (2, 0, "Z")], "branch_id long, city_id long, branch string")
    new_city, new_branch = maintenance.cascade_city_keys(city, branch, 100)
    assert sorted(r["city_id"] for r in new_branch.collect()) == [100, 100, 101]
    assert new_branch.join(new_city, "city_id", "left_anti").count() == 0


def test_month_partitions_prune_and_rerun_replaces(spark, scratch_dir):
    path = os.path.join(scratch_dir, "by_month")
    rows = spark.createDataFrame(
        [(20190105, 1), (20190210, 2), (20190211, 3)], "date_key int, v int"
    ).withColumn("month_key", (F.col("date_key") / 100).cast("int"))
    write_partitioned(rows, path, ["month_key"])
    feb = spark.read.parquet(path).where("month_key = 201902")
    assert "PartitionFilters: [isnotnull(month_key" in feb._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["v"] for r in feb.collect()) == [2, 3]
    # Rewriting February replaces only February.
    write_partitioned(rows.where("month_key = 201902").withColumn("v", F.lit(9)), path, ["month_key"])
    assert sorted(r["v"] for r in spark.read.parquet(path).collect()) == [1, 9, 9]
