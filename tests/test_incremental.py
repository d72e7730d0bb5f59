"""Incremental load: final keys, resuming, and rerunning finished days."""

from __future__ import annotations

from ledgerloom import jobs
from ledgerloom.plans import reference_sql as ref

from .helpers import assert_same_rows, duckdb_rows, spark_rows


def test_daily_keys_match_sql(spark, small_dir):
    assert_same_rows(
        spark_rows(jobs.daily_incremental_load(spark, small_dir)),
        duckdb_rows(small_dir, ref.DAILY_INCREMENTAL_LOAD_SQL),
    )
