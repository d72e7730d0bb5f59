"""Load jobs: counts per table, publishing, reruns and pre-write refusal."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import loads
from ledgerloom.plans import normalized as nds
from ledgerloom.plans import reference_sql as ref

from .helpers import assert_same_rows, duckdb_rows, spark_rows


def test_dimension_keys_come_from_dimension_ids(spark, small_dir):
    """Normalized ids shifted by 1,000 still give 0-based dimension keys and the same fact."""
    from ledgerloom.plans import calendar as cal
    from ledgerloom.plans import star
    from ledgerloom.schemas import NDS_COLUMNS, NDS_WRITE_ORDER

    store = nds.build_normalized_store(nds.accepted_sales(jobs.stored_screened_feed(spark, small_dir)))
    shifted = {}
    for name in NDS_WRITE_ORDER:
        table = store.table(name)
        shifted[name] = table.select(
            *[(F.col(c) + 1000).alias(c) if c.endswith("_id") else F.col(c) for c in NDS_COLUMNS[name]]
        )
    calendar = jobs.build_calendar(spark, small_dir)
    days = cal.calendar_days(cal.DEFAULT_START, cal.DEFAULT_END)
    dims = star.build_dimensions(shifted, calendar, None, days)
    fact = star.fact_order(star.tag_orders(shifted["order"], dims, star.DEFAULT_AS_OF))
    assert_same_rows(spark_rows(fact), duckdb_rows(small_dir, ref.FACT_ORDER_SQL))
