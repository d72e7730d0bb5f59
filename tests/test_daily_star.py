"""The daily refresh of the star and the removal of repeated deliveries, against one-by-one rules."""

from __future__ import annotations

import collections
import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerloom import jobs
from ledgerloom.plans import calendar as cal

from .helpers import FEED_SCHEMA, register_line as line

DELIVERIES = "delivery_id long, load_file string, store_code string, business_date date, delivered_at timestamp_ntz, row_count int"


LINES = [
    line("f1", 2, "111-11-1111"),
    line("f1", 3, "111-11-1111"),  # looks alike, but is a line of its own
    line("f1", 4, "111-11-1112", price="-1.00"),
    line("f1", 5, "111-11-1113", rating="11.0"),
    line("f2", 2, "222-22-2222", branch="B", price="20.00", payment="Card"),
    line("f2", 3, "222-22-2223", branch="B", date="1/5/2019"),  # sold after the first delivery of its file
    line("f3", 2, "333-33-3333", quantity="0"),
    line("lost", 2, "444-44-4444"),
]


@pytest.fixture(scope="module")
def inputs(spark):
    at = [("f1", 3, 8), ("f1", 3, 9), ("f2", 4, 8), ("f1", 6, 8), ("f2", 6, 8), ("f3", 7, 8), ("empty", 8, 8)]
    rows = [(i, f, "A", None, dt.datetime(2019, 1, day, hour), None) for i, (f, day, hour) in enumerate(at)]
    # Rows may be repeated in the landed feed.
    feed = spark.createDataFrame(LINES + LINES[:2], FEED_SCHEMA)
    return feed, spark.createDataFrame(rows, DELIVERIES), cal.build_calendar(spark)


def plain(df):
    return collections.Counter(str(r) for r in df.collect())


def test_refresh_agrees_with_the_order_audit(spark, small_dir):
    star = {r["load_day"]: r for r in jobs.daily_star_refresh(spark, small_dir).collect()}
    audit = {r["load_day"]: r for r in jobs.incremental_order_audit(spark, small_dir).collect()}
    assert star.keys() == audit.keys()
    assert all(r["facts"] + r["rejected_orders"] == audit[day]["orders"] for day, r in star.items())
