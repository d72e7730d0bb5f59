"""Shelf, forecast and load audits against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom import jobs
from ledgerloom.plans import forecast, reports
from ledgerloom.schemas import RAW_FEED_SCHEMA


def test_product_line_affinity(spark):
    # Made up for the test: four receipts, one with a repeated line.
    rows = [("r1", "Bakery"), ("r1", "Dairy"), ("r1", "Dairy"), ("r2", "Bakery"), ("r2", "Dairy"), ("r2", "Bakery "), ("r3", "Dairy"), ("r4", "Toys")]
    got = reports.product_line_affinity(spark.createDataFrame(rows, "invoice string, productline string")).collect()
    assert sorted(map(tuple, got)) == [
        ("Bakery", "Bakery ", 1, 2, 1, pytest.approx(2.0)),
        ("Bakery", "Dairy", 2, 2, 3, pytest.approx(4 / 3)),
        ("Bakery ", "Dairy", 1, 1, 3, pytest.approx(4 / 3)),
    ]


def test_forecast_accuracy(spark):
    # Made up for the test: A sells evenly, then 10 more a day; B opens after the forecast was made.
    start, end = dt.date(2019, 1, 1), dt.date(2019, 1, 28)
    days = [start + dt.timedelta(days=i) for i in range(60)]
    rows = [("A", dt.datetime(d.year, d.month, d.day, 9), 100.0 if d <= end else 110.0) for d in days]
    rows.append(("B", dt.datetime(2019, 1, 30, 9), 28.0))
    star = spark.createDataFrame(rows, "branch string, dt timestamp_ntz, total double")
    a, b = forecast.accuracy(star, start, end, 14).orderBy("branch").collect()
    assert (float(a["actual"]), a["forecast"]) == (1540.0, pytest.approx([100.0] * 14))
    assert (a["mean_abs_error"], a["naive_error"]) == (pytest.approx(10.0), pytest.approx(10.0))
    assert (float(b["actual"]), b["forecast"], b["mean_abs_error"], b["naive_error"]) == (28.0, [0.0] * 14, 2.0, 2.0)


def test_created_layers_are_typed_and_empty(spark, small_dir):
    rows = jobs.create_warehouse_layers(spark, small_dir).collect()
    assert {r["table_name"] for r in rows if r["row_count"]} == {"dds.dim_calendar"} and len({r["table_name"] for r in rows}) == 18
    branch = [(r["position"], r["column_name"], r["data_type"], r["required"]) for r in rows if r["table_name"] == "nds.branch"]
    assert sorted(branch) == [(1, "branch_id", "bigint", True), (2, "city_id", "bigint", True), (3, "branch", "string", True)]
    assert {r["column_name"] for r in rows if not r["required"] and not r["table_name"].startswith("rejected.")} == {"date"}


def test_tax_is_judged_against_an_overflowing_price(spark, small_dir, scratch_dir):
    # Made up for the test: a return of nine units at a price that fits only alone.
    sale = ("100-00-0001", "ST1", "Oslo", "Member", "Female", "Bakery", "999999999999999999.00", "-9", "0.0000", "", "1/5/2019", "10:00", "Cash", "", "", "", "7.0", "f1", 2)
    spark.createDataFrame([sale], RAW_FEED_SCHEMA).write.parquet(f"{scratch_dir}/sales_feed.parquet")
    spark.read.parquet(f"{small_dir}/holiday_list.parquet").write.parquet(f"{scratch_dir}/holiday_list.parquet")
    (order,) = jobs.rejected_order(spark, scratch_dir).collect()
    assert order["reject_reasons"] == ["amount_overflow", "nonpositive_quantity", "tax_range"] and order["salesprice"] is None
