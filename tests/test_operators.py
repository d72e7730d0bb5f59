"""Generic operators on small rows built by the tests, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions.money import narrow, sales_price_exact
from ledgerloom.functions.parsing import parse_decimal, parse_int, parse_sale_time
from ledgerloom.operators.keys import assign_dense_ids, continue_ids
from ledgerloom.operators.quality import exclude_rows, reasons
from ledgerloom.plans import calendar as cal
from ledgerloom.plans.normalized import screen, typed_feed
from ledgerloom.schemas import AMOUNT, PRICE, RAW_FEED_SCHEMA


def test_exclude_rows_null_safe(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    other = spark.createDataFrame([(2, None)], "k int, v string")
    assert exclude_rows(df, other).count() == 2
    assert exclude_rows(df, other, null_safe=False).count() == 3


def test_dense_ids_do_not_depend_on_partitioning(spark):
    rows = [(i % 7, f"v{i % 13}", i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string, c int")
    one = assign_dense_ids(df.coalesce(1), "id", ["a", "b", "c"], split_ties=True)
    many = assign_dense_ids(df.repartition(16), "id", ["a", "b", "c"], split_ties=True)
    assert sorted(one.collect()) == sorted(many.collect())
    ids = sorted(r["id"] for r in one.collect())
    assert ids == list(range(500))
    small = assign_dense_ids(df.select("a").distinct(), "id", ["a"], rows=7)
    assert sorted((r["a"], r["id"]) for r in small.collect()) == [(i, i) for i in range(7)]


def test_dense_ids_split_a_flood_of_copies(spark):
    # A third of the rows are one repeated value; ids stay dense and unique.
    rows = [(0, "hot")] * 300 + [(i, f"c{i}") for i in range(600)]
    df = spark.createDataFrame(rows, "k int, v string").repartition(8)
    out = assign_dense_ids(df, "id", ["k", "v"], split_ties=True).collect()
    assert sorted(r["id"] for r in out) == list(range(900))
    hot = sorted(r["id"] for r in out if r["v"] == "hot")
    assert hot == list(range(hot[0], hot[0] + 300))


def test_continue_ids(spark):
    existing = spark.createDataFrame([(0, "a"), (1, "b"), (5, "c")], "x_id long, x string")
    new = spark.createDataFrame([("b",), ("d",), ("e",), ("d",)], "x string")
    got = continue_ids(existing, new, "x_id", ["x"])
    assert sorted((r["x"], r["x_id"]) for r in got.collect()) == [("d", 6), ("e", 7)]
    empty = existing.limit(0)
    got = continue_ids(empty, new, "x_id", ["x"])
    assert sorted((r["x"], r["x_id"]) for r in got.collect()) == [("b", 0), ("d", 1), ("e", 2)]


def test_typing_rules(spark):
    rows = [("7", "1.005", "10.04"), (" 3", "2.0", "100.0"), ("2.0", "-1.005", "0.5"), ("-1", "abc", ""), ("12\n", "1.", None)]
    df = spark.createDataFrame(rows, "q string, p string, r string")
    got = df.select(
        parse_int(F.col("q")).alias("q"), parse_decimal(F.col("p"), 20, 2).alias("p"), parse_decimal(F.col("r"), 3, 1).alias("r")
    ).collect()
    assert [tuple(r) for r in got] == [
        (7, Decimal("1.01"), Decimal("10.0")),
        (None, Decimal("2.00"), None),
        (None, Decimal("-1.01"), Decimal("0.5")),
        (-1, None, None),
        (None, None, None),
    ]


def test_sale_time_ignores_session_zone(spark):
    rows = [("3/10/2019", "02:30"), ("2/30/2019", "10:00"), ("1/5/2019", "9:05"), ("1/5/2019", "24:10"), ("2019-01-05", "10:00")]
    got = spark.createDataFrame(rows, "d string, t string").select(parse_sale_time(F.col("d"), F.col("t"))).collect()
    assert [r[0] for r in got] == [dt.datetime(2019, 3, 10, 2, 30), None, None, None, None]


def test_amount_overflow(spark):
    df = spark.createDataFrame([(Decimal("9000000000000000.00"), 2, Decimal("0.0000"))], "u decimal(20,2), q int, t decimal(20,4)")
    exact = sales_price_exact(F.col("u"), F.col("q"))
    row = df.select(narrow(exact, PRICE).alias("s"), narrow(exact + F.col("t"), AMOUNT).alias("total")).first()
    assert row["s"] == Decimal("18000000000000000.00") and row["total"] is None


def test_reasons_ignore_null_results(spark):
    df = spark.createDataFrame([(None, 1), (-1, None), (5, 5)], "a int, b int")
    got = df.select(reasons([("neg_a", F.col("a") < 0), ("big_b", F.col("b") > 3)]).alias("r")).collect()
    assert [r["r"] for r in got] == [[], ["neg_a"], ["big_b"]]


def test_calendar_agrees_with_python(spark):
    # Made-up holidays: a work day, a Sunday, a repeated key, a null and a day outside the calendar.
    keys = [20201224, 20210103, 20210104, 20210104, None, 20300601]
    holidays = spark.createDataFrame([(k,) for k in keys], "holiday_key int")
    rows = cal.build_calendar(spark, "2020-12-20", "2022-01-10", holidays).collect()
    first, expected = dt.date(2020, 12, 20), []
    for day in (first + dt.timedelta(days=n) for n in range(387)):
        year, week, weekday = day.isocalendar()
        key = int(day.strftime("%Y%m%d"))
        expected.append((key, day, day.isoformat(), weekday, week, day.month, year, int(weekday < 6), int(weekday > 5), int(key in keys)))
    assert [tuple(r) for r in rows] == expected
    with pytest.raises(ValueError):
        cal.build_calendar(spark, "2019-03-30", "2019-01-01", holidays)


def test_lookup_operators(spark):
    from ledgerloom.operators.lookup import bounded_broadcast, flatten_lookup, swap_dimension_key, within_size

    orders = spark.createDataFrame([(1, 1000), (2, 1001), (3, 1005)], "order_id long, branch_id long")
    dim = spark.createDataFrame([(0, 1000, "A"), (1, 1001, "B")], "id long, branch_id long, branch string")
    swapped = swap_dimension_key(orders, dim, "branch_id", "branch_key", ["branch"])
    assert sorted(tuple(r) for r in swapped.select("order_id", "branch_key", "branch").collect()) == [
        (1, 0, "A"),
        (2, 1, "B"),
        (3, None, None),
    ]
    lookup = spark.createDataFrame([(1000, "Alpha")], "branch_id long, city string")
    flat = flatten_lookup(orders, lookup, "branch_id")
    assert flat.columns == ["order_id", "city"]
    assert within_size(lookup, 1) and not within_size(orders, 2)
    assert bounded_broadcast(orders, 2, rows=3) is orders
    # Few rows with long labels are no small table; nulls and an empty table are.
    labels = spark.createDataFrame([("é" * 500,), (None,)], "`city.name` string")
    assert within_size(labels, 5, 1032) and not within_size(labels, 5, 1031)
    assert bounded_broadcast(labels, max_bytes=1000) is labels and bounded_broadcast(labels, rows=60_000, max_bytes=1000) is labels
    assert within_size(labels.limit(0), 0, 0)


def test_sale_time_is_parsed_once(spark):
    raw = spark.range(1).select(*(F.col("id").cast("string").cast(f.dataType).alias(f.name) for f in RAW_FEED_SCHEMA))
    plan = screen(typed_feed(raw))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_make_timestamp_ntz") == 1


def test_reasons_are_built_for_rejected_rows_only(spark):
    rows = spark.createDataFrame([(1, -1), (None, 5), (-1, -1), (None, -1)], "a int, b int")
    tagged = rows.select("a", "b", reasons([("low_b", F.col("b") < 0), ("low_a", F.col("a") < 0)]).alias("found"))
    assert [r["found"] for r in tagged.collect()] == [["low_b"], [], ["low_a", "low_b"], ["low_b"]]
    assert "ELSE [] END" in tagged._jdf.queryExecution().optimizedPlan().toString()
