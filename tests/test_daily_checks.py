"""Daily constraint checks on hand-made rows, and on ids far apart."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerloom.plans import daily_checks

D1, D2, D3 = (dt.date(2019, 1, day) for day in (1, 2, 3))
NOON = dt.datetime(2019, 1, 1, 12)


def order(order_id, day, branch=0, invoice="i", customer=0, payment=0):
    return (order_id, branch, customer, 0, payment, invoice, 1, None, NOON, "f", 1, day)


# Damaged on purpose: each finding below comes from one of these rows.
ORDERS = [
    order(0, D1), order(1, D1, invoice=None), order(2, D1, branch=1), order(40000, D1), order(40000, D1), order(-5, D1),
    order(3, D2), order(1, D2), order(None, D2), order(4, D2, branch=1), order(5, D2, branch=None),
    order(6, D3, customer=-1), order(40000, D3), order(3, D3), order(32768, D3), order(-5, D3),
]
EXPECTED = {
    (D1, "order", "not_null", "invoice", 1),
    (D1, "order", "foreign_key", "branch_id", 2),  # branch 1 is stored a day later
    (D1, "order", "primary_key", "order_id", 40000),
    (D2, "order", "primary_key", "order_id", 1),
    (D2, "order", "primary_key", "order_id", None),
    (D2, "order", "not_null", "order_id", None),
    (D2, "order", "not_null", "branch_id", 5),
    (D3, "order", "foreign_key", "customer_id", 6),
    (D3, "order", "primary_key", "order_id", 40000),
    (D3, "order", "primary_key", "order_id", 3),
    (D3, "order", "primary_key", "order_id", -5),
    (D2, "branch", "unique", "branch", 1),
    (D3, "city", "unique", "city", 3),
    (D3, "city", "primary_key", "city_id", 0),
    (D3, "branch", "foreign_key", "city_id", 2),
}


def test_taken_ids_are_found_again(spark):
    rng = random.Random(5)
    # Around the borders of the blocks, and far apart.
    ids = {b * 32768 + rng.randrange(-40, 40) for b in range(-2, 4) for _ in range(30)} | {0, 1, -1, 32768, 32769, 10**12}
    stored = {i for i in ids if rng.random() < 0.5}
    schema = "order_id long, load_day date"
    bits = daily_checks.taken_ids(spark.createDataFrame([(i, D1) for i in stored], schema), "order_id")
    new = spark.createDataFrame([(i, D2) for i in ids], schema)
    assert {r["row_id"] for r in daily_checks._repeated_orders(new, bits).collect()} == stored
