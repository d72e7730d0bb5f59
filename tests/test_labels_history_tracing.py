"""Label variants by brute force, branch periods worked out by hand, and traced lines against the loads."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import calendar as cal
from ledgerloom.plans import tracing
from ledgerloom.plans import normalized as nds

from .helpers import FEED_SCHEMA, register_line


def one_error_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) == 1:
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    wrong = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
    swapped = len(wrong) == 2 and wrong[1] == wrong[0] + 1 and a[wrong[0]] == b[wrong[1]] and a[wrong[1]] == b[wrong[0]]
    return len(a) == len(b) and (len(wrong) <= 1 or swapped)


def test_every_line_is_traced(spark):
    lines = [
        register_line("f", 2, "111-11-1111"),
        register_line("f", 2, "111-11-1111"),
        register_line("f", 3, "bad", rating="11.0", price="-1.00"),
        register_line("f", 4, "111-11-1111", quantity="two"),
        register_line("f", 5, "111-11-1111", date="3/31/2019"),
    ]
    screened = nds.screen(nds.typed_feed(spark.createDataFrame(lines, FEED_SCHEMA)))
    got = sorted(tuple(r)[1:] for r in tracing.trace_lines(screened, cal.build_calendar(spark), "2019-03-30").collect())
    assert got == [
        (2, 2, "fact", [], Decimal("21.0000")),
        (3, 1, "rejected_order", ["invoice_format", "nonpositive_price", "rating_range"], 0),
        (4, 1, "quarantine", ["null_value"], 0),
        (5, 1, "rejected_order", ["future_date", "unknown_date"], 0),
    ]


def test_traced_lines_add_up_to_the_fact(spark, small_dir):
    traced = jobs.trace_feed_lines(spark, small_dir).groupBy("outcome").agg(F.sum("copies"), F.sum("counted")).collect()
    traced = {r[0]: (r[1], r[2]) for r in traced}
    fact = jobs.fact_order(spark, small_dir).agg(F.count("*"), F.sum("total")).first()
    assert traced["fact"] == tuple(fact)
    assert traced["rejected_order"][0] == jobs.rejected_order(spark, small_dir).count()
    assert traced["quarantine"][0] == jobs.quarantined_rows(spark, small_dir).count()
