"""Forecast against a brute-force fit; approximate reports within their bounds."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from ledgerloom import jobs
from ledgerloom.plans import forecast
from ledgerloom.plans import reference_sql as ref

from .helpers import duckdb_rows


def test_forecast_matches_brute_force(spark):
    # Made up for the test: two branches, a trend, a weekday pattern and a day without sales.
    start, end = dt.date(2019, 1, 1), dt.date(2019, 1, 21)
    rows = []
    for i in range((end - start).days + 1):
        day = start + dt.timedelta(days=i)
        if i == 5:
            continue
        rows.append(("A", dt.datetime(day.year, day.month, day.day, 10), 100.0 + 2 * i + (30 if day.weekday() >= 5 else 0)))
        rows.append(("B", dt.datetime(day.year, day.month, day.day, 12), 50.0))
    star = spark.createDataFrame(rows, "branch string, dt timestamp_ntz, total double")
    got = forecast.forecast(star, start, end, horizon=7).toPandas()

    for branch in ["A", "B"]:
        days = pd.date_range(start, end)
        revenue = np.zeros(len(days))
        for b, ts, v in rows:
            if b == branch:
                revenue[(ts.date() - start).days] += v
        t = np.arange(len(days), dtype=float)
        slope = np.polyfit(t, revenue, 1)[0]
        resid = revenue - slope * (t - t.mean())
        levels = {w: resid[[d.weekday() == w for d in days]].mean() for w in range(7)}
        for k in range(1, 8):
            day = end + dt.timedelta(days=k)
            expect = max(0.0, levels[day.weekday()] + slope * ((day - start).days - t.mean()))
            value = got[(got.branch == branch) & (got.forecast_date == day)].forecast_revenue.iloc[0]
            assert abs(value - expect) < 1e-6


def test_forecast_covers_every_branch(spark, small_dir):
    out = jobs.branch_revenue_forecast(spark, small_dir)
    branches = {r[0] for r in duckdb_rows(small_dir, ref.RATING_BY_BRANCH_SQL)}
    rows = out.collect()
    assert {r["branch"] for r in rows} == branches
    assert len(rows) == 28 * len(branches)
    assert all(r["forecast_revenue"] >= 0 for r in rows)


def test_approximate_reports_within_bounds(spark, small_dir):
    exact = {(r[0], r[1]): r[2] for r in duckdb_rows(
        small_dir,
        ref.WAREHOUSE_CTES + "SELECT CAST(date_key // 100 AS INTEGER), branch, count(DISTINCT invoice) FROM star GROUP BY 1, 2",
    )}
    est = {(r["month_key"], r["branch"]): r["est_invoices"] for r in jobs.approx_distinct_invoices(spark, small_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    totals = {}
    for branch, total in duckdb_rows(small_dir, ref.WAREHOUSE_CTES + "SELECT branch, CAST(total AS DOUBLE) FROM star"):
        totals.setdefault(branch, []).append(total)
    for r in jobs.approx_line_total_quantiles(spark, small_dir).collect():
        values = sorted(totals[r["branch"]])
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            frac = sum(1 for x in values if x <= v + 1e-9) / len(values)
            assert any(abs(v - x) < 1e-6 for x in values)
            # Within 0.01 in rank; a branch with few lines moves in steps of 1/n.
            step = 1.0 / len(values)
            assert q - 0.01 - step <= frac <= q + 0.01 + step

    n = sum(len(v) for v in totals.values())
    heavy = {r["branch"]: r["est_lines"] for r in jobs.approx_heavy_branches(spark, small_dir).collect()}
    for branch, values in totals.items():
        share = len(values) / n
        if share >= 0.05:
            assert branch in heavy
        if share < 0.04:
            assert branch not in heavy
        if branch in heavy:
            assert abs(heavy[branch] - len(values)) <= 0.005 * n
