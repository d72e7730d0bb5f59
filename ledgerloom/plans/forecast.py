"""Daily revenue forecast per branch from the star schema's history.

Model (per branch): the revenue of day *t* is a weekday level plus a linear
trend, ``level[weekday(t)] + slope * (t - mean_t)``.  The slope is the
least-squares slope of daily revenue over the day index (``regr_slope``),
levels are the mean revenue of each weekday after removing the trend, and
days without sales count as zero revenue.  Everything is a grouped
aggregation per branch; the history and forecast days of a branch are
generated with ``sequence``/``explode`` (bounded by the date range), never by
a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.tables import materialize

HORIZON_DAYS = 28


def daily_history(star: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Revenue per branch and day over ``start``..``end``, zero on days without sales."""
    sales = star.groupBy("branch", F.to_date("dt").alias("day")).agg(
        F.sum("total").cast("decimal(30,4)").alias("total")
    )
    branches = sales.select("branch").distinct()
    days = branches.select(
        "branch", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day")
    )
    return days.join(sales, ["branch", "day"], "left").select(
        "branch",
        "day",
        F.datediff("day", F.lit(start)).alias("t"),
        F.coalesce(F.col("total"), F.lit(0).cast("decimal(30,4)")).alias("total"),
    ).withColumn("revenue", F.col("total").cast("double"))


def fit(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-branch trend (slope, mean day index) and per-branch weekday levels."""
    trend = history.groupBy("branch").agg(
        F.coalesce(F.regr_slope("revenue", "t"), F.lit(0.0)).alias("slope"),
        F.avg("t").alias("mean_t"),
    )
    detrended = history.join(trend, "branch").withColumn(
        "residual", F.col("revenue") - F.col("slope") * (F.col("t") - F.col("mean_t"))
    )
    levels = detrended.groupBy("branch", F.weekday("day").alias("weekday")).agg(
        F.avg("residual").alias("level")
    )
    return trend, levels


def forecast(
    star: DataFrame,
    start: dt.date,
    end: dt.date,
    horizon: int = HORIZON_DAYS,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Forecast revenue of each branch for the ``horizon`` days after ``end``.

    ``last_day`` is the last day with complete sales, by default ``end``.
    """
    return extend(daily_history(star, start, last_day or end), start, end, horizon)


def extend(history: DataFrame, start: dt.date, end: dt.date, horizon: int) -> DataFrame:
    """Forecast the ``horizon`` days after ``end`` from a daily history that begins at ``start``."""
    trend, levels = fit(history)
    first = end + dt.timedelta(days=1)
    last = end + dt.timedelta(days=horizon)
    future = trend.select(
        "branch", "slope", "mean_t", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("forecast_date")
    )
    rows = future.join(
        levels, (future.branch == levels.branch) & (F.weekday("forecast_date") == levels.weekday), "left"
    ).drop(levels.branch)
    t = F.datediff("forecast_date", F.lit(start))
    value = F.coalesce(F.col("level"), F.lit(0.0)) + F.col("slope") * (t - F.col("mean_t"))
    return rows.select(
        "branch",
        "forecast_date",
        (F.weekday("forecast_date") + 1).alias("day"),
        F.greatest(value, F.lit(0.0)).alias("forecast_revenue"),
        F.col("slope").alias("trend_per_day"),
    )


def accuracy(star: DataFrame, start: dt.date, end: dt.date, horizon: int) -> DataFrame:
    """Error of each branch's forecast for the ``horizon`` days after ``end``, which have known sales.

    ``naive_error`` is the error of repeating the last week before the forecast.
    A branch that sold nothing up to ``end`` is forecast to sell nothing.
    """
    last = end + dt.timedelta(days=horizon)
    known = star.where(F.to_date("dt").between(F.lit(start), F.lit(last)))
    history = materialize(daily_history(known, start, last), "daily-revenue")
    before = history.where(F.col("day") <= F.lit(end))
    forecasts = extend(before, start, end, horizon).select(
        "branch", F.col("forecast_date").alias("day"), "forecast_revenue"
    )
    last_week = before.where(F.col("day") > F.lit(end - dt.timedelta(days=7))).select(
        "branch", F.weekday("day").alias("weekday"), F.col("revenue").alias("repeated")
    )
    held_out = (
        history.where(F.col("day") > F.lit(end))
        .withColumn("weekday", F.weekday("day"))
        .join(forecasts, ["branch", "day"])
        .join(last_week, ["branch", "weekday"])
    )
    by_day = F.array_sort(F.collect_list(F.struct("day", "forecast_revenue")))
    return held_out.groupBy("branch").agg(
        F.sum("total").cast("decimal(30,4)").alias("actual"),
        by_day.getField("forecast_revenue").alias("forecast"),
        F.avg(F.abs(F.col("forecast_revenue") - F.col("revenue"))).alias("mean_abs_error"),
        F.avg(F.abs(F.col("repeated") - F.col("revenue"))).alias("naive_error"),
    )
