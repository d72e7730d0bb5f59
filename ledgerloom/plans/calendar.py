"""The date dimension: one row per day with ISO fields and day-type flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.dates import (
    ansi_date,
    date_key,
    iso_week,
    iso_weekday,
    iso_year,
    weekend_flag,
    work_day_flag,
)
from ledgerloom.operators.lookup import bounded_broadcast
from ledgerloom.schemas import CALENDAR_COLUMNS

# The loaded quarter of business days.
DEFAULT_START = dt.date(2019, 1, 1)
DEFAULT_END = dt.date(2019, 3, 30)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def calendar_days(start=DEFAULT_START, end=DEFAULT_END) -> int:
    """Number of calendar rows for a range (both ends included)."""
    first, last = _as_date(start), _as_date(end)
    if first > last:
        raise ValueError(f"calendar start {first} is after its end {last}")
    return (last - first).days + 1


def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    The days are generated from a distributed range, so a long calendar is
    spread over tasks like any other table.
    """
    first = _as_date(start)
    days = calendar_days(start, end)
    return spark.range(0, days).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date")
    )


def build_calendar(
    spark: SparkSession,
    start=DEFAULT_START,
    end=DEFAULT_END,
    holidays: DataFrame | None = None,
) -> DataFrame:
    """Ten-column calendar; ``holidays`` holds ``holiday_key`` yyyyMMdd ints.

    Repeated holiday keys do not matter and keys of no day in range match
    nothing.  Holidays can also be work days.  Ordered by date.
    """
    days = date_spine(spark, start, end).select(
        date_key(F.col("date")).cast("int").alias("id"), "date"
    )
    if holidays is None:
        flagged = days.withColumn("holiday", F.lit(0))
    else:
        keys = holidays.select(F.col("holiday_key").alias("id")).where(
            F.col("id").isNotNull()
        ).distinct().withColumn("_hit", F.lit(1))
        flagged = days.join(bounded_broadcast(keys), "id", "left").select(
            "id", "date", F.coalesce(F.col("_hit"), F.lit(0)).alias("holiday")
        )
    d = F.col("date")
    return flagged.select(
        F.col("id").cast("int").alias("id"),
        d.alias("date"),
        ansi_date(d).alias("ansi_date"),
        iso_weekday(d).cast("int").alias("day"),
        iso_week(d).cast("int").alias("week_number"),
        F.month(d).cast("int").alias("month"),
        iso_year(d).alias("year"),
        work_day_flag(d).alias("work_day"),
        weekend_flag(d).alias("weekend"),
        F.col("holiday").cast("int").alias("holiday"),
    ).select(*CALENDAR_COLUMNS).orderBy("date")
