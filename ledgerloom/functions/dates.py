"""Calendar fields that never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(value: Column) -> Column:
    """``yyyyMMdd`` integer of a date or wall-clock timestamp."""
    return F.year(value) * 10000 + F.month(value) * 100 + F.dayofmonth(value)


def iso_weekday(day: Column) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(day) + 1


def iso_week(day: Column) -> Column:
    return F.weekofyear(day)


def iso_year(day: Column) -> Column:
    """ISO week-year: 2019-12-30 belongs to 2020."""
    return F.extract(F.lit("YEAROFWEEK"), day).cast("int")


def ansi_date(day: Column) -> Column:
    return day.cast("string")


def work_day_flag(day: Column) -> Column:
    """1 on Monday to Friday, holidays included."""
    return (F.weekday(day) < 5).cast("int")


def weekend_flag(day: Column) -> Column:
    return (F.weekday(day) >= 5).cast("int")


def month_key(key: Column) -> Column:
    """``yyyyMM`` from a ``yyyyMMdd`` key."""
    return F.floor(key / 100).cast("int")
