"""Typing rules for register export text.

Every field lands as text.  These functions turn it into typed values with
JVM-side expressions only, so the whole typing step stays inside whole-stage
code generation.  Anything that does not follow the declared shape becomes
NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An integer: optional minus sign, then ASCII digits, nothing else.
INT_TEXT = r"^-?[0-9]+\z"
# A decimal: optional minus sign, ASCII digits, optionally a point and digits.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
# Sale date M/d/yyyy and time HH:mm.
DATE_TEXT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
TIME_TEXT = r"^([0-9]{2}):([0-9]{2})\z"
# Receipt number: three, two and four ASCII digits joined by dashes.
INVOICE_TEXT = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z"


def blank_to_null(text: Column) -> Column:
    """Empty text means the same as a missing value."""
    return F.when(text != F.lit(""), text)


def parse_int(text: Column) -> Column:
    """Integer text to int; NULL for signs, spaces, points or overflow."""
    return F.when(text.rlike(INT_TEXT), text.try_cast(T.IntegerType()))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Decimal text rounded half up to ``scale``; NULL if malformed or too wide."""
    return F.when(
        text.rlike(DECIMAL_TEXT), text.try_cast(T.DecimalType(precision, scale))
    )


def parse_sale_time(date: Column, time: Column) -> Column:
    """Wall-clock sale time from ``M/d/yyyy`` and ``HH:mm`` text.

    The result is a timestamp without time zone, so no session zone or
    daylight-saving gap can shift it.  Impossible dates (2/30), hours past 23
    and minutes past 59 give NULL.  The shape is checked by one regex; the
    parts are then cut as plain substrings, which is several times cheaper
    than extracting regex groups or splitting.
    """
    shaped = date.rlike(DATE_TEXT) & time.rlike(TIME_TEXT)
    month_day = F.substring_index(date, "/", 2)
    return F.when(
        shaped,
        F.try_make_timestamp_ntz(
            years=F.substring(date, -4, 4).try_cast(T.IntegerType()),
            months=F.substring_index(date, "/", 1).try_cast(T.IntegerType()),
            days=F.substring_index(month_day, "/", -1).try_cast(T.IntegerType()),
            hours=F.substring(time, 1, 2).try_cast(T.IntegerType()),
            mins=F.substring(time, 4, 2).try_cast(T.IntegerType()),
            secs=F.lit(0),
        ),
    )


def file_date(load_file: Column) -> Column:
    """Business day of a landed file: the ``yyyyMMdd`` after ``pos/``."""
    digits = F.regexp_extract(load_file, r"^pos/([0-9]{8})/", 1)
    return F.when(digits != F.lit(""), F.try_to_date(digits, "yyyyMMdd"))
