"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

from ledgerloom.schemas import EXPORT_FIELDS

LANDED_TABLES = ["sales_feed", "feed_files", "holiday_list"]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in LANDED_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [normalize(r) for r in con.execute(sql).fetchall()]


def normalize(value):
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict") and not isinstance(value, tuple):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral() else value.normalize()
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def spark_rows(df) -> list[tuple]:
    return [normalize(tuple(r)) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], *, limit: int = 5) -> None:
    a, e = collections.Counter(actual), collections.Counter(expected)
    missing = list((e - a).elements())[:limit]
    extra = list((a - e).elements())[:limit]
    assert not missing and not extra, (
        f"rows differ: {len(actual)} actual vs {len(expected)} expected\n"
        f"missing: {missing}\nextra: {extra}"
    )


FEED_SCHEMA = ", ".join(f"{f} string" for f in EXPORT_FIELDS) + ", load_file string, line_no int"


def register_line(file, number, invoice, branch="A", price="10.00", quantity="1", date="1/2/2019", rating="5.0", payment="Cash", time="10:00", tax="0.5000"):
    """A made-up register line; its tax is 5% of the price."""
    fields = dict(
        invoice_id=invoice, branch=branch, city="Town", customer_type="Member", gender="Female", product_line="Bakery",
        unit_price=price, quantity=quantity, tax_5pct=tax, total=None, date=date, time=time, payment=payment,
        cogs=None, gross_margin_pct=None, gross_income=None, rating=rating,
    )
    return (*(fields[f] for f in EXPORT_FIELDS), file, number)
