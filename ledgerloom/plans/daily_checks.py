"""The warehouse's constraints checked day by day, on the rows that each day added.

Earlier orders are never read again.  What the check needs to know of them is which
ids are taken, and each day leaves that behind as bitmaps: one bit for an order, in
blocks of 32,768 ids.  A new day reads only the blocks that its own ids fall in.
Lookups and entities are small beside the orders and are compared whole.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.lookup import bounded_broadcast
from ledgerloom.plans.growth import ENTITY_PARENTS, ORDER_PARENTS
from ledgerloom.plans.incremental import FIRST, IncrementalStore
from ledgerloom.plans.normalized import DOMAINS
from ledgerloom.schemas import LOOKUPS, NDS_COLUMNS
from ledgerloom.sources.daytables import DAY

FINDINGS = "table_name string, rule string, column_name string, row_id long"
TAKEN_IDS = "bucket long, bits binary"
UNIQUE_LABELS = [*LOOKUPS, "branch"]


def _finding(table: str, rule: str, column: str | Column, row_id: str) -> list[Column]:
    column = F.lit(column) if isinstance(column, str) else column
    return [F.lit(f"nds.{table}").alias("table_name"), F.lit(rule).alias("rule"), column.alias("column_name"), F.col(row_id).alias("row_id"), F.col(DAY)]


def _missing_values(rows: DataFrame, table: str) -> list[DataFrame]:
    """One finding per row and column without a value; a missing key also breaks ``primary_key``."""
    key = f"{table}_id"
    absent = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in NDS_COLUMNS[table]]))
    listed = rows.select(key, DAY, F.explode(absent).alias("absent"))
    return [
        listed.select(*_finding(table, "not_null", F.col("absent"), key)),
        rows.where(F.col(key).isNull()).select(*_finding(table, "primary_key", key, key)),
    ]


def _per_day(rows: DataFrame, value: str, row_id: str) -> DataFrame:
    """How many rows of each day hold a value, the largest id among them, and the value's first day here."""
    held = rows.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("value"), DAY)
    counted = held.agg(F.count("*").alias("copies"), F.max(row_id).alias("row_id"))
    return counted.withColumn("since", F.min(DAY).over(Window.partitionBy("value")))


def _repeats(rows: DataFrame, table: str, rule: str, value: str, days: list[dt.date]) -> DataFrame:
    """Values that one of ``days`` repeats, within itself or from an earlier day of ``rows``."""
    again = (F.col("copies") > 1) | (F.col(DAY) > F.col("since"))
    found = _per_day(rows, value, f"{table}_id").where(again & F.col(DAY).isin(days))
    return found.select(*_finding(table, rule, value, "row_id"))


def _orphans(rows: DataFrame, table: str, parent: str, parents: DataFrame) -> DataFrame:
    """Rows that refer to a parent which wasn't stored by their day."""
    column = f"{parent}_id"
    known = parents.where(F.col(column).isNotNull()).groupBy(column).agg(F.min(FIRST).alias("since"))
    joined = rows.where(F.col(column).isNotNull()).select(f"{table}_id", column, DAY).join(bounded_broadcast(known), column, "left")
    unknown = F.col("since").isNull() | (F.col("since") > F.col(DAY))
    return joined.where(unknown).select(*_finding(table, "foreign_key", column, f"{table}_id"))


def taken_ids(ids: DataFrame, column: str) -> DataFrame:
    """The ids of each day as bitmaps, one row per block of ids."""
    place = F.bitmap_bit_position(column)
    blocks = ids.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(column).alias("bucket"), DAY)
    return blocks.agg(F.bitmap_construct_agg(place).alias("bits")).select("bucket", "bits", DAY)


def _is_taken(value: str) -> Column:
    place = F.bitmap_bit_position(value)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))


def _repeated_orders(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    """Order ids that a day repeats, within itself, from other days of ``rows`` or from the ``earlier`` bitmaps."""
    held = _per_day(rows, "order_id", "order_id").withColumn("bucket", F.bitmap_bucket_number("value"))
    needed = held.select("bucket").distinct()
    blocks = earlier.join(needed, "bucket", "left_semi").groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    found = held.join(blocks, "bucket", "left").where((F.col("copies") > 1) | (F.col(DAY) > F.col("since")) | _is_taken("value"))
    return found.select(*_finding("order", "primary_key", "order_id", "row_id"))


def check_days(store: IncrementalStore, days: list[dt.date]) -> None:
    """Check what ``days`` (loaded, unchecked, in order) added, and record the findings."""
    orders, version = store.orders(days), store.new_version()
    keys = {table: store.keys(table) for table in DOMAINS}
    earlier = store.read("taken_order_ids", TAKEN_IDS)
    found = [*_missing_values(orders, "order"), _repeated_orders(orders, earlier)]
    found += [_orphans(orders, "order", parent, keys[parent]) for parent in ORDER_PARENTS]
    for table in DOMAINS:
        whole = keys[table].withColumn(DAY, F.col(FIRST))
        added = store.keys(table, days).withColumnRenamed(FIRST, DAY)
        found += [*_missing_values(added, table), _repeats(whole, table, "primary_key", f"{table}_id", days)]
        if table in UNIQUE_LABELS:
            found.append(_repeats(whole, table, "unique", table, days))
        found += [_orphans(added, table, parent, keys[parent]) for parent in ENTITY_PARENTS.get(table, [])]
    store.write(version, "findings", reduce(DataFrame.unionByName, found))
    store.write(version, "taken_order_ids", taken_ids(orders, "order_id"))
    store.record(version, ["findings", "taken_order_ids"], days)


def check_new_days(store: IncrementalStore, *, batch_days: int = 30) -> DataFrame:
    """Check every loaded day that hasn't been checked; returns the findings of all days.

    The rules are those of ``loads.integrity_report`` for the normalized tables.
    There is one finding per row and missing value or unknown parent.  A value that
    a day repeats is one finding of that day, with the largest id among its rows.
    Several days at once give the same findings as one by one.
    """
    pending = sorted(set(store.finished_days()) - set(store.days("findings")))
    for first in range(0, len(pending), batch_days):
        check_days(store, pending[first : first + batch_days])
    return store.read("findings", FINDINGS).select(DAY, *[c.split()[0] for c in FINDINGS.split(", ")])
