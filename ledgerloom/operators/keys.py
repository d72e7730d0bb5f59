"""Deterministic dense surrogate keys.

Two strategies, chosen by a proven row count:

* **Bounded tables** (lookups, entity domains, dimensions whose row count is
  known and at most ``SINGLE_TASK_ROWS``): one ``row_number()`` over a total
  order.  This runs in a single task, which is only allowed because the
  count has been measured first, and the ranking is deterministic, so the
  result may be recomputed freely.
* **Unbounded tables** (orders, or any table over the bound): the rows are
  range-partitioned on the ranking columns, sorted inside each partition and
  written, with their partition id and position, as a table in the shared
  checkpoint folder (range bounds are sampled, so the layout must be fixed
  before it is counted).  Each row's id is its partition's running offset
  plus its position in the partition.  Every task handles
  one slice of the key range and only one number per partition reaches the
  driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.tables import materialize

# Largest table that is numbered inside one task.
SINGLE_TASK_ROWS = 1_000_000

_PART = "_ll_part"
_POS = "_ll_pos"
_OFFSET = "_ll_offset"
_TAG = "_ll_tag"


def _order_columns(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def _start_column(start: int | Column) -> Column:
    return (start if isinstance(start, Column) else F.lit(int(start))).cast("long")


def assign_dense_ids(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column],
    *,
    rows: int | None = None,
    split_ties: bool = False,
    start: int | Column = 0,
) -> DataFrame:
    """Number the rows ``start, start + 1, ...`` in ascending ``order_by`` order.

    ``rows`` is the table's known row count; when it is at most
    ``SINGLE_TASK_ROWS`` a single ranking window is used.  Rows that tie on
    every ordering column take consecutive ids in an unspecified order.
    With ``split_ties`` a positional tag is added as the last sort column, so
    a huge group of identical rows is spread over many range partitions.
    Strings compare by code point (UTF-8 binary order), decimals by value.
    """
    columns = df.columns
    order = _order_columns(order_by)
    if rows is not None and rows <= SINGLE_TASK_ROWS and not split_ties:
        rank = F.row_number().over(Window.orderBy(*order)) - 1
        return df.select((_start_column(start) + rank).alias(id_col), *columns)
    return _ranged_ids(df, id_col, order, split_ties=split_ties, start=start)


def _ranged_ids(
    df: DataFrame,
    id_col: str,
    order: list[Column],
    *,
    split_ties: bool,
    start: int | Column,
) -> DataFrame:
    spark = df.sparkSession
    columns = df.columns
    source = df
    if split_ties:
        source = df.withColumn(_TAG, F.monotonically_increasing_id())
        order = [*order, F.col(_TAG)]
    part = F.spark_partition_id()
    # Partition id and position are taken in the same stage as the sort and
    # stored with the rows, so the numbering survives any re-execution.
    ranged = (
        source.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select(
            *[F.col(c) for c in columns],
            part.alias(_PART),
            (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias(_POS),
        )
    )
    stored = materialize(ranged, "ranked")
    counts = stored.groupBy(_PART).count().orderBy(_PART).collect()
    offsets = []
    running = 0
    for row in counts:
        offsets.append((int(row[_PART]), running))
        running += int(row["count"])
    offset_df = spark.createDataFrame(offsets, f"{_PART} int, {_OFFSET} long")
    # One row per partition: its size is bounded by the partition count.
    return stored.join(F.broadcast(offset_df), _PART).select(
        (_start_column(start) + F.col(_OFFSET) + F.col(_POS)).alias(id_col),
        *[F.col(c) for c in columns],
    )


def dense_rank_of(
    df: DataFrame, source_col: str, id_col: str, *, rows: int | None = None
) -> DataFrame:
    """Add ``id_col``: the 0-based dense rank of the unique key ``source_col``."""
    return assign_dense_ids(df, id_col, [source_col], rows=rows)


def next_free_id(existing: DataFrame, id_col: str) -> int:
    """Largest stored id + 1, or 0 for an empty table."""
    row = existing.agg(F.max(id_col).alias("m")).first()
    return 0 if row is None or row["m"] is None else int(row["m"]) + 1


def size_and_next_id(existing: DataFrame, id_col: str) -> tuple[int, int]:
    """Number of rows and the next free id, in one scan."""
    row = existing.agg(F.count("*").alias("n"), F.max(id_col).alias("m")).first()
    return row["n"], 0 if row["m"] is None else int(row["m"]) + 1


def continue_ids(
    existing: DataFrame,
    candidates: DataFrame,
    id_col: str,
    identity: Sequence[str],
    order_by: Sequence[str | Column] | None = None,
    *,
    rows: int | None = None,
) -> DataFrame:
    """Key values new to ``existing`` from its largest id + 1 upward.

    ``candidates`` holds natural-key rows (repeats allowed).  Values already
    stored keep their ids and are not returned; the new ones are returned with
    ids continuing after the largest stored id (from 0 when the table is
    empty), ranked by ``order_by`` (default: the identity columns).
    """
    fresh = (
        candidates.select(*identity)
        .distinct()
        .join(existing.select(*identity), list(identity), "left_anti")
    )
    if rows is None:
        rows = fresh.count()
    return assign_dense_ids(
        fresh,
        id_col,
        list(order_by or identity),
        rows=rows,
        start=next_free_id(existing, id_col),
    )
