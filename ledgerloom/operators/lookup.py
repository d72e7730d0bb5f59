"""Key lookups between a large table and a keyed table.

A keyed side is broadcast only after its rows and bytes are checked against
bounds; a larger side falls back to a shuffled join, which adaptive execution
may still turn into a broadcast once it has measured the real size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a keyed table may hold and still be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


# Bytes it may hold: its texts in UTF-8, and 16 for every value.
DEFAULT_BROADCAST_BYTES = 256 * 1024**2
# Up to this many counted rows, labels of usual length can't come near the bytes, so texts aren't measured.
UNMEASURED_ROWS = 50_000


def within_size(df: DataFrame, max_rows: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes."""
    texts = [F.coalesce(F.octet_length(F.col(f"`{c}`")), F.lit(0)).cast("long") for c, kind in df.dtypes if kind == "string"]
    length = sum(texts, F.lit(16 * len(df.columns)).cast("long"))
    rows, size = df.agg(F.count("*"), F.sum(length)).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def bounded_broadcast(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    *,
    rows: int | None = None,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """``df`` with a broadcast hint when its size is proven small enough.

    ``rows`` is a row count already known to the caller; it saves measuring a
    table that is far too large or has few rows.
    """
    if rows is not None and rows > max_rows:
        return df
    few = rows is not None and rows <= UNMEASURED_ROWS
    return F.broadcast(df) if few or within_size(df, max_rows, max_bytes) else df


def lookup_key(
    df: DataFrame,
    keyed: DataFrame,
    on: Sequence[str],
    *,
    how: str = "left",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    rows: int | None = None,
) -> DataFrame:
    """Attach the columns of ``keyed`` to ``df`` by the natural key ``on``."""
    return df.join(bounded_broadcast(keyed, max_rows, rows=rows), list(on), how)


def flatten_lookup(
    df: DataFrame,
    lookup: DataFrame,
    id_col: str,
    *,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    rows: int | None = None,
) -> DataFrame:
    """Replace the foreign key ``id_col`` by the lookup's label columns."""
    side = bounded_broadcast(lookup, max_rows, rows=rows)
    return df.join(side, id_col, "left").drop(id_col)


def swap_dimension_key(
    df: DataFrame,
    dim: DataFrame,
    source_id: str,
    key: str,
    carry: Sequence[str] = (),
    *,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    rows: int | None = None,
) -> DataFrame:
    """Replace a normalized id by the dimension's ``id`` (renamed ``key``)."""
    side = dim.select(F.col("id").alias(key), source_id, *carry)
    side = bounded_broadcast(side, max_rows, rows=rows)
    return df.join(side, source_id, "left").drop(source_id)
