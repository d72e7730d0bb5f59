"""Data-quality rules as tagging projections.

A rule is a named boolean column; a row is rejected when any rule is TRUE.
Tagging all reasons into one sorted array first and then filtering on its
size puts every row on exactly one side, which two ``where(p)`` /
``where(~p)`` filters would not do when ``p`` is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REASONS = "reject_reasons"


def reasons(rules: Sequence[tuple[str, Column]]) -> Column:
    """Sorted array of the names of the rules that are TRUE (NULL counts as pass).

    Most rows break no rule; they get an empty array without one being built and sorted.
    """
    flagged = [F.when(cond, F.lit(name)) for name, cond in rules]
    none = F.array().cast(T.ArrayType(T.StringType(), False))
    return F.when(reduce(or_, (cond for _, cond in rules)), F.array_sort(F.array_compact(F.array(*flagged)))).otherwise(none)


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for name in columns:
        cond = cond | F.col(name).isNull()
    return cond


def accepted(df: DataFrame, column: str = REASONS) -> DataFrame:
    return df.where(F.size(column) == 0)


def rejected(df: DataFrame, column: str = REASONS) -> DataFrame:
    return df.where(F.size(column) > 0)


def exclude_rows(df: DataFrame, other: DataFrame, *, null_safe: bool = True) -> DataFrame:
    """Remove every row of ``df`` equal on all columns to some row of ``other``.

    Survivors keep their duplicates; every copy of a matched row goes.  With
    ``null_safe`` NULLs compare equal, so rows holding NULLs can be removed.
    """
    left = df.alias("_l")
    right = other.select(*df.columns).alias("_r")
    cond = None
    for c in df.columns:
        lc, rc = F.col(f"_l.{c}"), F.col(f"_r.{c}")
        term = lc.eqNullSafe(rc) if null_safe else lc == rc
        cond = term if cond is None else cond & term
    return left.join(right, cond, "left_anti").select(*[F.col(f"_l.{c}") for c in df.columns])
