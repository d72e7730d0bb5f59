"""Exact money arithmetic on decimals; never floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import types as T


def sales_price_exact(unitprice: Column, quantity: Column) -> Column:
    """unitprice x quantity at full width, decimal(31,2)."""
    return unitprice * quantity.cast(T.DecimalType(10, 0))


def narrow(value: Column, target: T.DecimalType) -> Column:
    """Narrow an exact amount to its stored type; NULL when it overflows."""
    return value.try_cast(target)
