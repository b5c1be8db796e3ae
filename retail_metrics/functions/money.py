"""Exact money arithmetic on decimal columns.

Amounts are summed in decimal, never in floating point, so totals do not
depend on row order or partitioning. Results are widened to the 38-digit
decimals the published tables declare.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(38,2)"
AMOUNT6 = "decimal(38,6)"
AMOUNT4 = "decimal(38,4)"


def gross_amount(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """quantity * unit_price, exact; null when a factor is null."""
    return (F.col(quantity) * F.col(unit_price)).cast(AMOUNT)


def discount_amount(
    quantity: str = "quantity", unit_price: str = "unit_price", discount: str = "discount"
) -> Column:
    """quantity * unit_price * discount, exact."""
    return (F.col(quantity) * F.col(unit_price) * F.col(discount)).cast(AMOUNT6)


def net_amount(
    quantity: str = "quantity", unit_price: str = "unit_price", discount: str = "discount"
) -> Column:
    """quantity * unit_price * (1 - discount), exact."""
    return (F.col(quantity) * F.col(unit_price) * (F.lit(1) - F.col(discount))).cast(AMOUNT6)


def sum0(c: Column | str, dtype: str) -> Column:
    """Sum skipping nulls, 0 for an empty or all-null group, cast to ``dtype``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
