"""Exact money arithmetic.

Amounts arrive as doubles holding whole cents.  Summing doubles depends on the
order of the rows, so sums are taken over ``decimal`` cents and only the final,
rounded figure is turned back into a double.  Decimal rounding in Spark is
half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def cents(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(CENTS)


def cent_sum(col: str | Column) -> Column:
    """Exact sum of an amount column (an aggregate expression)."""
    return F.sum(cents(col))


def rounded(value: Column, scale: int = 2) -> Column:
    """Round an exact decimal half away from zero and return it as a double."""
    return F.round(value, scale).cast("double")
