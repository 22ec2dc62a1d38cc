"""Aggregate and predicate expressions shared by the metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nonzero(col: str | Column) -> Column:
    """True for amounts that are present and not zero (negatives count)."""
    c = _c(col)
    return c.isNotNull() & (c != 0)


def any_positive(*counts: str | Column) -> Column:
    """True when any of the counts is above zero; NULL counts as zero, so the
    result is never NULL."""
    cond = F.lit(False)
    for c in counts:
        cond = cond | (F.coalesce(_c(c), F.lit(0)) > 0)
    return cond


def distinct_list(col: str | Column, sep: str = ", ") -> Column:
    """Distinct non-NULL values, sorted, as one string ('' when none)."""
    return F.concat_ws(sep, F.sort_array(F.collect_set(_c(col))))


def conditional_sum(value: str | Column, condition: Column) -> Column:
    """Sum of ``value`` where ``condition`` holds, a NULL value counting as 0."""
    return F.sum(F.when(condition, F.coalesce(_c(value), F.lit(0))).otherwise(F.lit(0)))
