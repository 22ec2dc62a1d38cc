"""Text cleansing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed(col: str | Column) -> Column:
    """Remove the space character at both ends (tabs and inner spaces stay)."""
    return F.trim(_c(col))


def trimmed_lower(col: str | Column) -> Column:
    """Trim spaces, then lower-case (Unicode-aware)."""
    return F.lower(F.trim(_c(col)))


def trimmed_upper(col: str | Column) -> Column:
    """Trim spaces, then upper-case (Unicode-aware)."""
    return F.upper(F.trim(_c(col)))


def blank_to_null(col: str | Column) -> Column:
    """NULL for values that are empty or spaces only."""
    c = _c(col)
    return F.when(F.trim(c) != "", c)


def normalize_phone(col: str | Column, country: str = "63", trunk: str = "0") -> Column:
    """Local form of a phone number.

    Every character other than digits and '+' is removed and an empty result
    becomes NULL.  A leading '+<country>' or '<country>' is replaced by the
    trunk prefix; anything else (numbers already local, numbers without a
    trunk prefix, foreign numbers) is kept as it is.
    """
    digits = F.nullif(F.regexp_replace(_c(col), r"[^0-9+]", ""), F.lit(""))
    return F.regexp_replace(digits, rf"^\+?{country}", trunk)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col
