"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written in place of a NULL key part.  It is the token the bank's
# existing warehouse keys use, so keys built here agree with keys built there.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: str | Column, null_token: str = NULL_TOKEN) -> Column:
    """Lower-case hex MD5 of the parts cast to text and joined by '-'.

    A NULL part is written as ``null_token``; without it ``concat_ws`` would
    silently skip the part and two different tuples could share a key.
    """
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(null_token))
        for c in cols
    ]
    return F.md5(F.concat_ws("-", *parts))


def event_key(id_col: str | Column, ts_col: str | Column) -> Column:
    """Key of an event: its id with its time cut to the second (yyyyMMddHHmmss).

    The same id at the same second always gets the same key, so repeated and
    redelivered copies of an event collide on purpose.
    """
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return surrogate_key(id_col, F.date_format(ts, "yyyyMMddHHmmss"))


def second_of_day_key(ts_col: str | Column) -> Column:
    """Key of the time-of-day dimension for a timestamp: MD5 of its second of day."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    second = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.md5(second.cast("string"))
