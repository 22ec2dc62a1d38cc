"""Date and time expressions.

Timestamps in the feeds carry no time zone (``timestamp_ntz``); every
expression here keeps them that way, so results never depend on the session
time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar covered by the date dimension: first day included, last excluded.
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2099, 12, 31)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_date(col: str | Column) -> Column:
    """Parse text written exactly as yyyy-MM-dd (after trimming spaces).

    Other layouts, impossible dates and empty text give NULL instead of an
    error, so one bad row never fails a load.
    """
    text = F.trim(_c(col))
    return F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )


def is_bad_date(col: str | Column) -> Column:
    """True for text that is present but not a real yyyy-MM-dd date."""
    text = F.trim(_c(col))
    return (text != "") & strict_date(col).isNull()


def date_lit(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal; dates mean midnight."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def midnight(col: str | Column) -> Column:
    """A date as ``timestamp_ntz`` at 00:00:00."""
    return _c(col).cast("timestamp_ntz")


def to_second(col: str | Column) -> Column:
    """Cut a ``timestamp_ntz`` down to the whole second."""
    ts = _c(col)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)
    )


def date_key(
    col: str | Column,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
) -> Column:
    """yyyyMMdd number of a date inside the calendar ``[start, end)``, else NULL.

    Equal to a left lookup into the date dimension, without the join.
    """
    d = _c(col).cast("date")
    key = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")
    return F.when((d >= date_lit(start)) & (d < date_lit(end)), key)


def key_to_date(col: str | Column) -> Column:
    """The date of a yyyyMMdd key."""
    k = _c(col)
    return F.make_date(
        (k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int")
    )


def window_bounds(as_of: dt.date | str, days: int) -> tuple[dt.date, dt.date]:
    """Trailing window of ``days`` days ending on ``as_of``, both ends included."""
    end = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return end - dt.timedelta(days=days - 1), end


def key_of(value: dt.date) -> int:
    return value.year * 10000 + value.month * 100 + value.day


def split_timestamp(ts_col: str | Column) -> tuple[Column, Column]:
    """Calendar date and 'HH:mm:ss' time-of-day label of a timestamp."""
    ts = _c(ts_col)
    return F.to_date(ts), F.date_format(ts, "HH:mm:ss")
