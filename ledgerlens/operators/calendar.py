"""Generated calendar dimensions.

Both tables have a fixed size that does not grow with the data (about 33
thousand days and 86,400 seconds), which is what makes broadcasting them safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import CALENDAR_END, CALENDAR_START, date_lit

SECONDS_PER_DAY = 86_400


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day in ``[start, end)``."""
    days = (end - start).days
    return spark.range(days).select(F.date_add(date_lit(start), F.col("id").cast("int")).alias("date"))


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Date dimension: yyyyMMdd key, calendar parts, ISO week, Sunday = 1."""
    d = F.col("date")
    return date_spine(spark, start, end).select(
        d,
        F.date_format(d, "yyyyMMdd").cast("bigint").alias("date_pk"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.last_day(d).alias("month_end_date"),
        F.trunc(d, "MM").alias("month_start_date"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """Time-of-day dimension: one row per second, keyed by MD5 of the second."""
    s = F.col("id")
    hour = F.floor(s / 3600)
    minute = F.floor((s % 3600) / 60)
    second = (s % 60).cast("int")
    label = F.concat_ws(
        ":",
        F.lpad(hour.cast("string"), 2, "0"),
        F.lpad(minute.cast("string"), 2, "0"),
        F.lpad(second.cast("string"), 2, "0"),
    )
    return spark.range(SECONDS_PER_DAY).select(
        F.md5(s.cast("string")).alias("time_pk"),
        s.cast("int").alias("second_of_day"),
        hour.alias("hour"),
        minute.alias("minute"),
        second.alias("second"),
        label.alias("time_label"),
    )
