"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_key, is_bad_date, strict_date, to_second
from ledgerlens.functions.keys import NULL_TOKEN, event_key, second_of_day_key, surrogate_key
from ledgerlens.functions.money import cent_sum, rounded
from ledgerlens.functions.text import normalize_phone, trimmed, trimmed_lower


def test_normalize_phone(spark):
    cases = [
        ("+63 917-000-0001", "09170000001"),
        ("639170000002", "09170000002"),
        ("(0917) 000 0003", "09170000003"),
        ("+639170000004", "09170000004"),
        ("09170000005", "09170000005"),
        ("9170000006", "9170000006"),
        ("+1 555 010 0000", "+15550100000"),
        ("n/a", None),
        ("", None),
        ("   ", None),
        (None, None),
        ("+63 917 000 0007 ext. 12", "0917000000712"),
    ]
    df = spark.createDataFrame(cases, "raw string, expected string")
    got = df.select(normalize_phone("raw").alias("m"), "expected").collect()
    assert [(r.m, r.expected) for r in got] == [(e, e) for _, e in cases]


def test_trim_keeps_tabs_and_inner_spaces(spark):
    df = spark.createDataFrame([("  Ana  Maria \t ",), (" ÉLODIE ",), (None,)], "s string")
    rows = df.select(trimmed("s").alias("t"), trimmed_lower("s").alias("l")).collect()
    assert rows[0].t == "Ana  Maria \t"
    assert rows[1].l == "élodie"
    assert rows[2].t is None


def test_strict_date(spark):
    cases = [
        ("1990-01-05", dt.date(1990, 1, 5), False),
        (" 1990-01-05 ", dt.date(1990, 1, 5), False),
        ("2000-02-29", dt.date(2000, 2, 29), False),
        ("1990-02-30", None, True),
        ("31/12/1970", None, True),
        ("2021/11/05", None, True),
        ("1990-1-5", None, True),
        ("", None, False),
        ("  ", None, False),
        (None, None, False),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select(strict_date("s").alias("d"), F.coalesce(is_bad_date("s"), F.lit(False)).alias("bad")).collect()
    assert [(r.d, r.bad) for r in got] == [(c[1], c[2]) for c in cases]


def _md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_surrogate_key_null_token(spark):
    df = spark.createDataFrame([(11, 1, " Credit Card"), (11, None, "x")], "a bigint, b bigint, c string")
    got = [r.k for r in df.select(surrogate_key("a", "b", "c").alias("k")).collect()]
    assert got == [_md5("11-1- Credit Card"), _md5(f"11-{NULL_TOKEN}-x")]


def test_event_key_and_time_key(spark):
    df = spark.createDataFrame(
        [(7, dt.datetime(2024, 3, 31, 23, 59, 59, 900000))], "id bigint, ts timestamp_ntz"
    )
    row = df.select(
        event_key("id", "ts").alias("k"),
        second_of_day_key("ts").alias("t"),
        to_second("ts").alias("s"),
        date_key(F.to_date("ts")).alias("d"),
    ).first()
    assert row.k == _md5("7-20240331235959")
    assert row.t == _md5(str(23 * 3600 + 59 * 60 + 59))
    assert row.s == dt.datetime(2024, 3, 31, 23, 59, 59)
    assert row.d == 20240331


def test_date_key_outside_calendar(spark):
    df = spark.createDataFrame(
        [(dt.date(2009, 12, 31),), (dt.date(2010, 1, 1),), (dt.date(2099, 12, 30),), (dt.date(2099, 12, 31),), (None,)],
        "d date",
    )
    assert [r.k for r in df.select(date_key("d").alias("k")).collect()] == [None, 20100101, 20991230, None, None]


def test_cent_sums_round_half_away_from_zero(spark):
    df = spark.createDataFrame([("a", 0.125), ("a", 0.0), ("b", -2.5), ("c", 1.005)], "g string, x double")
    got = {
        r.g: (r.s2, r.s0)
        for r in df.groupBy("g").agg(rounded(cent_sum("x"), 2).alias("s2"), rounded(cent_sum("x"), 0).alias("s0")).collect()
    }
    assert got["b"] == (-2.5, -3.0)
    assert got["c"] == (1.01, 1.0)


def test_cast_columns_strict_and_lenient(spark):
    import pytest

    from ledgerlens.operators.casting import cast_columns

    df = spark.createDataFrame([("1", "2024-01-05", "7.5"), ("x", "2024-02-30", None)], "id string, d string, limit string")
    lenient = cast_columns(df, {"id": "bigint", "d": "date", "limit": "double"}, {"limit": "credit_limit"}, strict=False)
    assert lenient.columns == ["id", "d", "credit_limit"]
    assert [tuple(r) for r in lenient.collect()] == [(1, dt.date(2024, 1, 5), 7.5), (None, None, None)]
    with pytest.raises(Exception):
        cast_columns(df, {"id": "bigint"}).collect()
