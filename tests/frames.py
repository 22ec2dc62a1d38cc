"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from ledgerlens.plans.reference_sql import FEED_TABLES, reference_sql


def duckdb_rows(feed_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{feed_dir}/{t}.parquet')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, feed_dir: str, name: str, ignore: tuple[str, ...] = ()):
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(feed_dir, name)
    assert s_cols == d_cols, (s_cols, d_cols)
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    s = normalize([tuple(r[i] for i in keep) for r in s_rows])
    d = normalize([tuple(r[i] for i in keep) for r in d_rows])
    if s != d:
        s_set, d_set = set(s), set(d)
        only_s = [r for r in s if r not in d_set][:5]
        only_d = [r for r in d if r not in s_set][:5]
        raise AssertionError(
            f"{name}: {len(s)} spark rows vs {len(d)} duckdb rows\nonly spark: {only_s}\nonly duckdb: {only_d}"
        )
