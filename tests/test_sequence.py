"""Sequence operators against brute-force windows on rows built here,
including a hot key, NULLs and exact repeats."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.operators.sequence import keep_first, numbered_occurrences, previous_in_sequence


def _rows(seed: int = 3):
    rnd = random.Random(seed)
    rows = []
    for _ in range(400):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 30)  # key 1 is hot
        day = rnd.choice([None, dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 2, 1)])
        rows.append((key, day, rnd.choice([None, 5, 6]), rnd.choice([None, "a", "b"])))
    return rows


def test_numbered_occurrences_matches_row_number(spark):
    df = spark.createDataFrame(_rows(), "k bigint, d date, c bigint, t string")
    order = ["d", "c", "t"]
    got = [tuple(r) for r in numbered_occurrences(df, "k", order).collect()]
    w = Window.partitionBy("k").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    expected = [tuple(r) for r in df.withColumn("occurrence", F.row_number().over(w)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_previous_in_sequence_matches_lag(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(300):
        acct = 1 if rnd.random() < 0.5 else rnd.randint(2, 6)
        ts = dt.datetime(2024, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 20))
        rows.append((acct, ts, i, float(rnd.randint(0, 100))))
    df = spark.createDataFrame(rows, "a bigint, ts timestamp_ntz, id bigint, bal double")
    got = previous_in_sequence(df, "a", ["ts", "id"], F.to_date("ts"), ["bal"])
    w = Window.partitionBy("a").orderBy("ts", "id")
    brute = df.withColumn("prev_bal", F.lag("bal").over(w))
    assert sorted(map(tuple, got.select("a", "id", "prev_bal").collect()), key=str) == sorted(
        map(tuple, brute.select("a", "id", "prev_bal").collect()), key=str
    )


def test_keep_first_prefers_earliest_then_complete(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        ("k1", t2, "f0", 1, 5.0),
        ("k1", t1, "f2", 2, 6.0),
        ("k1", t1, "f1", None, 7.0),
        ("k1", t1, "f1", 3, 8.0),  # ties with the row above on arrival; has a value
        ("k2", t1, "f1", 4, None),
    ]
    df = spark.createDataFrame(rows, "k string, landed timestamp_ntz, file string, c bigint, x double")
    got = {r.k: tuple(r) for r in keep_first(df, "k", ["landed", "file"]).collect()}
    assert got == {"k1": ("k1", t1, "f1", 3, 8.0), "k2": ("k2", t1, "f1", 4, None)}


def test_connected_components_against_brute_force(spark):
    import tempfile

    from ledgerlens.operators.graph import connected_components, star_edges

    # made-up customers sharing contact values: one big household, chains and singletons
    rows = [(i, "shared@x" if i % 3 == 0 else None, f"09{i // 2}" if i % 5 else None) for i in range(1, 61)]
    members = spark.createDataFrame(rows, "id bigint, email string, mobile string")
    edges = star_edges(members.select("id", F.col("email").alias("v")), "id", "v").unionByName(
        star_edges(members.select("id", F.col("mobile").alias("v")), "id", "v")
    )
    got = {r.id: r.component for r in connected_components(members, edges, tempfile.mkdtemp(), node="id").collect()}
    # brute force: union-find over all pairs sharing a value
    parent = {i: i for i, _, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, ea, ma in rows:
        for b, eb, mb in rows:
            if a < b and ((ea and ea == eb) or (ma and ma == mb)):
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    expected = {i: min(j for j in parent if find(j) == find(i)) for i in parent}
    assert got == expected


def test_long_chain_is_one_component_in_few_rounds(spark):
    import os
    import tempfile

    from ledgerlens.operators.graph import connected_components

    size, work = 1000, tempfile.mkdtemp()
    order = [(i * 389) % size for i in range(size)]
    edges = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "src long, dst long")
    found = connected_components(spark.range(size + 1), edges, work).collect()
    assert {r.component for r in found if r.id < size} == {0}
    assert [r.component for r in found if r.id == size] == [size]
    assert len(os.listdir(work)) <= 20
