"""The latest valid version of each event's key, against the join that compares them all."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerlens.operators.asof import as_of_join, latest_version
from tests.frames import normalize

START = dt.datetime(2024, 1, 1)


def test_equals_the_join_with_every_version(spark):
    # Made-up versions with gaps between them, and events at their very ends.
    chance = random.Random(2)
    versions, moments = [], []
    for key in range(6):
        time = START
        for number in range(30):
            time += dt.timedelta(hours=chance.choice([0, 0, 1, 30]))
            end = time + dt.timedelta(hours=chance.choice([1, 5, 200]))
            versions.append((key, number, time, end if number < 29 or key % 2 else None))
            moments += [time, end]
            time = end
    events = [(i, chance.choice([*range(8), None]), chance.choice([*moments, None])) for i in range(900)]
    events = spark.createDataFrame(events, "id int, key int, at timestamp_ntz").union(spark.sql("SELECT 900, 1, timestamp_ntz'2020-01-01'"))
    versions = spark.createDataFrame(versions, "key int, number int, valid_from timestamp_ntz, valid_to timestamp_ntz")
    found = latest_version(events, versions, "key", "at").select("id", "version.number")
    expected = as_of_join(events, versions, "key", "at").select("id", "number")
    assert normalize(map(tuple, found.collect())) == normalize(map(tuple, expected.collect()))


def test_many_versions_of_a_busy_key(spark):
    minute = F.expr("INTERVAL 1 MINUTE")
    start = F.lit(START).cast("timestamp_ntz")
    versions = spark.range(10_000).select(
        F.lit(1).alias("key"), (start + minute * F.col("id") * 50).alias("valid_from"), (start + minute * (F.col("id") + 1) * 50).alias("valid_to"), "id"
    )
    events = spark.range(1_000_000).select(F.lit(1).alias("key"), (start + minute * (F.col("id") % 500_000)).alias("at"), (F.col("id") % 500_000).alias("minute"))
    wrong = latest_version(events, versions, "key", "at").where(~F.col("version.id").eqNullSafe(F.floor(F.col("minute") / 50)))
    assert wrong.isEmpty()
