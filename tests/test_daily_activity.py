"""Daily activity: any split into runs gives the same table, and any window the profile's figures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.plans import bucketed, marts
from ledgerlens.plans.daily_activity import DailyActivity
from ledgerlens.plans.warehouse import Warehouse
from ledgerlens.sources import feeds
from tests.frames import normalize


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


def test_windows_and_runs_add_up(spark, small_dir, tmp_path):
    raw = [feeds.read_feed(spark, small_dir, name) for name in (feeds.TRANSACTION_FEED, feeds.INTERACTION_FEED)]
    once, split = DailyActivity(spark, f"{tmp_path}/once"), DailyActivity(spark, f"{tmp_path}/split")
    once.update(*raw)
    for until in (dt.datetime(2023, 9, 9, 12), dt.datetime(2024, 6, 1)):
        assert split.update(*raw, until=until)
        assert not split.update(*raw, until=until)
    # A run that wrote its folders and stopped.
    for name in ("sums", "keys"):
        spark.read.parquet(f"{tmp_path}/once/{name}").drop("run").write.parquet(f"{tmp_path}/split/{name}/run=3")
    assert split.update(*raw) and not split.update(*raw)
    assert _rows(split.days()) == _rows(once.days())

    wh = Warehouse(spark, small_dir)
    for as_of in (dt.date(2024, 12, 31), dt.date(2024, 12, 30), dt.date(2023, 5, 1)):
        profiles = marts.customer_profiles(wh, as_of=as_of)
        figures = ["customer_id", "txn_count_90d", "txn_amount_90d", "last_transaction_date", "last_interaction_date"]
        current = profiles.select("customer_id")
        assert _rows(split.window(as_of).join(current, "customer_id").select(figures)) == _rows(profiles.select(figures))


def test_stored_profiles_need_no_shuffle(spark, small_dir, tmp_path):
    wh, activity = Warehouse(spark, small_dir), DailyActivity(spark, f"{tmp_path}/activity")
    activity.update(wh.raw(feeds.TRANSACTION_FEED), wh.raw(feeds.INTERACTION_FEED))
    for _ in range(2):
        bucketed.store_profile_tables(wh, activity, f"{tmp_path}/tables", database="trial", buckets=4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for as_of in (dt.date(2024, 12, 31), dt.date(2024, 3, 5)):
            found = bucketed.profiles_at(spark, as_of, database="trial")
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "Exchange" not in plan
            assert _rows(found) == _rows(marts.customer_profiles(wh, as_of=as_of, active_only=False))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_late_copies_and_zero_amounts(spark, tmp_path):
    def feed(name, rows):
        return spark.createDataFrame(rows, feeds.SCHEMAS[name])

    day, landed = dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 1, 6)
    # Made-up deliveries: a zero amount that a later copy changes, a missing customer, and a tie.
    first = [(1, 7, 5, 0.0, None, day, None, "a", landed), (2, None, 5, 3.0, None, day, None, "a", landed)]
    first += [(3, customer, 5, amount, None, day, None, "a", landed) for customer, amount in ((None, 2.0), (8, 2.0), (9, 2.5))]
    late = [(i, 7, 5, 9.0, None, day, None, "b", landed + dt.timedelta(days=3)) for i in (1, 2, 3, 4)]
    contacts = feed(feeds.INTERACTION_FEED, [(1, 7, "call", day.date(), "a", landed)] * 2)
    table = DailyActivity(spark, str(tmp_path))
    table.update(feed(feeds.TRANSACTION_FEED, first), contacts)
    table.update(feed(feeds.TRANSACTION_FEED, first + late), contacts)
    assert _rows(table.days()) == [(7, day.date(), 1, 9.0, 2), (8, day.date(), 1, 2.0, 0)]
    assert table.window(day.date()).where(F.col("txn_count_90d") > 0).count() == 2
    assert table.window(dt.date(2025, 1, 1)).count() == 0


def test_nothing_has_landed(spark, tmp_path):
    empty = [spark.createDataFrame([], feeds.SCHEMAS[name]) for name in (feeds.TRANSACTION_FEED, feeds.INTERACTION_FEED)]
    table = DailyActivity(spark, str(tmp_path))
    table.update(*empty)
    assert table.days().count() == 0
