"""Delimited files, bronze loads, watermark appends and the history store."""

from __future__ import annotations

import datetime as dt
import tempfile


from ledgerlens.plans import history
from ledgerlens.plans.staging import stage_customer
from ledgerlens.sources import feeds
from ledgerlens.sources.bronze import load_bronze
from ledgerlens.sources.store import VersionedTable, append_since_watermark


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerlens-test-")


def test_bronze_reload_replaces(spark, small_dir):
    target = _scratch()
    first = {r.feed: r.rows_loaded for r in load_bronze(spark, small_dir, target).collect()}
    second = {r.feed: r.rows_loaded for r in load_bronze(spark, small_dir, target).collect()}
    assert first == second
    for name in feeds.FEED_NAMES:
        assert first[name] == feeds.read_feed(spark, small_dir, name).count()


def test_append_since_watermark(spark):
    schema = "id bigint, landed_at timestamp_ntz"
    t = [dt.datetime(2024, 1, d) for d in (1, 2, 3, 4)]
    source = spark.createDataFrame([(1, t[0]), (2, t[1]), (3, t[2]), (3, t[2]), (4, t[3]), (9, t[0])], schema)
    target = _scratch() + "/target"
    spark.createDataFrame([(1, t[0]), (2, t[1])], schema).write.parquet(target)
    added = sorted(tuple(r) for r in append_since_watermark(source, target, "landed_at").collect())
    assert added == [(3, t[2]), (3, t[2]), (4, t[3])]
    assert spark.read.parquet(target).count() == 5
    empty_target = _scratch() + "/empty"
    assert append_since_watermark(source, empty_target, "landed_at").count() == 6


def test_history_store_survives_stop_and_replay(spark, small_dir):
    staged = stage_customer(feeds.read_feed(spark, small_dir, feeds.CUSTOMER_FEED))
    extracts = sorted(r[0] for r in staged.select("extract_date").distinct().collect())
    straight = history.customer_store(spark, _scratch())
    for d in extracts:
        assert straight.apply(history.customer_extract(staged, d), history.run_time(d))
    path = _scratch()
    interrupted = history.customer_store(spark, path)
    for i, d in enumerate(extracts):
        if i == 2:
            interrupted.stage_run(history.customer_extract(staged, d), history.run_time(d))
            interrupted = history.customer_store(spark, path)  # restarted process
            assert len(interrupted.committed()) == 2
        interrupted.apply(history.customer_extract(staged, d), history.run_time(d))
        if i == 2:
            assert not interrupted.apply(history.customer_extract(staged, extracts[1]), history.run_time(extracts[1]))
    a = sorted(map(tuple, straight.read().collect()), key=str)
    b = sorted(map(tuple, interrupted.read().collect()), key=str)
    assert a == b and len(a) > 0


def test_versioned_table_reads_committed_only(spark):
    table = VersionedTable(spark, _scratch(), spark.createDataFrame([], "k int, v int").schema)
    assert table.read().count() == 0
    table.write(spark.createDataFrame([(1, 1)], "k int, v int"), 0)
    spark.createDataFrame([(1, 99)], "k int, v int").write.parquet(f"{table.path}/v=1")  # written, not committed
    assert [tuple(r) for r in table.read().collect()] == [(1, 1)]
    table.write(spark.createDataFrame([(1, 2)], "k int, v int"), 1)
    assert [tuple(r) for r in table.read().collect()] == [(1, 2)]
    assert [tuple(r) for r in table.read(before=1).collect()] == [(1, 1)]


def test_replace_partitions_keeps_other_partitions(spark):
    from ledgerlens.sources.store import replace_partitions

    path = _scratch() + "/backfill"
    d1, d2 = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    replace_partitions(spark.createDataFrame([(d1, 1, 10), (d2, 1, 20)], "as_of_date date, k int, v int"), path, ["as_of_date"])
    table = replace_partitions(spark.createDataFrame([(d2, 1, 21), (d2, 2, 5)], "as_of_date date, k int, v int"), path, ["as_of_date"])
    assert sorted(tuple(r) for r in table.collect()) == [(d1, 1, 10), (d2, 1, 21), (d2, 2, 5)]


def test_history_quarantine_lists_conflicting_keys(spark, small_dir):
    from ledgerlens.plans.rejects import customer_feed_rejects

    raw = feeds.read_feed(spark, small_dir, feeds.CUSTOMER_FEED)
    store = history.customer_store(spark, _scratch())
    history.apply_customer_extracts(store, raw)
    got = {(r.customer_id, r.run_ts.date()) for r in store.quarantine().collect()}
    expected = {
        (r.customer_id, r.extract_date)
        for r in customer_feed_rejects(raw).where("reason = 'conflicting_rows'").collect()
    }
    assert got == expected
