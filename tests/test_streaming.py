"""Streaming jobs on landing files written by the test, with late and
repeated deliveries and restarts between arrivals.  Rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile


from ledgerlens.sources import feeds
from ledgerlens.streaming.interactions import InteractionCounts
from ledgerlens.streaming.transactions import TransactionStream


def _tx(i, cust, amount, ts, status, file, landed):
    return (i, cust, 500 + cust if cust else None, amount, 100.0, ts, status, file, landed)


def _batches():
    d = dt.datetime
    first = [
        _tx(1, 7, 10.0, d(2024, 1, 1, 9), "SUCCESS", "f1", d(2024, 1, 2, 3)),
        _tx(1, 7, 10.0, d(2024, 1, 1, 9), "SUCCESS", "f1", d(2024, 1, 2, 3)),  # exact repeat
        _tx(2, 8, -5.5, d(2024, 1, 1, 10), "FAILED", "f1", d(2024, 1, 2, 3)),
        _tx(3, None, 0.0, d(2024, 1, 1, 11), None, "f1", d(2024, 1, 2, 3)),
    ]
    second = [
        _tx(1, 7, 99.0, d(2024, 1, 1, 9), "SUCCESS", "f2-redelivery", d(2024, 1, 9, 3)),  # late copy, other value
        _tx(4, 7, 1.25, d(2024, 1, 8, 9), "SUCCESS", "f2", d(2024, 1, 9, 3)),
        _tx(5, 8, 2.0, d(2023, 12, 1, 9), "SUCCESS", "f2", d(2024, 1, 9, 3)),  # weeks late
    ]
    return first, second


def test_transaction_stream_keeps_first_copy_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="ledgerlens-stream-")
    schema = feeds.SCHEMAS[feeds.TRANSACTION_FEED]
    job = TransactionStream(spark, f"{root}/state", with_totals=True)
    for i, rows in enumerate(_batches()):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/landing/g{i}")
        job.run(f"{root}/landing/*", f"{root}/ckpt")
    job.run(f"{root}/landing/*", f"{root}/ckpt")  # restart with nothing new
    fact = {r.transaction_id: r for r in job.fact().collect()}
    assert sorted(fact) == [1, 2, 3, 4, 5]
    assert fact[1].transaction_amount == 10.0
    totals = {r.transaction_date: (r.txn_count, r.total_amount) for r in job.daily_totals().collect()}
    assert totals == {
        dt.date(2024, 1, 1): (3, 4.5),
        dt.date(2024, 1, 8): (1, 1.25),
        dt.date(2023, 12, 1): (1, 2.0),
    }


def test_interaction_counts(spark):
    root = tempfile.mkdtemp(prefix="ledgerlens-crm-")
    schema = feeds.SCHEMAS[feeds.INTERACTION_FEED]
    day = dt.date(2024, 5, 1)
    landed = dt.datetime(2024, 5, 2, 3)
    batches = [
        [(1, 7, " Call", day, "a", landed), (1, 7, " Call", day, "a", landed), (2, None, None, day, "a", landed)],
        [(3, 7, "CALL", day, "b", landed), (4, 8, "", day, "b", landed), (5, 9, "call ", day, "b", landed)],
    ]
    job = InteractionCounts(spark, f"{root}/state")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/landing/g{i}")
        job.run(f"{root}/landing/*", f"{root}/ckpt")
    got = {(r.channel): (r.interactions, r.customers) for r in job.result().collect()}
    assert got == {"call": (4, 2), "unknown": (2, 1)}


class _CrashOnce(TransactionStream):
    """Fails once in the middle of a batch: after the fact rows are written,
    before the daily totals are."""

    crashed = False

    def _update_totals(self, added, batch_id):
        if not _CrashOnce.crashed:
            _CrashOnce.crashed = True
            raise RuntimeError("simulated executor loss")
        super()._update_totals(added, batch_id)


def test_transaction_stream_recovers_from_a_crash_mid_batch(spark):
    import pytest

    root = tempfile.mkdtemp(prefix="ledgerlens-crash-")
    schema = feeds.SCHEMAS[feeds.TRANSACTION_FEED]
    first, second = _batches()
    spark.createDataFrame(first, schema).write.parquet(f"{root}/landing/g0")
    job = _CrashOnce(spark, f"{root}/state", with_totals=True)
    with pytest.raises(Exception):
        job.run(f"{root}/landing/*", f"{root}/ckpt")
    job.run(f"{root}/landing/*", f"{root}/ckpt")  # restart: the batch is replayed
    spark.createDataFrame(second, schema).write.parquet(f"{root}/landing/g1")
    job.run(f"{root}/landing/*", f"{root}/ckpt")
    assert job.fact().count() == 5
    totals = {r.transaction_date: (r.txn_count, r.total_amount) for r in job.daily_totals().collect()}
    assert totals[dt.date(2024, 1, 1)] == (3, 4.5)


def test_transactions_of_a_batch_move_once_and_without_text_keys(spark, tmp_path):
    batch = spark.createDataFrame(_batches()[0], feeds.SCHEMAS[feeds.TRANSACTION_FEED])
    rows = TransactionStream(spark, f"{tmp_path}/state").new_rows(batch, 0)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "md5" not in plan
