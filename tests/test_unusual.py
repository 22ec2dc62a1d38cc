"""Unusual transactions at the ends of their window, and portfolio figures that add up."""

from __future__ import annotations

import datetime as dt

from ledgerlens.plans import jobs, unusual

SCHEMA = """transaction_pk string, landed_at timestamp_ntz, source_file string, transaction_amount double,
    product_id long, transaction_ts timestamp_ntz"""
NOON = dt.datetime(2024, 6, 1, 12)


def found(spark, rows):
    """Made-up transactions as (account, seconds before noon, amount)."""
    table = [(str(i), NOON, "f", amount, account, NOON - dt.timedelta(seconds=ago)) for i, (account, ago, amount) in enumerate(rows)]
    return {(r.product_id, r.past_count, r.past_mean) for r in unusual.unusual_transactions(spark.createDataFrame(table, SCHEMA)).collect()}


def test_window_ends_count(spark):
    quarter = 90 * 86400
    at_ends = [quarter, quarter - 1, quarter - 50_000, 86400, 50_000, 43_200, 10, 5, 2, 1]
    rows = [(1, ago, -2.0) for ago in at_ends] + [(1, 0, 20.01), (1, 0, -20.0)]  # ten times the mean is not enough
    rows += [(2, ago, 2.0) for ago in [quarter + 1, *at_ends[1:]]] + [(2, 0, 500.0)]  # one is too old
    rows += [(3, ago, 2.0) for ago in [0, *at_ends[1:]]] + [(3, 0, 500.0)]  # one is not earlier
    rows += [(None, ago, 2.0) for ago in at_ends] + [(None, 0, 500.0)]
    assert found(spark, rows) == {(1, 10, 2.0)}


def test_portfolio_periods_follow_from_each_other(spark, medium_dir):
    rows = jobs.product_portfolio_movement(spark, medium_dir).collect()
    closing = {(r.extract_date, r.product_type): r.closing_count for r in rows}
    dates = sorted({r.extract_date for r in rows})
    for r in rows:
        assert r.opening_count + r.opened + r.moved_in - r.closed - r.moved_out == r.closing_count
        if r.extract_date != dates[0]:
            assert r.opening_count == closing.get((dates[dates.index(r.extract_date) - 1], r.product_type), 0)
