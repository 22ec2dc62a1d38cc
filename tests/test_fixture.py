"""A small hand-worked bank: two extracts, a handful of contacts and
transactions, and the expected model worked out by hand.  All names,
addresses and numbers are made up for the test."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import marts
from ledgerlens.plans.warehouse import Period, Warehouse
from ledgerlens.sources import feeds

B1, B2 = dt.date(2024, 1, 1), dt.date(2024, 3, 1)


def _customers():
    base = [
        (1, " Ana ", "Cruz", " ANA@Example.com ", "+63 917-000-0001", "Female", "1990-01-05", "2020-01-01"),
        (2, "Ben", "Diaz", "ben@example.com", "639170000002", "MALE", "1985-06-01", "2021-02-02"),
        (3, "Cy", "Eng", None, "(0917) 000 0003", "male", "2000-02-29", "2022-03-03"),
        (4, "Di", "Fox", "di@example.com", "n/a", "female", "1970-12-31", "2023-04-04"),
    ]
    rows = [(*r, B1) for r in base]
    for r in base:
        if r[0] == 1:
            rows.append((*r[:3], "ana2@example.com", *r[4:], B2))
        elif r[0] == 3:
            rows.append((*r[:3], "cy@example.com", *r[4:], B2))
        elif r[0] == 2:
            rows.append((*r, B2))
    return rows


def _enrollments():
    b1 = [
        (11, 1, "Credit Card", dt.date(2023, 5, 1), 1000.0),
        (12, 1, "Savings", dt.date(2024, 1, 1), None),
        (21, 2, "Savings", dt.date(2023, 1, 1), None),
        (31, 3, "Credit Card", dt.date(2023, 7, 1), None),
    ]
    rows = [(*r, B1) for r in b1]
    rows += [(11, 1, "Credit Card", dt.date(2023, 5, 1), 1500.5, B2)]
    rows += [(*r, B2) for r in b1 if r[0] in (12, 31)]
    return rows


def _landed(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(3, 0))


def _interactions():
    rows = [(100, 2, "Email", dt.date(2024, 1, 2)), (100, 2, "CHAT", dt.date(2024, 2, 10)), (101, 3, "call", dt.date(2024, 1, 1))]
    return [(*r, f"landing/crm/{r[3]}.csv", _landed(r[3])) for r in rows]


def _transactions():
    rows = [
        (1, 1, 11, 10.25, 10.25, dt.datetime(2024, 1, 1, 23, 59, 59)),
        (2, 1, 11, 100.25, 110.50, dt.datetime(2024, 1, 2, 0, 0, 0)),
        (3, 1, 12, -40.00, 70.50, dt.datetime(2024, 3, 31, 23, 59, 59, 900000)),
        (4, 2, 21, 0.0, 0.0, dt.datetime(2024, 2, 15, 12, 0, 0)),
        (5, 3, 31, 5.0, 5.0, dt.datetime(2024, 4, 1, 0, 0, 0)),
    ]
    return [(*r, "SUCCESS", f"landing/tx/{r[5].date()}.csv", _landed(r[5].date())) for r in rows]


@pytest.fixture(scope="module")
def wh(spark):
    raw = {
        feeds.CUSTOMER_FEED: spark.createDataFrame(_customers(), feeds.SCHEMAS[feeds.CUSTOMER_FEED]),
        feeds.ENROLLMENT_FEED: spark.createDataFrame(_enrollments(), feeds.SCHEMAS[feeds.ENROLLMENT_FEED]),
        feeds.INTERACTION_FEED: spark.createDataFrame(_interactions(), feeds.SCHEMAS[feeds.INTERACTION_FEED]),
        feeds.TRANSACTION_FEED: spark.createDataFrame(_transactions(), feeds.SCHEMAS[feeds.TRANSACTION_FEED]),
    }
    return Warehouse(spark, period=Period(as_of=dt.date(2024, 3, 31)), raw=raw)


def test_staged_mobiles_and_interaction_keys(wh):
    mobiles = {r.customer_id: r.mobile for r in wh.stg_customer.where(F.col("extract_date") == B1).collect()}
    assert mobiles == {1: "09170000001", 2: "09170000002", 3: "09170000003", 4: None}
    keys = sorted(r.interaction_pk for r in wh.stg_crm_interactions.where("interaction_id = 100").collect())
    assert keys == sorted(hashlib.md5(t.encode()).hexdigest() for t in ("100-1", "100-2"))


def test_dimensions(wh):
    dc = wh.dim_customer.collect()
    assert len(dc) == 6 and sum(r.is_current for r in dc) == 4
    assert any(r.customer_id == 4 and r.is_current for r in dc)
    dp = wh.dim_product.collect()
    assert len(dp) == 5 and sum(r.is_current for r in dp) == 3
    assert not any(r.product_id == 21 and r.is_current for r in dp)


def test_enrollment_fact(wh):
    rows = {r.product_id: r for r in wh.fact_product_enrollments.collect()}
    assert set(rows) == {11, 12, 31}
    assert rows[12].product_enrollment_pk is not None
    assert rows[11].product_enrollment_pk is None and rows[31].product_enrollment_pk is None


def test_profile(wh):
    every = {r.customer_id: r for r in marts.customer_profiles(wh, active_only=False).collect()}
    active = {r.customer_id for r in marts.customer_profiles(wh).collect()}
    assert active == {1, 2}
    c1, c2, c3, c4 = every[1], every[2], every[3], every[4]
    assert (c1.is_active90, c1.last_transaction_date, c1.last_interaction_date) == (True, dt.date(2024, 3, 31), None)
    assert (c1.txn_count_90d, c1.txn_amount_90d, c1.total_txn_value_lifetime) == (2, 60.25, 71.0)
    assert (c1.products_held_count, c1.product_types_held, float(c1.total_credit_limit_current)) == (2, "credit card, savings", 1500.5)
    assert c1.email == "ana2@example.com"
    assert (c2.is_active90, c2.last_transaction_date, c2.last_interaction_date) == (True, None, dt.date(2024, 2, 10))
    assert (c2.txn_count_90d, c2.txn_amount_90d, c2.total_txn_value_lifetime) == (0, 0.0, 0.0)
    assert (c2.products_held_count, c2.product_types_held, float(c2.total_credit_limit_current)) == (0, None, 0.0)
    assert (c3.is_active90, c3.total_txn_value_lifetime, c3.products_held_count, c3.product_types_held) == (
        False, 5.0, 1, "credit card",
    )
    assert (c4.is_active90, c4.products_held_count, c4.product_types_held) == (False, 0, None)


def test_profile_changes_one_pass_equals_two_profiles(spark, small_dir):
    from ledgerlens.plans import jobs

    wh = Warehouse(spark, small_dir)
    two = marts.profile_changes(
        marts.customer_profiles(wh, as_of=dt.date(2024, 11, 30)), marts.customer_profiles(wh, as_of=dt.date(2024, 12, 31))
    )
    assert sorted(map(tuple, jobs.customer_360_changes(spark, small_dir).collect())) == sorted(map(tuple, two.collect()))
