"""Merged customer records and model assertions on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from types import SimpleNamespace

from ledgerlens.plans import activity, jobs
from ledgerlens.plans.warehouse import Warehouse

SCHEMA = """customer_id long, first_name string, last_name string, email string, mobile string, gender string,
    date_of_birth date, signup_date date, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"""


def test_golden_record_fills_gaps_from_older_registrations(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    born, joined = dt.date(1990, 5, 4), dt.date(2020, 1, 1)
    # Made-up customers.
    rows = [
        (1, "Ada", "Old", "a@x", "01", None, born, joined, old, None, True),
        (2, "", "New", None, "02", None, None, dt.date(2023, 1, 1), new, None, True),
        (3, "Eve", "Tie", "b@x", None, "", None, None, new, None, True),
        (4, "Own", "", None, None, None, None, None, old, None, True),
    ]
    wh = SimpleNamespace(dim_customer=spark.createDataFrame(rows, SCHEMA))
    links = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 4)], "customer_id long, unified_id long")
    found = {r.unified_id: tuple(r)[1:] for r in activity.golden_customer_record(wh, links).collect()}
    assert found == {
        1: ("Eve", "New", "b@x", "02", None, born, joined, 3),
        4: ("Own", None, None, None, None, None, None, 1),
    }


def test_golden_records_cover_every_current_customer(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    records = jobs.golden_customer_record(spark, folder)
    members = sum(r.customer_count for r in records.collect())
    assert members == jobs.dim_customer(spark, folder).where("is_current").count()


def test_assertions_list_every_item_once(spark, data_root):
    found = jobs.check_model_assertions(spark, os.path.join(data_root, "odd")).collect()
    assert len({(r.assertion, r.relation, r.column_name) for r in found}) == len(found) == 29  # 17 not null, 7 unique, 4 accepted, 1 relationship
    assert all(r.passed == (r.violations == 0) for r in found)


def test_timeline_of_one_customer_is_numbered_day_by_day(spark, data_root):
    wh = Warehouse(spark, os.path.join(data_root, "sf0.001"))
    timeline = activity.customer_timeline(wh)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        plan = timeline._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # The rows that are numbered were spread by customer and day, not by customer alone.
    moved = next(line for line in plan[plan.index("row_number()") :].splitlines() if "Exchange hashpartitioning" in line)
    assert "_day" in moved
