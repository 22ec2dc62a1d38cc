"""The quality report and gate: one row per declared item, clean blocking
items on the real feeds, and a blocking failure on a broken dimension."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import quality
from ledgerlens.plans.warehouse import Warehouse
from ledgerlens.sources.store import publish_table


def test_report_items(spark, small_dir):
    report = quality.quality_report(Warehouse(spark, small_dir)).collect()
    per_check = {}
    for r in report:
        per_check[r.check_name] = per_check.get(r.check_name, 0) + 1
        assert r.passed == (r.violations == 0)
    assert per_check == {
        "check_not_null": 20,
        "check_unique_keys": 7,
        "check_accepted_values": 3,
        "check_fact_relationships": 8,
        "check_mobile_format": 1,
        "check_no_future_dates": 2,
        "check_shared_product_ids": 1,
    }
    blocking = {r.relation for r in report if r.blocking}
    assert blocking == {"dim_customer", "dim_product", "fact_transactions"}
    assert all(r.passed for r in report if r.blocking)
    quality.enforce(quality.quality_report(Warehouse(spark, small_dir)))


def test_gate_blocks_on_duplicate_versions(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    broken = wh.dim_customer.unionByName(wh.dim_customer.where(F.col("customer_id") % 7 == 0))
    wh.use("dim_customer", broken)
    report = quality.quality_report(wh)
    row = report.where("check_name = 'check_unique_keys' AND relation = 'dim_customer'").first()
    assert row.violations > 0 and not row.passed and row.blocking
    with pytest.raises(quality.QualityGateFailed):
        quality.enforce(report)


def test_profile_report(spark, small_dir):
    from ledgerlens.plans import marts

    profile = marts.customer_profiles(Warehouse(spark, small_dir))
    rows = quality.profile_report(profile).collect()
    assert len(rows) == 3 and all(r.passed for r in rows)
    doubled = profile.unionByName(profile)
    with pytest.raises(quality.QualityGateFailed):
        quality.enforce(quality.profile_report(doubled))


def test_report_restricted_to_a_layer(spark, small_dir):
    staging = {"stage_customer", "stage_crm_interactions", "stage_product_enrollments", "stage_transaction_history"}
    rows = quality.quality_report(Warehouse(spark, small_dir), relations=staging).collect()
    future = {(r.relation, r.column_name) for r in rows if r.check_name == "check_no_future_dates"}
    assert future == {("stage_transaction_history", "transaction_date"), ("stage_crm_interactions", "interaction_date")}
    assert {r.relation for r in rows} == staging
    assert len(rows) == 14 + 4 + 2 + 1 + 2


def test_counts_while_writing_equal_a_scan(spark, small_dir, tmp_path):
    wh, relations = Warehouse(spark, small_dir), {"stage_customer", "stage_transaction_history", "fact_interactions"}
    scanned = quality.quality_report(wh, relations=relations)
    counts = quality.WriteCounts(wh.period.as_of)
    for name, layout in (("stage_customer", None), ("fact_interactions", ["interaction_date_pk"])):
        publish_table(getattr(wh, name), f"{tmp_path}/{name}", cluster_by=layout, watch=partial(counts.watch, name))
    assert counts.items("stage_transaction_history") is None
    watched = quality.quality_report(wh, relations=relations, counts=counts)
    assert sorted(map(tuple, watched.collect())) == sorted(map(tuple, scanned.collect()))
    assert any(violations for *_, violations, _ in counts.items("stage_customer"))


def test_transaction_copies_account_for_every_feed_row(spark, data_root):
    import os

    from ledgerlens.plans.facts import duplicate_transaction_copies

    for folder in ("sf0.001", "odd"):
        wh = Warehouse(spark, os.path.join(data_root, folder))
        copies = duplicate_transaction_copies(wh.stg_transactions_with_arrival)
        extra = copies.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
        assert extra + wh.distinct_transactions.count() == wh.stg_transactions_with_arrival.count()
        # no chosen first copy is itself listed as an extra copy of its key
        chosen = wh.distinct_transactions.select("transaction_pk", "landed_at", "source_file")
        listed_once = copies.join(chosen, ["transaction_pk", "landed_at", "source_file"]).where("copies > 0")
        same_rows = wh.stg_transactions_with_arrival.join(chosen, ["transaction_pk", "landed_at", "source_file"])
        assert listed_once.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0] <= same_rows.count()
