"""Churn scores and value segments: held-out accuracy, coverage, stability."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators.history import current_versions
from ledgerlens.plans import scoring
from ledgerlens.plans.warehouse import Warehouse


def test_churn_model_beats_chance_on_held_out_customers(spark, medium_dir):
    _, auc = scoring.churn_model(Warehouse(spark, medium_dir))
    assert auc > 0.7


def test_scores_and_segments_cover_current_customers(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    current = {r.customer_id for r in current_versions(wh.dim_customer).select("customer_id").collect()}
    scores = scoring.churn_risk_scores(wh)
    rows = scores.collect()
    assert {r.customer_id for r in rows} == current and len(rows) == len(current)
    assert all(0.0 <= r.churn_risk <= 1.0 for r in rows)
    first = {r.customer_id: r.segment for r in scoring.value_segments(wh).collect()}
    again = {r.customer_id: r.segment for r in scoring.value_segments(wh).collect()}
    assert set(first) == current and first == again
    assert set(first.values()) <= {1, 2, 3, 4}


def test_labels_follow_later_activity(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    import datetime as dt

    at = dt.date(2024, 10, 2)
    labels = scoring.inactive_after(wh, at)
    active_later = (
        wh.fact_transactions.where(F.col("transaction_date_pk").between(20241003, 20241231) & (F.col("transaction_amount") != 0))
        .select("customer_id")
        .union(wh.fact_interactions.where(F.col("interaction_date_pk").between(20241003, 20241231)).select("customer_id"))
    )
    later = {r.customer_id for r in active_later.collect()}
    for r in labels.collect():
        assert r.label == (0.0 if r.customer_id in later else 1.0)
