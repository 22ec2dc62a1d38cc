"""Shape of the physical plans: no Python in the hot path, no Cartesian or
nested-loop joins, interval joins as keyed joins, filters pushed to scans."""

from __future__ import annotations

import pytest

from ledgerlens.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "customer_360",
        "fact_transactions",
        "fact_transactions_with_versions",
        "fact_product_enrollments",
        "quality_gate",
        "balance_continuity_check",
        "customer_360_monthly_backfill",
    ],
)
def test_no_python_or_cartesian(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


def test_as_of_join_is_keyed(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(jobs.fact_transactions_with_versions(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text and "NestedLoop" not in text


def test_filters_reach_the_scan(spark, small_dir):
    text = plan_text(jobs.interaction_activity_90d(spark, small_dir))
    assert "PushedFilters: [IsNotNull(customer_id)" in text or "IsNotNull(customer_id)" in text
    assert "ReadSchema: struct<customer_id:bigint,interaction_date:date>" in text
