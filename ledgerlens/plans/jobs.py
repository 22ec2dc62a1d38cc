"""Jobs: each takes a Spark session and the folder holding the four feeds
and returns the DataFrame of one published relation or report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import activity, assertions, bucketed, facts, history, marts, pipeline, portfolio, quality, rejects, reports, scoring, unusual
from ledgerlens.plans.daily_activity import DailyActivity
from ledgerlens.plans.warehouse import Warehouse
from ledgerlens.session import fresh_dir, storage_root
from ledgerlens.sources import feeds
from ledgerlens.sources.bronze import load_bronze
from ledgerlens.sources.publishing import Build
from ledgerlens.sources.store import replace_partitions


def _published(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Write a relation as a table of its own and point its published name to it."""
    build = Build(df.sparkSession, f"{storage_root(df.sparkSession)}/ledgerlens/published")
    written = build.write(df, layer, name)
    build.publish()
    return written


def stage_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Typed, cleaned customer rows; rows with unreadable dates also go to quarantine."""
    customer_feed_rejects(spark, feed_dir)
    return Warehouse(spark, feed_dir).stg_customer


def stage_crm_interactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return Warehouse(spark, feed_dir).stg_crm_interactions


def stage_product_enrollments(spark: SparkSession, feed_dir: str) -> DataFrame:
    return Warehouse(spark, feed_dir).stg_product_enrollments


def stage_transaction_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    return Warehouse(spark, feed_dir).stg_transaction_history


def dim_customer(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _published(Warehouse(spark, feed_dir).dim_customer, "silver", "dim_customer")


def dim_product(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _published(Warehouse(spark, feed_dir).dim_product, "silver", "dim_product")


def dim_interactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _published(Warehouse(spark, feed_dir).dim_interactions, "silver", "dim_interactions")


def fact_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One row per transaction; further copies of a repeated key go to quarantine."""
    wh = Warehouse(spark, feed_dir)
    copies = facts.duplicate_transaction_copies(wh.stg_transactions_with_arrival)
    _published(copies, "quarantine", "transaction_copies")
    return _published(wh.fact_transactions, "silver", "fact_transactions")


def fact_interactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _published(Warehouse(spark, feed_dir).fact_interactions, "silver", "fact_interactions")


def fact_product_enrollments(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _published(Warehouse(spark, feed_dir).fact_product_enrollments, "silver", "fact_product_enrollments")


def customer_360(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _published(marts.customer_profiles(Warehouse(spark, feed_dir), active_only=True), "gold", "customer_360")


def customer_360_all_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return marts.customer_profiles(Warehouse(spark, feed_dir), active_only=False)


def monthly_transaction_summary(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.monthly_transaction_summary(Warehouse(spark, feed_dir))


def hourly_transaction_profile(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.hourly_transaction_profile(Warehouse(spark, feed_dir))


def weekday_activity(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.weekday_activity(Warehouse(spark, feed_dir))


def interaction_type_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.interaction_type_monthly(Warehouse(spark, feed_dir))


def current_product_mix(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.current_product_mix(Warehouse(spark, feed_dir))


def value_by_product_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.value_by_product_type(Warehouse(spark, feed_dir))


def signup_cohort_activity(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.signup_cohort_activity(Warehouse(spark, feed_dir))


def dormant_product_holders(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.dormant_product_holders(Warehouse(spark, feed_dir))


def top_customers_lifetime_value(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.top_customers_lifetime_value(Warehouse(spark, feed_dir))


def latest_account_balance(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.latest_account_balance(Warehouse(spark, feed_dir))


def balance_continuity_check(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.balance_continuity_check(Warehouse(spark, feed_dir))


def customer_as_of(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.customer_as_of(Warehouse(spark, feed_dir))


def customer_attribute_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.customer_attribute_changes(Warehouse(spark, feed_dir))


def credit_limit_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.credit_limit_changes(Warehouse(spark, feed_dir))


def check_enrollment_key_rewrites(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.check_enrollment_key_rewrites(Warehouse(spark, feed_dir))


def returning_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.returning_customers(Warehouse(spark, feed_dir))


def unified_customer_key(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.unified_customer_key(Warehouse(spark, feed_dir))


def customer_identity_resolution(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.customer_identity_resolution(Warehouse(spark, feed_dir))


def duplicate_deliveries(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.duplicate_deliveries(Warehouse(spark, feed_dir))


def late_arriving_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.late_arriving_transactions(Warehouse(spark, feed_dir))


def feed_freshness(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.feed_freshness(Warehouse(spark, feed_dir))


def transaction_activity_90d(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.transaction_activity_90d(Warehouse(spark, feed_dir))


def interaction_activity_90d(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.interaction_activity_90d(Warehouse(spark, feed_dir))


def customer_holdings(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.customer_holdings(Warehouse(spark, feed_dir))


def lifetime_value(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.lifetime_value(Warehouse(spark, feed_dir))


def lifetime_value_successful(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.lifetime_value_successful(Warehouse(spark, feed_dir))


def approx_distinct_customers_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.approx_distinct_customers_monthly(Warehouse(spark, feed_dir))


def approx_amount_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.approx_amount_quantiles(Warehouse(spark, feed_dir))


def approx_heavy_customers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.approx_heavy_customers(Warehouse(spark, feed_dir))


def sample_transactions_for_audit(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.sample_transactions_for_audit(Warehouse(spark, feed_dir))


def check_not_null(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.check_not_null(Warehouse(spark, feed_dir))


def check_unique_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.check_unique_keys(Warehouse(spark, feed_dir))


def check_accepted_values(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.check_accepted_values(Warehouse(spark, feed_dir))


def check_fact_relationships(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = Warehouse(spark, feed_dir)
    quality.store_dimensions(wh)
    return quality.check_fact_relationships(wh)


def check_mobile_format(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.check_mobile_format(Warehouse(spark, feed_dir))


def check_no_future_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.check_no_future_dates(Warehouse(spark, feed_dir))


def check_payable_nonzero(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.check_payable_nonzero(Warehouse(spark, feed_dir))


def check_shared_product_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.check_shared_product_ids(Warehouse(spark, feed_dir))


def quality_gate(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the quality report over the model built from the feeds; builds stop on it by ``quality.enforce``."""
    wh = Warehouse(spark, feed_dir)
    quality.store_dimensions(wh)
    return _published(quality.quality_report(wh), "quality", "report")


def fact_transactions_with_versions(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = Warehouse(spark, feed_dir)
    return facts.fact_transactions_with_versions(wh.fact_transactions, wh.dim_customer, wh.dim_product)


def customer_360_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Profile at the end of November against the end of December 2024.

    Both profiles' activity figures come from one pass over the facts (the
    backfill operator), not from two full profile builds.
    """
    earlier_day, later_day = dt.date(2024, 11, 30), dt.date(2024, 12, 31)
    both = marts.activity_backfill(Warehouse(spark, feed_dir), [earlier_day, later_day])
    on = both.where(F.col("as_of_date") == F.lit(str(earlier_day)).cast("date"))
    later = both.where(F.col("as_of_date") == F.lit(str(later_day)).cast("date"))
    return marts.profile_changes(on, later)


def customer_360_monthly_backfill(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Activity figures of the profile at every month end of 2024, written one
    partition per reporting date (rerunning a month replaces only its own)."""
    wh = Warehouse(spark, feed_dir)
    backfill = marts.activity_backfill(wh, marts.month_ends(2024))
    return replace_partitions(backfill, fresh_dir(spark, "profile-backfill"), ["as_of_date"])


def stamp_built_at(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The published profile stamped with the run time 2025-01-01 06:00."""
    profile = marts.customer_profiles(Warehouse(spark, feed_dir))
    stamped = marts.stamp_built_at(profile, dt.datetime(2025, 1, 1, 6, 0, 0))
    return stamped.select(
        "customer_id", "is_active90", "txn_count_90d", "txn_amount_90d", "total_txn_value_lifetime", "built_at"
    )


def snapshot_customer_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer history after applying every extract as its own persisted run."""
    return history.snapshot_customer_history(spark, feed_dir, fresh_dir(spark, "customer-history"))


def snapshot_enrollment_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Enrollment history after applying every extract as its own persisted run."""
    return history.snapshot_enrollment_history(spark, feed_dir, fresh_dir(spark, "enrollment-history"))


def load_bronze_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Copy the four feeds into bronze tables and report rows loaded."""
    return load_bronze(spark, feed_dir, fresh_dir(spark, "bronze"))


def customer_feed_rejects(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Customer rows with unreadable dates, written to quarantine."""
    found = rejects.customer_feed_rejects(feeds.read_feed(spark, feed_dir, feeds.CUSTOMER_FEED))
    return _published(found, "quarantine", "customer_feed_rejects")


def daily_customer_build(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The full build for reporting date 2024-12-31, run at 2025-01-01 06:00."""
    return pipeline.daily_customer_build(
        spark, feed_dir, fresh_dir(spark, "build"), dt.datetime(2025, 1, 1, 6, 0, 0)
    )


def customer_daily_activity(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Activity per customer and day after two runs, the second for what landed from December 2024 on."""
    table = DailyActivity(spark, fresh_dir(spark, "daily-activity"))
    raw = [feeds.read_feed(spark, feed_dir, name) for name in (feeds.TRANSACTION_FEED, feeds.INTERACTION_FEED)]
    table.update(*raw, until=dt.datetime(2024, 12, 1))
    table.update(*raw)
    return table.days()


def customer_360_from_buckets(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every current customer's profile at the end of 2024, from tables stored by customer."""
    activity = DailyActivity(spark, fresh_dir(spark, "daily-activity"))
    activity.update(*(feeds.read_feed(spark, feed_dir, name) for name in (feeds.TRANSACTION_FEED, feeds.INTERACTION_FEED)))
    bucketed.store_profile_tables(Warehouse(spark, feed_dir), activity, fresh_dir(spark, "profile-tables"), buckets=16)
    return bucketed.profiles_at(spark, dt.date(2024, 12, 31))


def publish_named_tables(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Build and publish every layer, and list the tables that SQL users can read."""
    root = fresh_dir(spark, "build")
    pipeline.daily_customer_build(spark, feed_dir, root, dt.datetime(2025, 1, 1, 6, 0, 0))
    return pipeline.table_counts(spark, root)


def churn_risk_scoring(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Risk that each current customer is inactive in the 90 days after 2024-12-31."""
    return scoring.churn_risk_scores(Warehouse(spark, feed_dir))


def customer_value_segments(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Four value and engagement segments of the current customers."""
    return scoring.value_segments(Warehouse(spark, feed_dir))


def duplicate_contact_groups(spark: SparkSession, feed_dir: str) -> DataFrame:
    return reports.duplicate_contact_groups(Warehouse(spark, feed_dir))


def transaction_status_monthly(spark: SparkSession, feed_dir: str) -> DataFrame:
    return activity.transaction_status_monthly(Warehouse(spark, feed_dir))


def account_month_end_balances(spark: SparkSession, feed_dir: str) -> DataFrame:
    return activity.account_month_end_balances(Warehouse(spark, feed_dir))


def contact_to_activity(spark: SparkSession, feed_dir: str) -> DataFrame:
    return activity.contact_to_activity(Warehouse(spark, feed_dir))


def activity_before_contact(spark: SparkSession, feed_dir: str) -> DataFrame:
    return activity.activity_before_contact(Warehouse(spark, feed_dir))


def product_portfolio_movement(spark: SparkSession, feed_dir: str) -> DataFrame:
    return portfolio.product_portfolio_movement(Warehouse(spark, feed_dir).raw(feeds.ENROLLMENT_FEED))


def unusual_transactions(spark: SparkSession, feed_dir: str) -> DataFrame:
    return unusual.unusual_transactions(Warehouse(spark, feed_dir).stg_transactions_with_arrival)


def customer_timeline(spark: SparkSession, feed_dir: str) -> DataFrame:
    return activity.customer_timeline(Warehouse(spark, feed_dir))


def golden_customer_record(spark: SparkSession, feed_dir: str) -> DataFrame:
    """One record per person; which registration belongs to whom is published beside it."""
    wh = Warehouse(spark, feed_dir)
    identities = _published(reports.customer_identity_resolution(wh), "gold", "customer_identities")
    return activity.golden_customer_record(wh, identities)


def check_model_assertions(spark: SparkSession, feed_dir: str) -> DataFrame:
    wh = Warehouse(spark, feed_dir)
    return assertions.check_model_assertions(wh, marts.customer_profiles(wh, active_only=True))
