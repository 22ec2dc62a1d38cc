"""Analytical reports over the star schema and the raw feeds.

Each report aggregates before it joins: facts are reduced to one row per
(key, group) first, and only those summaries meet the dimensions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import key_of, key_to_date, ts_lit
from ledgerlens.functions.keys import surrogate_key
from ledgerlens.functions.money import cent_sum, cents, rounded
from ledgerlens.functions.text import trimmed_lower
from ledgerlens.operators.asof import valid_at
from ledgerlens.operators.graph import connected_components, star_edges
from ledgerlens.operators.history import current_versions
from ledgerlens.operators.sequence import consecutive_versions, previous_in_sequence
from ledgerlens.plans import marts
from ledgerlens.plans.facts import FACT_TRANSACTION_COLUMNS, latest_extract
from ledgerlens.plans.staging import CUSTOMER_ATTRIBUTES
from ledgerlens.plans.warehouse import extract_runs
from ledgerlens.session import fresh_dir
from ledgerlens.sources import feeds

SUCCESS = "SUCCESS"


def _successful(df: DataFrame) -> DataFrame:
    return df.where(F.upper(F.trim("status")) == SUCCESS)


def _channel(col: str = "interaction_type"):
    return F.coalesce(F.nullif(trimmed_lower(col), F.lit("")), F.lit("unknown"))


# transaction volume ---------------------------------------------------------
def monthly_transaction_summary(wh) -> DataFrame:
    """Volume, value, credits, debits and customers per calendar month."""
    ft = wh.fact_transactions.where(F.col("transaction_date_pk").isNotNull())
    pk = F.col("transaction_date_pk")
    amount = F.col("transaction_amount")
    return (
        ft.groupBy(
            (pk / 10000).cast("int").alias("year"), ((pk / 100) % 100).cast("int").alias("month")
        )
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            cent_sum(amount).alias("_total"),
            F.sum(F.when(amount > 0, cents(amount))).alias("_credits"),
            F.sum(F.when(amount < 0, cents(amount))).alias("_debits"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .select(
            "year",
            "month",
            "txn_count",
            rounded(F.col("_total")).alias("total_amount"),
            F.coalesce(rounded(F.col("_credits")), F.lit(0.0)).alias("credits"),
            F.coalesce(rounded(F.col("_debits")), F.lit(0.0)).alias("debits"),
            "customers",
        )
    )


def hourly_transaction_profile(wh) -> DataFrame:
    """Count, value and zero-amount rows per hour, through the time dimension.

    The fact is first reduced to one row per time key (at most 86,400), and
    only that summary is joined with the fixed-size time dimension.
    """
    amount = F.col("transaction_amount")
    per_second = wh.fact_transactions.groupBy("transaction_time_pk").agg(
        F.count(F.lit(1)).alias("_n"),
        cent_sum(amount).alias("_s"),
        F.count(F.when(amount == 0, 1)).alias("_z"),
    )
    joined = per_second.join(F.broadcast(wh.dim_time.select("time_pk", "hour")), F.col("transaction_time_pk") == F.col("time_pk"))
    return joined.groupBy("hour").agg(
        F.sum("_n").cast("bigint").alias("txn_count"),
        rounded(F.sum("_s")).alias("total_amount"),
        F.sum("_z").cast("bigint").alias("zero_amount_rows"),
    )


def weekday_activity(wh) -> DataFrame:
    """Transactions and interactions per day of week (Sunday = 1)."""
    days = F.broadcast(wh.dim_date.select("date_pk", "day_of_week", "is_weekend"))

    def per_weekday(fact: DataFrame, key: str, name: str) -> DataFrame:
        per_day = fact.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("date_pk")).agg(
            F.count(F.lit(1)).alias("_n")
        )
        return per_day.join(days, "date_pk").groupBy("day_of_week", "is_weekend").agg(
            F.sum("_n").cast("bigint").alias(name)
        )

    tx = per_weekday(wh.fact_transactions, "transaction_date_pk", "txn_count")
    intr = per_weekday(wh.interaction_events, "interaction_date_pk", "interaction_count")
    return tx.join(intr, ["day_of_week", "is_weekend"], "full_outer").select(
        "day_of_week",
        "is_weekend",
        F.coalesce("txn_count", F.lit(0)).cast("bigint").alias("txn_count"),
        F.coalesce("interaction_count", F.lit(0)).cast("bigint").alias("interaction_count"),
    )


def interaction_type_monthly(wh) -> DataFrame:
    """CRM contacts and customers reached per month and normalized channel."""
    return (
        wh.raw(feeds.INTERACTION_FEED).groupBy(
            F.trunc("interaction_date", "MM").alias("month_start"), _channel().alias("channel")
        )
        .agg(F.count(F.lit(1)).alias("interactions"), F.count_distinct("customer_id").alias("customers"))
    )


def current_product_mix(wh) -> DataFrame:
    """Current enrollments, holders and limits per normalized product type."""
    current = current_versions(wh.enrollment_history)
    return current.groupBy(trimmed_lower("product_type").alias("product_type")).agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.count_distinct("customer_id").alias("holders"),
        F.coalesce(F.sum(cents("credit_limit")), F.lit(0)).cast("double").alias("total_limit"),
        F.count(F.when(F.col("credit_limit").isNull(), 1)).alias("limit_missing"),
    )


def value_by_product_type(wh) -> DataFrame:
    """Transactions, value and customers per current product type.

    Transactions are reduced to (product, customer) totals before the join
    with current versions, so a hot account contributes one row per customer
    rather than all of its transactions.
    """
    per_account = wh.fact_transactions.groupBy("product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"), cent_sum("transaction_amount").alias("_s")
    )
    current = current_versions(wh.dim_product).select(
        "product_id", trimmed_lower("product_type").alias("_type"), F.lit(True).alias("_current")
    )
    joined = per_account.join(current, "product_id", "left")
    ptype = F.when(F.col("_current").isNull(), F.lit("no current product")).otherwise(
        F.col("_type")
    )
    return joined.groupBy(ptype.alias("product_type")).agg(
        F.sum("_n").cast("bigint").alias("txn_count"),
        rounded(F.sum("_s")).alias("total_amount"),
        F.count_distinct("customer_id").alias("customers"),
    )


# customers ------------------------------------------------------------------
def signup_cohort_activity(wh) -> DataFrame:
    """Active customers per signup-month cohort and calendar month."""
    customers = current_versions(wh.dim_customer).where(F.col("signup_date").isNotNull()).select(
        "customer_id", F.trunc("signup_date", "MM").alias("cohort_month")
    )
    ft = wh.fact_transactions
    active = (
        ft.where((F.col("transaction_amount") != 0) & F.col("transaction_date_pk").isNotNull())
        .select("customer_id", F.trunc(key_to_date("transaction_date_pk"), "MM").alias("activity_month"))
        .distinct()
    )
    joined = active.join(customers, "customer_id")
    months = (F.year("activity_month") * 12 + F.month("activity_month")) - (
        F.year("cohort_month") * 12 + F.month("cohort_month")
    )
    return joined.groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).alias("active_customers")
    ).select("cohort_month", "activity_month", months.cast("int").alias("months_since_signup"), "active_customers")


def dormant_product_holders(wh, as_of: dt.date | None = None) -> DataFrame:
    """Inactive current customers who still hold products, with last activity."""
    as_of = as_of or wh.period.as_of
    profiles = marts.customer_profiles(wh, as_of=as_of, active_only=False)
    dormant = profiles.where(~F.col("is_active90") & (F.col("products_held_count") > 0)).select(
        "customer_id", "products_held_count"
    )
    limit = key_of(as_of)
    tx = wh.fact_transactions.select("customer_id", F.col("transaction_date_pk").alias("_k"))
    intr = wh.interaction_events.select("customer_id", F.col("interaction_date_pk").alias("_k"))
    last = (
        tx.unionByName(intr)
        .where(F.col("customer_id").isNotNull() & F.col("_k").isNotNull() & (F.col("_k") <= limit))
        .groupBy("customer_id")
        .agg(F.max("_k").alias("_k"))
    )
    return dormant.join(last, "customer_id", "left").select(
        "customer_id", "products_held_count", key_to_date("_k").alias("last_activity_date")
    )


def top_customers_lifetime_value(wh, n: int = 100) -> DataFrame:
    """The ``n`` current customers with the highest lifetime value.

    The limit runs as a distributed top-k (each partition keeps its best
    ``n``), so only ``n`` rows are ever ranked in one place.
    """
    current = current_versions(wh.dim_customer).select("customer_id").distinct()
    ltv = marts.lifetime_value(wh.fact_transactions).join(current, "customer_id", "left_semi")
    top = ltv.orderBy(F.col("total_txn_value_lifetime").desc(), F.col("customer_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("total_txn_value_lifetime").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "total_txn_value_lifetime")


def latest_account_balance(wh, as_of: dt.date | None = None) -> DataFrame:
    """Balance of each account after its latest successful transaction."""
    as_of = as_of or wh.period.as_of
    cutoff = ts_lit(dt.datetime.combine(as_of, dt.time(23, 59, 59, 999999)))
    rows = _successful(wh.distinct_transactions).where(
        F.col("product_id").isNotNull() & F.col("closing_balance").isNotNull() & (F.col("transaction_ts") <= cutoff)
    )
    last = rows.groupBy("product_id").agg(
        F.max(F.struct("transaction_ts", "transaction_id", "closing_balance")).alias("_l")
    )
    return last.select(
        "product_id",
        F.col("_l.transaction_ts").alias("last_transaction_ts"),
        F.col("_l.transaction_id").alias("last_transaction_id"),
        F.col("_l.closing_balance").alias("closing_balance"),
    )


def balance_continuity_check(wh) -> DataFrame:
    """Successful transactions whose closing balance does not equal the
    account's previous balance plus the amount (in whole cents)."""
    rows = _successful(wh.distinct_transactions).where(
        F.col("product_id").isNotNull() & F.col("closing_balance").isNotNull()
    ).select("product_id", "transaction_id", "transaction_ts", "transaction_amount", "closing_balance")
    seq = previous_in_sequence(
        rows,
        key="product_id",
        order=["transaction_ts", "transaction_id"],
        bucket=F.to_date("transaction_ts"),
        values=["closing_balance"],
    )
    expected = cents("prev_closing_balance") + cents("transaction_amount")
    return seq.where(F.col("prev_closing_balance").isNotNull() & (expected != cents("closing_balance"))).select(
        "product_id",
        "transaction_id",
        "transaction_ts",
        expected.cast("double").alias("expected_balance"),
        "closing_balance",
    )


def customer_as_of(wh, at: dt.datetime = dt.datetime(2024, 5, 15, 12, 0, 0)) -> DataFrame:
    """Each customer's attributes as they stood at ``at``."""
    dim = wh.dim_customer
    return dim.where(valid_at(ts_lit(at), F.col("valid_from"), F.col("valid_to"))).select(
        "customer_id", *CUSTOMER_ATTRIBUTES, "valid_from"
    )


def customer_attribute_changes(wh) -> DataFrame:
    """One row per tracked attribute that changed between consecutive versions."""
    pairs = consecutive_versions(wh.dim_customer, "customer_id")

    def text(c: str):
        return F.col(c).cast("string")

    changes = F.array(
        *[
            F.when(
                ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")),
                F.struct(F.lit(c).alias("column_name"), text(f"old_{c}").alias("old_value"), text(f"new_{c}").alias("new_value")),
            )
            for c in CUSTOMER_ATTRIBUTES
        ]
    )
    exploded = pairs.select(
        F.col("old_customer_id").alias("customer_id"),
        F.col("new_valid_from").alias("changed_at"),
        F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("_c"),
    )
    return exploded.select("customer_id", "changed_at", "_c.column_name", "_c.old_value", "_c.new_value")


def credit_limit_changes(wh) -> DataFrame:
    """Credit limit changes between consecutive versions of an enrollment."""
    pairs = consecutive_versions(wh.enrollment_history, "enrollment_pk")
    return pairs.where(~F.col("old_credit_limit").eqNullSafe(F.col("new_credit_limit"))).select(
        F.col("new_enrollment_pk").alias("enrollment_pk"),
        F.col("new_product_id").alias("product_id"),
        F.col("new_customer_id").alias("customer_id"),
        F.col("new_valid_from").alias("changed_at"),
        F.col("old_credit_limit").alias("old_limit"),
        F.col("new_credit_limit").alias("new_limit"),
    )


def check_enrollment_key_rewrites(wh) -> DataFrame:
    """Enrollments closed and reopened under a new key because the raw type
    text was rewritten."""
    h = wh.enrollment_history
    a = h.select(*[F.col(c).alias(f"a_{c}") for c in h.columns])
    b = h.select(*[F.col(c).alias(f"b_{c}") for c in h.columns])
    cond = (
        (F.col("a_product_id") == F.col("b_product_id"))
        & (F.col("a_customer_id") == F.col("b_customer_id"))
        & (F.col("a_valid_to") == F.col("b_valid_from"))
        & (F.col("a_enrollment_pk") != F.col("b_enrollment_pk"))
    )
    return a.join(b, cond).select(
        F.col("a_product_id").alias("product_id"),
        F.col("a_customer_id").alias("customer_id"),
        F.col("a_enrollment_pk").alias("old_enrollment_pk"),
        F.col("b_enrollment_pk").alias("new_enrollment_pk"),
        F.col("b_valid_from").alias("changed_at"),
        F.col("a_product_type").eqNullSafe(F.col("b_product_type")).alias("same_type"),
    )


def returning_customers(wh) -> DataFrame:
    """Gaps in a customer's presence across consecutive extracts."""
    raw = wh.raw(feeds.CUSTOMER_FEED)
    runs = extract_runs(raw)
    run_array = F.array(*[F.lit(str(r)).cast("date") for r in runs])
    present = raw.select("customer_id", "extract_date").distinct().withColumn(
        "_ord", F.array_position(run_array, F.col("extract_date")).cast("int")
    )
    w = Window.partitionBy("customer_id").orderBy("_ord")
    seq = present.withColumn("_prev", F.lag("_ord").over(w)).withColumn(
        "first_seen", F.min("extract_date").over(Window.partitionBy("customer_id"))
    )
    gaps = seq.where(F.col("_ord") - F.col("_prev") > 1)
    return gaps.select(
        "customer_id",
        "first_seen",
        F.element_at(run_array, F.col("_prev") + 1).alias("gap_from"),
        F.col("extract_date").alias("returned_on"),
    )


def unified_customer_key(wh) -> DataFrame:
    """Key from normalized first name, last name and birth date, with the
    number of customer ids sharing it in the latest extract."""
    latest = latest_extract(wh.stg_customer)
    keyed = latest.select(
        "customer_id",
        surrogate_key(
            trimmed_lower("first_name"), trimmed_lower("last_name"), F.date_format("date_of_birth", "yyyy-MM-dd")
        ).alias("unified_key"),
    ).distinct()
    shared = keyed.groupBy("unified_key").agg(F.count_distinct("customer_id").alias("key_shared_by"))
    return keyed.join(shared, "unified_key").select("customer_id", "unified_key", "key_shared_by")


def _contact_edges(current: DataFrame) -> DataFrame:
    email = star_edges(current.select("customer_id", F.col("email").alias("_v")), "customer_id", "_v")
    mobile = star_edges(
        current.select("customer_id", F.when(F.col("mobile").startswith("0"), F.col("mobile")).alias("_v")),
        "customer_id",
        "_v",
    )
    return email.unionByName(mobile)


def duplicate_contact_groups(wh) -> DataFrame:
    """Shared contact details: one row per e-mail address or local mobile
    number held by two or more current customers, with how many hold it and
    the smallest of their ids.

    This is the linear form of a duplicate-candidate report: a value shared
    by n customers is one row, not n(n - 1) / 2 pairs.
    """
    current = current_versions(wh.dim_customer)
    email = current.select("customer_id", F.lit("email").alias("contact_type"), F.col("email").alias("contact_value"))
    mobile = current.select(
        "customer_id",
        F.lit("mobile").alias("contact_type"),
        F.when(F.col("mobile").startswith("0"), F.col("mobile")).alias("contact_value"),
    )
    return (
        email.unionByName(mobile)
        .where(F.col("contact_value").isNotNull())
        .groupBy("contact_type", "contact_value")
        .agg(F.count_distinct("customer_id").alias("customers"), F.min("customer_id").alias("smallest_customer_id"))
        .where(F.col("customers") > 1)
    )


def customer_identity_resolution(wh) -> DataFrame:
    """Group current customers linked, directly or transitively, by a shared
    e-mail or local mobile number; the unified id is the smallest member."""
    current = current_versions(wh.dim_customer).select("customer_id", "email", "mobile")
    work = fresh_dir(wh.spark, "identity-components")
    components = connected_components(current, _contact_edges(current), work, node="customer_id")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select(
        "customer_id", F.col("component").alias("unified_id"), "component_size"
    )


# feeds ------------------------------------------------------------------------
def duplicate_deliveries(wh) -> DataFrame:
    """Transactions delivered more than once, and whether the copies differ."""
    raw = wh.raw(feeds.TRANSACTION_FEED)
    payload = F.struct(*[F.col(c) for c in raw.columns if c not in ("source_file", "landed_at")])
    grouped = raw.groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("source_file").alias("distinct_files"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min(payload).alias("_lo"),
        F.max(payload).alias("_hi"),
    )
    return grouped.where(F.col("deliveries") > 1).select(
        "transaction_id",
        "deliveries",
        "distinct_files",
        "first_landed_at",
        "last_landed_at",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
    )


def late_arriving_transactions(wh) -> DataFrame:
    """Feed rows that landed later than the day after they happened."""
    raw = wh.raw(feeds.TRANSACTION_FEED)
    days_late = F.datediff(F.to_date("landed_at"), F.to_date("transaction_date")) - 1
    return raw.select(
        "transaction_id", "source_file", "transaction_date", "landed_at", days_late.cast("int").alias("days_late")
    ).where(F.col("days_late") >= 1)


def feed_freshness(wh, now: dt.datetime = dt.datetime(2025, 1, 2), max_age_hours: float = 48.0) -> DataFrame:
    """Newest arrival per feed and whether it is older than ``max_age_hours``."""
    now_col = ts_lit(now)

    def newest_arrival(name: str) -> DataFrame:
        raw = wh.raw(name)
        return raw.where(F.col("landed_at") <= now_col).agg(F.max("landed_at").alias("newest"))

    def newest_extract(name: str) -> DataFrame:
        return wh.raw(name).agg(F.max(F.col("extract_date").cast("timestamp_ntz")).alias("newest"))

    parts = [
        newest_extract(feeds.CUSTOMER_FEED).withColumn("feed", F.lit(feeds.CUSTOMER_FEED)),
        newest_extract(feeds.ENROLLMENT_FEED).withColumn("feed", F.lit(feeds.ENROLLMENT_FEED)),
        newest_arrival(feeds.INTERACTION_FEED).withColumn("feed", F.lit(feeds.INTERACTION_FEED)),
        newest_arrival(feeds.TRANSACTION_FEED).withColumn("feed", F.lit(feeds.TRANSACTION_FEED)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.timestamp_diff("MICROSECOND", F.col("newest"), now_col) / F.lit(3_600_000_000.0)
    return out.select("feed", "newest", age.cast("double").alias("age_hours")).withColumn(
        "is_stale", F.coalesce(F.col("age_hours") > max_age_hours, F.lit(False))
    )


# customer metrics -------------------------------------------------------------
def transaction_activity_90d(wh) -> DataFrame:
    return marts.transaction_activity(wh.fact_transactions, wh.period.as_of, wh.period.window_days)


def interaction_activity_90d(wh) -> DataFrame:
    return marts.interaction_activity(wh.interaction_events, wh.period.as_of, wh.period.window_days)


def customer_holdings(wh) -> DataFrame:
    return marts.holdings(wh.fact_product_enrollments, wh.dim_product)


def lifetime_value(wh) -> DataFrame:
    return marts.lifetime_value(wh.fact_transactions)


def lifetime_value_successful(wh) -> DataFrame:
    """Lifetime value over successful transactions only."""
    ok = _successful(wh.distinct_transactions).where(F.col("customer_id").isNotNull())
    return ok.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("successful_txn_count"),
        rounded(cent_sum("transaction_amount"), 0).alias("total_txn_value_lifetime"),
    )


# sketches and samples ---------------------------------------------------------
def approx_distinct_customers_monthly(wh, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct transacting customers per month."""
    ft = wh.fact_transactions.where(F.col("customer_id").isNotNull() & F.col("transaction_date_pk").isNotNull())
    return ft.groupBy(F.trunc(key_to_date("transaction_date_pk"), "MM").alias("month_start")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("approx_customers")
    )


def approx_amount_quantiles(wh, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of absolute amounts per status."""
    rows = wh.distinct_transactions.where(F.col("transaction_amount") != 0)
    q = F.percentile_approx(F.abs("transaction_amount"), [0.5, 0.9, 0.99], accuracy)
    grouped = rows.groupBy(F.coalesce(F.upper(F.trim("status")), F.lit("UNKNOWN")).alias("status_group")).agg(
        q.alias("_q")
    )
    return grouped.select(
        "status_group",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_heavy_customers(wh, share: float = 0.01) -> DataFrame:
    """Customers with at least ``share`` of all transactions.

    Counts are exact grouped counts (map-side combined, so a hot customer
    costs one partial row per task); they satisfy any error bound asked of an
    estimate.
    """
    ft = wh.fact_transactions.where(F.col("customer_id").isNotNull())
    total = ft.agg(F.count(F.lit(1))).scalar()
    counts = ft.groupBy("customer_id").agg(F.count(F.lit(1)).alias("approx_txn_count"))
    return counts.where(F.col("approx_txn_count") >= total * F.lit(share))


def sample_transactions_for_audit(wh, fraction: float = 0.01, seed: int = 20250101) -> DataFrame:
    """A reproducible Bernoulli sample of the transaction fact.

    Each row is kept when a seeded hash of its key falls below ``fraction``;
    unlike ``DataFrame.sample`` the choice does not depend on how rows are
    partitioned or ordered, so a rerun returns the same rows.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("transaction_pk")), F.lit(buckets))
    return wh.fact_transactions.where(h < F.lit(int(round(fraction * buckets)))).select(*FACT_TRANSACTION_COLUMNS)
