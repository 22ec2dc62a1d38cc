"""The customer profile (customer 360) and its building blocks.

Every metric is aggregated per customer before it is joined to the customer
list, so the joins see one row per customer on each side.  Windowed and
lifetime transaction figures come from a single conditional aggregate, so the
transaction fact is scanned once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import key_of, key_to_date, ts_lit, window_bounds
from ledgerlens.functions.aggregates import any_positive, nonzero
from ledgerlens.functions.money import cents, rounded
from ledgerlens.functions.text import trimmed_lower
from ledgerlens.operators.history import current_versions
from ledgerlens.plans.staging import CUSTOMER_ATTRIBUTES

PROFILE_COLUMNS = (
    "customer_id",
    *CUSTOMER_ATTRIBUTES,
    "is_active90",
    "last_transaction_date",
    "last_interaction_date",
    "txn_count_90d",
    "txn_amount_90d",
    "total_txn_value_lifetime",
    "products_held_count",
    "product_types_held",
    "total_credit_limit_current",
)


def _in_window(key_col: Column, as_of: dt.date, days: int) -> Column:
    lo, hi = window_bounds(as_of, days)
    return key_col.between(key_of(lo), key_of(hi))


def transaction_metrics(fact_transactions: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Per customer: windowed count, sum and last date of non-zero
    transactions, and the lifetime sum, in one pass."""
    amount = F.col("transaction_amount")
    hit = _in_window(F.col("transaction_date_pk"), as_of, days) & nonzero(amount)
    return (
        fact_transactions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.when(hit, 1)).alias("txn_count_90d"),
            F.sum(F.when(hit, cents(amount))).alias("_window_sum"),
            F.max(F.when(hit, F.col("transaction_date_pk"))).alias("_last_key"),
            F.sum(cents(amount)).alias("_lifetime_sum"),
            F.count(F.lit(1)).alias("txn_count"),
        )
    )


def transaction_activity(fact_transactions: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Customers with non-zero transactions in the window (count, sum, last date)."""
    m = transaction_metrics(fact_transactions, as_of, days)
    return m.where(F.col("txn_count_90d") > 0).select(
        "customer_id",
        "txn_count_90d",
        rounded(F.col("_window_sum"), 2).alias("txn_amount_90d"),
        key_to_date("_last_key").alias("last_transaction_date"),
    )


def interaction_activity(fact_interactions: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Customers with interactions in the window, whatever the type."""
    return (
        fact_interactions.where(
            F.col("customer_id").isNotNull() & _in_window(F.col("interaction_date_pk"), as_of, days)
        )
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("interactions_90d"), F.max("interaction_date_pk").alias("_last_key"))
        .select("customer_id", "interactions_90d", key_to_date("_last_key").alias("last_interaction_date"))
    )


def lifetime_value(fact_transactions: DataFrame, scale: int = 0) -> DataFrame:
    """Signed sum of every transaction per customer, rounded to ``scale``."""
    return (
        fact_transactions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum(cents("transaction_amount")).alias("_s"))
        .select("customer_id", "txn_count", rounded(F.col("_s"), scale).alias("total_txn_value_lifetime"))
    )


def holdings(fact_product_enrollments: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per customer: current products held, distinct types, credit card limit.

    Matches on ``product_id`` alone, so a product id with two current versions
    counts twice.  Both sides are counted per product id before they are joined:
    an id that many enrollments share costs a row per holder, not one per pair.
    The collected type set is bounded by the type vocabulary.
    """
    current = current_versions(dim_product).select(
        "product_id", trimmed_lower("product_type").alias("_type")
    )
    versions = current.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.count_if(F.col("_type") == "credit card").alias("_cards"),
        F.collect_set("_type").alias("_types"),
    )
    held = fact_product_enrollments.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("_held"), F.sum(F.coalesce("credit_limit", F.lit(0))).cast("decimal(28,2)").alias("_limit")
    )
    types = F.array_sort(F.array_distinct(F.flatten(F.collect_set("_types"))))
    return held.join(versions, "product_id").groupBy("customer_id").agg(
        F.sum(F.col("_held") * F.col("_versions")).alias("products_held_count"),
        F.concat_ws(", ", types).alias("product_types_held"),
        F.sum(F.col("_limit") * F.col("_cards").cast("decimal(9,0)")).cast("decimal(28,2)").alias("total_credit_limit_current"),
    )


def customer_profiles(wh, as_of: dt.date | None = None, days: int | None = None, active_only: bool = True) -> DataFrame:
    """One row per current customer with activity, lifetime value and holdings.

    ``active_only`` keeps customers with a transaction or interaction in the
    window (the published profile); otherwise every current customer.
    """
    as_of = as_of or wh.period.as_of
    days = days or wh.period.window_days
    customers = current_versions(wh.dim_customer).select("customer_id", *CUSTOMER_ATTRIBUTES)
    tx = transaction_metrics(wh.fact_transactions, as_of, days)
    intr = interaction_activity(wh.interaction_events, as_of, days)
    held = holdings(wh.fact_product_enrollments, wh.dim_product)
    out = assembled_profiles(customers.join(tx, "customer_id", "left").join(intr, "customer_id", "left").join(held, "customer_id", "left"))
    return out.where(F.col("is_active90")) if active_only else out


def assembled_profiles(joined: DataFrame) -> DataFrame:
    """Profile columns from customers joined with their metrics, which may be missing."""
    count = F.coalesce(F.col("txn_count_90d"), F.lit(0)).cast("bigint")
    active = any_positive("txn_count_90d", "interactions_90d")
    return joined.select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        active.alias("is_active90"),
        key_to_date("_last_key").alias("last_transaction_date"),
        "last_interaction_date",
        count.alias("txn_count_90d"),
        F.coalesce(rounded(F.col("_window_sum"), 2), F.lit(0.0)).alias("txn_amount_90d"),
        F.coalesce(rounded(F.col("_lifetime_sum"), 0), F.lit(0.0)).alias("total_txn_value_lifetime"),
        F.coalesce(F.col("products_held_count"), F.lit(0)).cast("bigint").alias("products_held_count"),
        "product_types_held",
        F.coalesce(F.col("total_credit_limit_current"), F.lit(0))
        .cast("decimal(28,2)")
        .alias("total_credit_limit_current"),
    )


ACTIVITY_FIGURES = ("txn_count_90d", "txn_amount_90d", "last_transaction_date", "last_interaction_date")


def profile_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Customers who entered, left, or changed activity figures between runs."""
    a = earlier.select("customer_id", *[F.col(c).alias(f"a_{c}") for c in ACTIVITY_FIGURES], F.lit(True).alias("_a"))
    b = later.select("customer_id", *[F.col(c).alias(f"b_{c}") for c in ACTIVITY_FIGURES], F.lit(True).alias("_b"))
    j = a.join(b, "customer_id", "full_outer")
    differs = F.lit(False)
    for c in ACTIVITY_FIGURES:
        differs = differs | ~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}"))
    change = (
        F.when(F.col("_a").isNull(), "entered")
        .when(F.col("_b").isNull(), "left")
        .when(differs, "changed")
    )
    return j.select("customer_id", change.alias("change")).where(F.col("change").isNotNull())


def month_ends(year: int) -> list[dt.date]:
    out = []
    for m in range(1, 13):
        nxt = dt.date(year + (m == 12), m % 12 + 1, 1)
        out.append(nxt - dt.timedelta(days=1))
    return out


def activity_backfill(wh, as_of_dates: list[dt.date], days: int | None = None) -> DataFrame:
    """Activity figures of the profile at every date in ``as_of_dates``.

    Instead of one job per date, each event is fanned out to the reporting
    dates whose trailing window contains it (a window of ``days`` days holds
    a given date for at most ``days`` reporting dates, and for month ends at
    most three), and all dates are aggregated in a single pass.
    """
    days = days or wh.period.window_days
    dates = F.array(*[F.lit(str(d)).cast("date") for d in as_of_dates])

    def fan_out(df: DataFrame, key: str) -> DataFrame:
        d = key_to_date(key)
        covering = F.filter(dates, lambda a: (a >= d) & (a <= F.date_add(d, days - 1)))
        return df.withColumn("as_of_date", F.explode(covering))

    amount = F.col("transaction_amount")
    tx = fan_out(
        wh.fact_transactions.where(
            F.col("customer_id").isNotNull()
            & F.col("transaction_date_pk").isNotNull()
            & amount.isNotNull()
            & (amount != 0)
        ),
        "transaction_date_pk",
    ).groupBy("as_of_date", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(cents(amount)).alias("_s"),
        F.max("transaction_date_pk").alias("_last_tx"),
    )
    intr = fan_out(
        wh.interaction_events.where(F.col("customer_id").isNotNull() & F.col("interaction_date_pk").isNotNull()),
        "interaction_date_pk",
    ).groupBy("as_of_date", "customer_id").agg(
        F.count(F.lit(1)).alias("_i"), F.max("interaction_date_pk").alias("_last_in")
    )
    current = current_versions(wh.dim_customer).select("customer_id").distinct()
    joined = tx.join(intr, ["as_of_date", "customer_id"], "full_outer").join(current, "customer_id", "left_semi")
    return joined.select(
        "as_of_date",
        "customer_id",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("txn_count_90d"),
        F.coalesce(rounded(F.col("_s"), 2), F.lit(0.0)).alias("txn_amount_90d"),
        key_to_date("_last_tx").alias("last_transaction_date"),
        key_to_date("_last_in").alias("last_interaction_date"),
    )


def stamp_built_at(profile: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Add ``built_at``: the run's timestamp parameter (never the wall clock)."""
    return profile.withColumn("built_at", ts_lit(run_ts))
