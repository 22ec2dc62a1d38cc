"""Reports on what accounts and customers did over time, and on who they are.

Windows run only over rows that the calendar bounds (days or months of one key),
so a very busy customer or account does not end up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import midnight, to_second, ts_lit
from ledgerlens.functions.keys import event_key
from ledgerlens.functions.money import cent_sum, rounded
from ledgerlens.functions.text import trimmed_lower
from ledgerlens.operators.asof import latest_version
from ledgerlens.operators.history import current_versions
from ledgerlens.sources import feeds


def _filled(text: Column, otherwise: str) -> Column:
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(otherwise))


def transaction_status_monthly(wh) -> DataFrame:
    """Transactions, value and share of the month per status, to follow failed payments.

    A transaction delivered several times counts with the status that landed first.
    """
    order = [F.col("landed_at").isNull(), F.col("landed_at"), F.col("source_file"), F.col("status").isNull(), F.col("status")]
    first = F.min(F.struct(*(c.alias(f"_{i}") for i, c in enumerate(order)), "transaction_amount", "transaction_date"))
    kept = wh.stg_transactions_with_arrival.groupBy("transaction_pk").agg(first.alias("_first"))
    monthly = kept.groupBy(
        F.trunc("_first.transaction_date", "MM").alias("month_start"),
        _filled(F.upper(F.trim("_first._4")), "UNKNOWN").alias("status_group"),
    ).agg(F.count(F.lit(1)).alias("txn_count"), rounded(cent_sum("_first.transaction_amount")).alias("total_amount"))
    of_month = F.sum("txn_count").over(Window.partitionBy("month_start"))
    return monthly.withColumn("share_of_month", F.col("txn_count") / of_month)


def account_month_end_balances(wh, first: dt.date = dt.date(2023, 1, 31), last: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Each account's balance at every month end from ``first`` to ``last``.

    Transactions are reduced to the latest one per account and month before
    balances are carried forward over months without any.
    """
    raw = wh.raw(feeds.TRANSACTION_FEED)
    settled = (F.upper(F.trim("status")) == "SUCCESS") & F.col("product_id").isNotNull() & F.col("closing_balance").isNotNull()
    month_end = F.greatest(F.last_day("transaction_date"), F.lit(first))
    # Of equal transactions the copy that landed earliest counts.
    early = F.timestamp_diff("MICROSECOND", F.col("landed_at"), ts_lit(dt.datetime(2000, 1, 1)))
    latest = F.max(F.struct("transaction_date", "transaction_id", early.alias("_early"), "closing_balance")).alias("_latest")
    monthly = raw.where(settled).groupBy("product_id", month_end.alias("_from")).agg(latest).where(F.col("_from") <= F.lit(last))
    following = F.lead("_from").over(Window.partitionBy("product_id").orderBy("_from"))
    until = F.coalesce(F.add_months(F.trunc(following, "MM"), -1), F.trunc(F.lit(last), "MM"))
    months = F.sequence(F.trunc("_from", "MM"), until, F.expr("interval 1 month"))
    return monthly.withColumn("_months", months).select(
        F.explode("_months").alias("_month"), "product_id", "_latest"
    ).select(
        F.last_day("_month").alias("month_end"),
        "product_id",
        F.col("_latest.closing_balance").alias("closing_balance"),
        F.col("_latest.transaction_date").alias("balance_ts"),
    )


def contact_to_activity(wh, days: int = 30) -> DataFrame:
    """CRM contacts per month and channel, and how many led to a payment within ``days``.

    A contact is followed if its customer has a non-zero transaction on one of the
    next ``days`` days.  Both feeds are reduced to customer days first.
    """
    day = F.unix_date(F.col("interaction_date"))
    channel = _filled(trimmed_lower("interaction_type"), "unknown")
    contacts = wh.raw(feeds.INTERACTION_FEED).where(F.col("customer_id").isNotNull())
    contacts = contacts.groupBy("customer_id", day.alias("_day"), channel.alias("channel")).agg(F.count(F.lit(1)).alias("_contacts"))
    paid = wh.raw(feeds.TRANSACTION_FEED).where(F.col("customer_id").isNotNull() & (F.col("transaction_amount") != 0))
    paid = paid.select("customer_id", F.unix_date(F.to_date("transaction_date")).alias("_day")).distinct()
    both = contacts.unionByName(paid.withColumn("_paid", F.lit(True)), allowMissingColumns=True)
    soon = Window.partitionBy("customer_id").orderBy("_day").rangeBetween(1, days)
    marked = both.withColumn("_followed", F.count("_paid").over(soon) > 0).where("_contacts is not null")
    month = F.trunc(F.date_from_unix_date("_day"), "MM").alias("month_start")
    followed = F.sum(F.when(F.col("_followed") & F.col("_day").isNotNull(), F.col("_contacts")).otherwise(0))
    return marked.groupBy(month, "channel").agg(F.sum("_contacts").alias("contacts"), followed.alias("followed")).withColumn(
        "follow_rate", F.col("followed") / F.col("contacts")
    )


def customer_timeline(wh) -> DataFrame:
    """Every customer's transactions, contacts, new products and profile changes in order.

    Events are numbered within a customer's day; the days before it add their counts.
    They move once, spread by customer and day, and transactions get their text key only then.
    """

    def events(df: DataFrame, kind: str, at: Column, key: Column, number: str | None = None, amount: str | None = None) -> DataFrame:
        return df.where("customer_id IS NOT NULL").select(
            "customer_id",
            at.cast("timestamp_ntz").alias("event_ts"),
            F.lit(kind).alias("event_type"),
            key.cast("string").alias("_key"),
            (F.col(number) if number else F.lit(None)).cast("long").alias("_id"),
            (F.col(amount) if amount else F.lit(None)).cast("double").alias("amount"),
        )

    opened = wh.raw(feeds.ENROLLMENT_FEED).where(F.col("enrollment_date").isNotNull())
    versions = wh.dim_customer.select("customer_id", "valid_from")
    first = versions.groupBy("customer_id").agg(F.min("valid_from").alias("_first"))
    changed = versions.join(first, "customer_id").where(F.col("valid_from") > F.col("_first"))
    contacts = wh.stg_crm_interactions
    found = (
        events(wh.stg_transaction_history, "transaction", to_second("transaction_ts"), F.lit(None), "transaction_id", "transaction_amount")
        .unionByName(events(contacts, "contact", F.col("interaction_date"), F.col("interaction_pk")))
        .unionByName(events(opened, "product_opened", F.col("enrollment_date"), F.col("product_id")))
        .unionByName(events(changed, "profile_change", F.col("valid_from"), F.col("customer_id")))
        # Events without a time come before all days.
        .withColumn("_day", F.coalesce(F.unix_date(F.to_date("event_ts")), F.lit(-(2**31))))
        .repartition("customer_id", "_day")
        .distinct()
    )
    per_day = found.groupBy("customer_id", "_day").agg(F.count(F.lit(1)).alias("_n")).join(first, "customer_id", "left_semi")
    earlier = F.sum("_n").over(Window.partitionBy("customer_id").orderBy("_day")) - F.col("_n")
    offsets = per_day.select("customer_id", "_day", earlier.alias("_before"))
    key = F.when(F.col("event_type") == "transaction", event_key("_id", "event_ts")).otherwise(F.col("_key"))
    within = Window.partitionBy("customer_id", "_day").orderBy("event_ts", "event_type", "event_key", "amount")
    numbered = found.withColumn("event_key", key).withColumn("_no", F.row_number().over(within))
    return numbered.join(offsets, ["customer_id", "_day"]).select(
        "customer_id", (F.col("_before") + F.col("_no")).alias("event_no"), "event_ts", "event_type", "event_key", "amount"
    )


def golden_customer_record(wh, identities: DataFrame) -> DataFrame:
    """One record per person from all registrations that ``identities`` links.

    Each attribute comes from the newest registration that has it; of equally new
    ones, from the smallest customer id.
    """
    members = current_versions(wh.dim_customer).join(identities.select("customer_id", "unified_id"), "customer_id")
    age = F.timestamp_diff("MICROSECOND", F.col("valid_from"), ts_lit(dt.datetime(2100, 1, 1)))

    def best(name: str) -> Column:
        present = F.col(name).isNotNull() & (F.col(name).cast("string") != "")
        return F.min_by(name, F.when(present, F.struct(age, F.col("customer_id")))).alias(name)

    attributes = ("first_name", "last_name", "email", "mobile", "gender", "date_of_birth")
    return members.groupBy("unified_id").agg(
        *(best(name) for name in attributes), F.min("signup_date").alias("signup_date"), F.count(F.lit(1)).alias("customer_count")
    )


def activity_before_contact(wh) -> DataFrame:
    """Each CRM contact with the customer's last transaction on an earlier day, if any.

    Service staff see from it whether contacts follow recent payments or long silence.
    Of transactions in the same second the one with the greatest key counts.
    """
    payment = F.max(F.struct("transaction_pk", "transaction_amount")).alias("_last")
    payments = wh.fact_transactions.groupBy("customer_id", "transaction_ts").agg(payment)
    payments = payments.select("customer_id", F.col("transaction_ts").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"), "_last.*")
    contacts = wh.stg_crm_interactions.select(
        "interaction_pk", "customer_id", "interaction_date", (midnight("interaction_date") - F.expr("INTERVAL 1 SECOND")).alias("_before")
    )
    found = latest_version(contacts, payments, "customer_id", "_before")
    last = F.col("version")
    return found.select(
        "interaction_pk",
        "customer_id",
        "interaction_date",
        last.transaction_pk.alias("transaction_pk"),
        last.transaction_amount.alias("transaction_amount"),
        F.date_diff("interaction_date", last.valid_from.cast("date")).alias("days_since"),
    )
