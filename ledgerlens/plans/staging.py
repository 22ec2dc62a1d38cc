"""Staging: type, clean and key every feed row.

Staging keeps one row per feed row (repeats included); deduplication belongs
to history and facts.  Every function is a single projection fused into the
scan of the feed, except the numbering of repeated interaction ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import split_timestamp, strict_date
from ledgerlens.functions.keys import event_key, surrogate_key
from ledgerlens.functions.text import normalize_phone, trimmed, trimmed_lower
from ledgerlens.operators.sequence import numbered_occurrences

CUSTOMER_ATTRIBUTES = (
    "first_name",
    "last_name",
    "email",
    "mobile",
    "gender",
    "date_of_birth",
    "signup_date",
)


def stage_customer(raw: DataFrame) -> DataFrame:
    """Trim names, lower e-mail and gender, localize mobiles and parse dates."""
    return raw.select(
        F.col("customer_id"),
        trimmed("first_name").alias("first_name"),
        trimmed("last_name").alias("last_name"),
        trimmed_lower("email").alias("email"),
        normalize_phone("mobile").alias("mobile"),
        trimmed_lower("gender").alias("gender"),
        strict_date("date_of_birth").alias("date_of_birth"),
        strict_date("signup_date").alias("signup_date"),
        F.col("extract_date"),
    )


def stage_crm_interactions(raw: DataFrame) -> DataFrame:
    """Lower-case the type (untrimmed) and key every row by (id, occurrence).

    The CRM reuses interaction ids; the rows of each id are numbered by date,
    customer, upper-cased trimmed type and lower-cased type (NULLs first),
    and the key hashes id and number.  Rows that tie on all of these give the
    same staged values, so which of them gets which number does not matter.
    """
    ordered = raw.select(
        "interaction_id",
        "interaction_date",
        "customer_id",
        F.upper(F.trim("interaction_type")).alias("_type_upper"),
        F.lower("interaction_type").alias("interaction_type"),
    )
    numbered = numbered_occurrences(
        ordered, "interaction_id", ["interaction_date", "customer_id", "_type_upper", "interaction_type"]
    )
    return numbered.select(
        surrogate_key("interaction_id", "occurrence").alias("interaction_pk"),
        "interaction_id",
        "customer_id",
        "interaction_type",
        "interaction_date",
    )


def stage_product_enrollments(raw: DataFrame) -> DataFrame:
    """Key enrollments by (product, customer, raw type text) and trim the type."""
    return raw.select(
        surrogate_key("product_id", "customer_id", "product_type").alias("enrollment_pk"),
        "product_id",
        "customer_id",
        trimmed("product_type").alias("product_type"),
        "enrollment_date",
        F.col("limit").alias("credit_limit"),
        "extract_date",
    )


def stage_transaction_history(raw: DataFrame, keep_arrival: bool = False) -> DataFrame:
    """Split the timestamp into date and time label and key by (id, second).

    ``keep_arrival`` keeps ``source_file`` and ``landed_at`` for the fact,
    which picks the first-landed copy of a repeated key.
    """
    ts = F.col("transaction_date")
    day, time_label = split_timestamp(ts)
    cols = [
        event_key("transaction_id", ts).alias("transaction_pk"),
        "transaction_id",
        "customer_id",
        "product_id",
        "transaction_amount",
        "closing_balance",
        ts.alias("transaction_ts"),
        day.alias("transaction_date"),
        time_label.alias("transaction_time"),
        "status",
    ]
    if keep_arrival:
        cols += ["source_file", "landed_at"]
    return raw.select(*cols)
