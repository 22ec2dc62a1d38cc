"""Persisted customer and enrollment history, one run per extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.plans import dimensions as dims
from ledgerlens.plans import staging
from ledgerlens.plans.warehouse import extract_runs
from ledgerlens.sources import feeds
from ledgerlens.sources.store import HistoryStore

CUSTOMER_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("mobile", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
    ]
)

ENROLLMENT_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("enrollment_pk", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("enrollment_date", T.DateType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("credit_limit", T.DoubleType()),
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
    ]
)


def customer_store(spark: SparkSession, path: str) -> HistoryStore:
    return HistoryStore(spark, path, dims.CUSTOMER_HISTORY, CUSTOMER_HISTORY_SCHEMA)


def enrollment_store(spark: SparkSession, path: str) -> HistoryStore:
    return HistoryStore(spark, path, dims.ENROLLMENT_HISTORY, ENROLLMENT_HISTORY_SCHEMA)


def run_time(extract: dt.date) -> dt.datetime:
    """Each extract is applied as of its own date at midnight."""
    return dt.datetime.combine(extract, dt.time())


def customer_extract(stg_customer: DataFrame, extract: dt.date) -> DataFrame:
    return stg_customer.where(F.col("extract_date") == F.lit(str(extract)).cast("date"))


def enrollment_extract(stg_enrollments: DataFrame, extract: dt.date) -> DataFrame:
    rows = dims.enrollment_history_input(stg_enrollments)
    return rows.where(F.col("extract_date") == F.lit(str(extract)).cast("date"))


def apply_customer_extracts(store: HistoryStore, raw_customers: DataFrame, extracts: list[dt.date] | None = None) -> list[bool]:
    """Apply customer extracts in date order, one committed run each."""
    stg = staging.stage_customer(raw_customers)
    extracts = extracts if extracts is not None else extract_runs(raw_customers)
    return [store.apply(customer_extract(stg, d), run_time(d)) for d in sorted(extracts)]


def apply_enrollment_extracts(store: HistoryStore, raw_enrollments: DataFrame, extracts: list[dt.date] | None = None) -> list[bool]:
    """Apply enrollment extracts in date order, one committed run each."""
    stg = staging.stage_product_enrollments(raw_enrollments)
    extracts = extracts if extracts is not None else extract_runs(raw_enrollments)
    return [store.apply(enrollment_extract(stg, d), run_time(d)) for d in sorted(extracts)]


def snapshot_customer_history(spark: SparkSession, feed_dir: str, store_path: str) -> DataFrame:
    store = customer_store(spark, store_path)
    apply_customer_extracts(store, feeds.read_feed(spark, feed_dir, feeds.CUSTOMER_FEED))
    return store.read()


def snapshot_enrollment_history(spark: SparkSession, feed_dir: str, store_path: str) -> DataFrame:
    store = enrollment_store(spark, store_path)
    apply_enrollment_extracts(store, feeds.read_feed(spark, feed_dir, feeds.ENROLLMENT_FEED))
    return store.read()


def work_in_enrollment_extract(store: HistoryStore, raw_enrollments: DataFrame, extract: dt.date) -> bool:
    """Apply an enrollment extract that may have arrived after newer ones.

    ``raw_enrollments`` holds the late extract and all newer ones.  False when the
    extract was applied before.
    """
    stg = staging.stage_product_enrollments(raw_enrollments)
    newer = [ts for ts in store.run_times() if ts > run_time(extract)]
    return store.apply_late(enrollment_extract(stg, extract), run_time(extract), {ts: enrollment_extract(stg, ts.date()) for ts in newer})
