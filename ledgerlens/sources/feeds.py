"""The four raw feeds and their declared schemas.

Every feed is read under a declared schema, never by inference: inference
turns phone numbers into integers (losing a leading 0 or '+') and would make
the types depend on the file at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMER_FEED = "customer_feed"
ENROLLMENT_FEED = "product_enrollment_feed"
INTERACTION_FEED = "crm_interaction_feed"
TRANSACTION_FEED = "transaction_history_feed"

FEED_NAMES = (CUSTOMER_FEED, ENROLLMENT_FEED, INTERACTION_FEED, TRANSACTION_FEED)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    CUSTOMER_FEED: _schema(
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("mobile", T.StringType()),
        ("gender", T.StringType()),
        ("date_of_birth", T.StringType()),
        ("signup_date", T.StringType()),
        ("extract_date", T.DateType()),
    ),
    ENROLLMENT_FEED: _schema(
        ("product_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("product_type", T.StringType()),
        ("enrollment_date", T.DateType()),
        ("limit", T.DoubleType()),
        ("extract_date", T.DateType()),
    ),
    INTERACTION_FEED: _schema(
        ("interaction_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("interaction_type", T.StringType()),
        ("interaction_date", T.DateType()),
        ("source_file", T.StringType()),
        ("landed_at", T.TimestampNTZType()),
    ),
    TRANSACTION_FEED: _schema(
        ("transaction_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("product_id", T.LongType()),
        ("transaction_amount", T.DoubleType()),
        ("closing_balance", T.DoubleType()),
        ("transaction_date", T.TimestampNTZType()),
        ("status", T.StringType()),
        ("source_file", T.StringType()),
        ("landed_at", T.TimestampNTZType()),
    ),
}


def feed_path(feed_dir: str, name: str) -> str:
    return f"{feed_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    """Read one feed table (Parquet) under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(feed_path(feed_dir, name))
