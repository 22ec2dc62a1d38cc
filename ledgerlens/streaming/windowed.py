"""Hourly transaction totals with a lateness allowance (event-time watermark).

Windows are finalized once the watermark - the newest transaction time seen
minus the allowance - passes their end, and only then emitted (append mode).
Rows arriving after their window was finalized are dropped by the engine;
repeated copies of a transaction key are dropped within the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import to_second
from ledgerlens.functions.money import cents
from ledgerlens.sources.feeds import SCHEMAS, TRANSACTION_FEED
from ledgerlens.sources.store import read_or_empty
from ledgerlens.streaming.landing import landing_stream, run_available

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("total_cents", T.DecimalType(38, 2)),
    ]
)


def hourly_totals(stream: DataFrame, lateness: str = "2 days") -> DataFrame:
    event_time = F.col("transaction_date").cast("timestamp").alias("event_time")
    # The numbers that a transaction key is made of take a fraction of its room in the state.
    second = to_second("transaction_date").alias("second")
    rows = stream.select("transaction_id", second, event_time, "transaction_amount")
    deduped = rows.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(["transaction_id", "second"])
    return deduped.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum(cents("transaction_amount")).alias("total_cents")
    ).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "txn_count",
        F.col("total_cents").cast("decimal(38,2)").alias("total_cents"),
    )


def run_hourly_totals(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, lateness: str = "2 days") -> None:
    stream = landing_stream(spark, landing_dir, SCHEMAS[TRANSACTION_FEED])
    writer = hourly_totals(stream, lateness).writeStream.format("parquet").outputMode("append")
    run_available(writer, checkpoint_dir, out_dir)


def read_hourly_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Finalized hourly windows, as wall-clock (zone-free) timestamps."""
    df = read_or_empty(spark, out_dir, HOURLY_SCHEMA)
    return df.select(
        F.col("window_start").cast("timestamp_ntz").alias("window_start"),
        F.col("window_end").cast("timestamp_ntz").alias("window_end"),
        "txn_count",
        F.col("total_cents").cast("double").alias("total_amount"),
    )
