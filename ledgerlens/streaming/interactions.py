"""Daily CRM contact counts per channel, maintained from the landing stream.

Every arriving row counts.  Distinct customers per (day, channel) need the
set of customers already counted, which is kept as an append-only member
table laid out ``batch=<id>/day=<date>``; a batch adds only members not seen
before, reading just the days it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.text import trimmed_lower
from ledgerlens.sources.feeds import INTERACTION_FEED, SCHEMAS
from ledgerlens.sources.store import VersionedTable, read_or_empty
from ledgerlens.streaming.landing import landing_stream, run_available

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("interaction_date", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("interactions", T.LongType()),
        T.StructField("customers", T.LongType()),
    ]
)
MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("batch", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)


def channel(col: str = "interaction_type"):
    """Trimmed, lower-cased type; NULL or empty is 'unknown'."""
    return F.coalesce(F.nullif(trimmed_lower(col), F.lit("")), F.lit("unknown"))


class InteractionCounts:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.members_dir = f"{self.root}/members"
        self.counts = VersionedTable(spark, f"{self.root}/daily_counts", COUNTS_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.col("interaction_date").alias("day"), channel().alias("channel"), "customer_id").persist()
        days = [r.day for r in rows.select("day").distinct().collect()]
        earlier = read_or_empty(self.spark, self.members_dir, MEMBER_SCHEMA).where(
            (F.col("batch") < batch_id) & F.col("day").isin(days)
        )
        fresh = (
            rows.where(F.col("customer_id").isNotNull())
            .select("day", "channel", "customer_id")
            .distinct()
            .join(earlier.select("day", "channel", "customer_id"), ["day", "channel", "customer_id"], "left_anti")
        )
        path = f"{self.members_dir}/batch={batch_id}"
        fresh.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)
        new_members = self.spark.read.parquet(path).groupBy("day", "channel").agg(F.count(F.lit(1)).alias("_c"))
        seen = rows.groupBy("day", "channel").agg(F.count(F.lit(1)).alias("_n"))
        delta = seen.join(new_members, ["day", "channel"], "left").withColumnRenamed("day", "interaction_date")
        before = self.counts.read(before=batch_id)
        merged = before.join(delta, ["interaction_date", "channel"], "full_outer").select(
            "interaction_date",
            "channel",
            (F.coalesce("interactions", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("bigint").alias("interactions"),
            (F.coalesce("customers", F.lit(0)) + F.coalesce("_c", F.lit(0))).cast("bigint").alias("customers"),
        )
        self.counts.write(merged, batch_id)
        rows.unpersist()

    def result(self) -> DataFrame:
        return self.counts.read()

    def run(self, landing_dir: str, checkpoint_dir: str) -> None:
        stream = landing_stream(self.spark, landing_dir, SCHEMAS[INTERACTION_FEED])
        run_available(stream.writeStream.foreachBatch(self.process), checkpoint_dir)
