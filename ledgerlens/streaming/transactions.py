"""Transaction fact and daily totals maintained from the landing stream.

Each micro-batch is staged, reduced to the first-landed copy of each
transaction, and compared with those already in the fact: transactions seen
before are discarded, never overwritten, however late a copy arrives.  The
fact is laid out as ``batch=<id>/day=<date>``: a replayed batch overwrites
only its own folder, and because a key embeds its timestamp, the lookup of
earlier keys reads only the days present in the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import to_second
from ledgerlens.functions.keys import event_key
from ledgerlens.functions.money import cents, rounded
from ledgerlens.operators.sequence import keep_first
from ledgerlens.plans.facts import FACT_TRANSACTION_COLUMNS, fact_transactions
from ledgerlens.plans.staging import stage_transaction_history
from ledgerlens.sources.feeds import SCHEMAS, TRANSACTION_FEED
from ledgerlens.sources.store import VersionedTable, read_or_empty
from ledgerlens.streaming.landing import landing_stream, run_available

# What the fact is made from; its keys follow from these.
TRANSACTION_NUMBERS = ("transaction_id", "customer_id", "product_id", "transaction_amount", "closing_balance", "transaction_ts")
# Tasks that share a day of one batch; each writes a file.
FILES_PER_DAY = 4
FACT_SCHEMA = T.StructType(
    [
        T.StructField("transaction_pk", T.StringType()),
        T.StructField("transaction_date_pk", T.LongType()),
        T.StructField("transaction_time_pk", T.StringType()),
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("transaction_amount", T.DoubleType()),
        T.StructField("closing_balance", T.DoubleType()),
        T.StructField("transaction_ts", T.TimestampNTZType()),
    ]
)
STORED_FACT_SCHEMA = T.StructType(
    list(FACT_SCHEMA.fields) + [T.StructField("batch", T.LongType()), T.StructField("day", T.DateType())]
)
DAILY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_date", T.DateType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("total_cents", T.DecimalType(38, 2)),
    ]
)


class TransactionStream:
    """Fact (and optionally daily totals) kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str, with_totals: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fact_dir = f"{self.root}/fact"
        self.totals = VersionedTable(spark, f"{self.root}/daily_totals", DAILY_TOTALS_SCHEMA) if with_totals else None
        self.listeners = []

    def fact(self) -> DataFrame:
        return read_or_empty(self.spark, self.fact_dir, STORED_FACT_SCHEMA).select(*FACT_TRANSACTION_COLUMNS)

    def new_rows(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """First copies of the transactions first seen in this batch, with their ``day``.

        The stored transactions of the same days take part as copies that landed before all others.
        Rows move once, to the task that writes their part of a day.
        """
        day = F.to_date("transaction_ts").alias("day")
        staged = stage_transaction_history(batch, keep_arrival=True)
        staged = staged.withColumn("transaction_ts", to_second("transaction_ts"))
        days = [r.day for r in staged.select(day).distinct().collect()]
        earlier = read_or_empty(self.spark, self.fact_dir, STORED_FACT_SCHEMA).where(
            (F.col("batch") < batch_id) & F.col("day").isin(days)
        )
        rows = staged.select("landed_at", "source_file", *TRANSACTION_NUMBERS, F.lit(True).alias("_new")).unionByName(
            earlier.select("transaction_id", "transaction_ts", F.lit(False).alias("_new")), allowMissingColumns=True
        )
        placed = rows.select("*", day, F.pmod("transaction_id", F.lit(FILES_PER_DAY)).alias("_part")).repartition("day", "_part")
        first = keep_first(placed, ["day", "_part", "transaction_id", "transaction_ts"], ["_new", "landed_at", "source_file"])
        return first.where("_new").select(*TRANSACTION_NUMBERS, "day")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Text keys are made last, so only numbers move.
        keyed = self.new_rows(batch, batch_id).withColumn("transaction_pk", event_key("transaction_id", "transaction_ts"))
        path = f"{self.fact_dir}/batch={batch_id}"
        rows = fact_transactions(keyed).withColumn("day", F.to_date("transaction_ts"))
        rows.write.mode("overwrite").option("compression", "zstd").partitionBy("day").parquet(path)
        added = self.spark.read.parquet(path)
        if self.totals is not None:
            self._update_totals(added, batch_id)
        for listener in self.listeners:
            listener(added, batch_id)

    def _update_totals(self, added: DataFrame, batch_id: int) -> None:
        delta = added.groupBy(F.col("day").alias("transaction_date")).agg(
            F.count(F.lit(1)).alias("_n"), F.sum(cents("transaction_amount")).alias("_s")
        )
        before = self.totals.read(before=batch_id)
        merged = before.join(delta, "transaction_date", "full_outer").select(
            "transaction_date",
            (F.coalesce("txn_count", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast("bigint").alias("txn_count"),
            (F.coalesce("total_cents", F.lit(0)) + F.coalesce("_s", F.lit(0))).cast("decimal(38,2)").alias("total_cents"),
        )
        self.totals.write(merged, batch_id)

    def daily_totals(self) -> DataFrame:
        return self.totals.read().select(
            "transaction_date", "txn_count", rounded(F.col("total_cents"), 2).alias("total_amount")
        )

    def run(self, landing_dir: str, checkpoint_dir: str) -> None:
        """Consume everything landed so far (resumes from ``checkpoint_dir``)."""
        stream = landing_stream(self.spark, landing_dir, SCHEMAS[TRANSACTION_FEED])
        run_available(stream.writeStream.foreachBatch(self.process), checkpoint_dir)
