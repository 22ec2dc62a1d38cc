"""Activity figures per customer and day, kept up to date from run to run.

Figures of a day add up to those of any window, so the profile of any reporting date
comes from this small table, without old transactions.  Each run adds partial sums for
the rows that landed since the last one:

* ``sums/run=<n>`` - counts and cent sums per customer and day, in order of the days;
* ``keys/run=<n>`` - the transactions counted, so that later deliveries count nothing;
* ``_runs``        - how far each run has read the feeds, written last.

A run that stops half-way is invisible and written over when it is run again.  The
table has a single writer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.aggregates import nonzero
from ledgerlens.functions.dates import date_lit, ts_lit, window_bounds
from ledgerlens.functions.money import cents, rounded
from ledgerlens.operators.sequence import keep_first
from ledgerlens.plans.staging import stage_transaction_history
from ledgerlens.sources.store import publish_table, read_or_empty

RUNS_SCHEMA = T.StructType([T.StructField("run", T.LongType()), T.StructField("until", T.TimestampNTZType())])
KEYS_SCHEMA = T.StructType([T.StructField("transaction_pk", T.StringType()), T.StructField("activity_date", T.DateType())])
SUMS_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("activity_date", T.DateType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("txn_cents", T.DecimalType(28, 2)),
        T.StructField("interaction_count", T.LongType()),
    ]
)
RUN = T.StructField("run", T.LongType())


class DailyActivity:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _runs(self) -> list[tuple[int, dt.datetime]]:
        return sorted(tuple(r) for r in read_or_empty(self.spark, f"{self.path}/_runs", RUNS_SCHEMA).collect())

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of completed runs."""
        done = [run for run, _ in self._runs()]
        return read_or_empty(self.spark, f"{self.path}/{name}", T.StructType([*schema.fields, RUN])).where(F.col("run").isin(done))

    def _new_transactions(self, landed: DataFrame) -> DataFrame:
        """The copy of each transaction that landed first, unless an earlier run had one."""
        copies = stage_transaction_history(landed, keep_arrival=True).select(
            "transaction_pk", F.col("transaction_date").alias("activity_date"), "landed_at", "source_file", "transaction_amount", "customer_id"
        )
        first = keep_first(copies, ["transaction_pk", "activity_date"], ["landed_at", "source_file"])
        # A transaction keeps its day, so only keys of days that have new rows are looked up.
        days = [r.activity_date for r in copies.select("activity_date").distinct().collect()]
        counted = self._read("keys", KEYS_SCHEMA).where(F.col("activity_date").isin(days))
        return first.join(counted, ["transaction_pk", "activity_date"], "left_anti")

    def update(self, transactions: DataFrame, interactions: DataFrame, until: dt.datetime | None = None) -> bool:
        """Add the rows of both feeds that landed since the last run and before ``until``.

        Without ``until`` all new rows are added.  False when earlier runs have read that far.
        """
        runs = self._runs()
        since = runs[-1][1] if runs else None
        if until is None:
            newest = [feed.agg(F.max("landed_at")).first()[0] for feed in (transactions, interactions)]
            until = max((t for t in newest if t), default=dt.datetime(1970, 1, 1)) + dt.timedelta(microseconds=1)
        if since and until <= since:
            return False
        run = 1 + (runs[-1][0] if runs else 0)
        landed = F.col("landed_at") < ts_lit(until)
        if since:
            landed &= F.col("landed_at") >= ts_lit(since)

        fresh = self._new_transactions(transactions.where(landed))
        keys = fresh.select("transaction_pk", "activity_date", "customer_id", "transaction_amount")
        keys = publish_table(keys, f"{self.path}/keys/run={run}", cluster_by=["activity_date", "transaction_pk"])
        known = F.col("customer_id").isNotNull()
        paid = keys.where(known & nonzero(F.col("transaction_amount"))).select(
            "customer_id", "activity_date", F.lit(1).alias("_txn"), cents("transaction_amount").alias("_cents"), F.lit(0).alias("_contact")
        )
        contacts = interactions.where(landed & known).select(
            "customer_id", F.col("interaction_date").alias("activity_date"), F.lit(0).alias("_txn"), cents(F.lit(0)).alias("_cents"), F.lit(1).alias("_contact")
        )
        sums = paid.unionByName(contacts).groupBy("customer_id", "activity_date").agg(
            F.sum("_txn").alias("txn_count"), F.sum("_cents").cast("decimal(28,2)").alias("txn_cents"), F.sum("_contact").alias("interaction_count")
        )
        publish_table(sums, f"{self.path}/sums/run={run}", cluster_by=["activity_date", "customer_id"])
        self.spark.createDataFrame([(run, until)], RUNS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/_runs")
        return True

    def sums(self) -> DataFrame:
        """Counts and exact sums (``txn_cents``) of every customer and day with a non-zero transaction or a contact."""
        return self._read("sums", SUMS_SCHEMA).groupBy("customer_id", "activity_date").agg(
            F.sum("txn_count").alias("txn_count"),
            F.sum("txn_cents").cast("decimal(28,2)").alias("txn_cents"),
            F.sum("interaction_count").alias("interaction_count"),
        )

    def days(self) -> DataFrame:
        """The same with amounts as numbers of currency units."""
        return self.sums().select("customer_id", "activity_date", "txn_count", rounded(F.col("txn_cents"), 2).alias("txn_amount"), "interaction_count")

    def window(self, as_of: dt.date, days: int = 90) -> DataFrame:
        """The profile's activity figures for a reporting date; only days of the window are read."""
        first, last = window_bounds(as_of, days)
        within = self._read("sums", SUMS_SCHEMA).where(F.col("activity_date").between(date_lit(first), date_lit(last)))
        return within.groupBy("customer_id").agg(
            F.sum("txn_count").alias("txn_count_90d"),
            rounded(F.sum("txn_cents"), 2).alias("txn_amount_90d"),
            F.max(F.when(F.col("txn_count") > 0, F.col("activity_date"))).alias("last_transaction_date"),
            F.max(F.when(F.col("interaction_count") > 0, F.col("activity_date"))).alias("last_interaction_date"),
        )
