"""The customer profile kept current while transactions and interactions
stream in.

Two per-customer state tables are updated in place (one version per
micro-batch): transaction figures from the new distinct transactions of each
batch of the transaction stream, and interaction figures from each batch of
the interaction stream.  The profile joins the current customers with both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import key_of, key_to_date, window_bounds
from ledgerlens.functions.money import cents, rounded
from ledgerlens.operators.history import current_versions
from ledgerlens.sources.feeds import INTERACTION_FEED, SCHEMAS
from ledgerlens.sources.store import VersionedTable
from ledgerlens.streaming.landing import landing_stream, run_available
from ledgerlens.streaming.transactions import TransactionStream

TX_STATE = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("txn_count_90d", T.LongType()),
        T.StructField("window_cents", T.DecimalType(38, 2)),
        T.StructField("last_tx_key", T.LongType()),
        T.StructField("lifetime_cents", T.DecimalType(38, 2)),
    ]
)
INTERACTION_STATE = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("interactions_90d", T.LongType()),
        T.StructField("last_in_key", T.LongType()),
    ]
)


def _add(a: str, b: str, dtype: str):
    return (F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))).cast(dtype)


class LiveProfile:
    def __init__(self, spark: SparkSession, root: str, as_of: dt.date, days: int = 90):
        self.spark = spark
        self.root = root.rstrip("/")
        lo, hi = window_bounds(as_of, days)
        self.lo, self.hi = key_of(lo), key_of(hi)
        self.tx_state = VersionedTable(spark, f"{self.root}/transaction_state", TX_STATE)
        self.in_state = VersionedTable(spark, f"{self.root}/interaction_state", INTERACTION_STATE)
        self.transactions = TransactionStream(spark, f"{self.root}/transactions")
        self.transactions.listeners.append(self._on_transactions)

    def _in_window(self, key: str):
        return F.col(key).between(self.lo, self.hi)

    def _on_transactions(self, added: DataFrame, batch_id: int) -> None:
        amount = F.col("transaction_amount")
        hit = self._in_window("transaction_date_pk") & amount.isNotNull() & (amount != 0)
        delta = (
            added.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(
                F.count(F.when(hit, 1)).alias("_n"),
                F.sum(F.when(hit, cents(amount))).alias("_w"),
                F.max(F.when(hit, F.col("transaction_date_pk"))).alias("_k"),
                F.sum(cents(amount)).alias("_l"),
            )
        )
        merged = self.tx_state.read(before=batch_id).join(delta, "customer_id", "full_outer").select(
            "customer_id",
            _add("txn_count_90d", "_n", "bigint").alias("txn_count_90d"),
            _add("window_cents", "_w", "decimal(38,2)").alias("window_cents"),
            F.greatest("last_tx_key", "_k").alias("last_tx_key"),
            _add("lifetime_cents", "_l", "decimal(38,2)").alias("lifetime_cents"),
        )
        self.tx_state.write(merged, batch_id)

    def _on_interactions(self, batch: DataFrame, batch_id: int) -> None:
        d = F.col("interaction_date")
        key = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")
        delta = (
            batch.where(F.col("customer_id").isNotNull())
            .select("customer_id", key.alias("_key"))
            .where(self._in_window("_key"))
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.max("_key").alias("_k"))
        )
        merged = self.in_state.read(before=batch_id).join(delta, "customer_id", "full_outer").select(
            "customer_id",
            _add("interactions_90d", "_n", "bigint").alias("interactions_90d"),
            F.greatest("last_in_key", "_k").alias("last_in_key"),
        )
        self.in_state.write(merged, batch_id)

    def run_transactions(self, landing_dir: str, checkpoint_dir: str) -> None:
        self.transactions.run(landing_dir, checkpoint_dir)

    def run_interactions(self, landing_dir: str, checkpoint_dir: str) -> None:
        stream = landing_stream(self.spark, landing_dir, SCHEMAS[INTERACTION_FEED])
        run_available(stream.writeStream.foreachBatch(self._on_interactions), checkpoint_dir)

    def profile(self, dim_customer: DataFrame) -> DataFrame:
        customers = current_versions(dim_customer).select("customer_id")
        joined = customers.join(self.tx_state.read(), "customer_id", "left").join(
            self.in_state.read(), "customer_id", "left"
        )
        count = F.coalesce(F.col("txn_count_90d"), F.lit(0)).cast("bigint")
        active = (count > 0) | (F.coalesce(F.col("interactions_90d"), F.lit(0)) > 0)
        return joined.select(
            "customer_id",
            active.alias("is_active90"),
            count.alias("txn_count_90d"),
            F.coalesce(rounded(F.col("window_cents"), 2), F.lit(0.0)).alias("txn_amount_90d"),
            key_to_date("last_tx_key").alias("last_transaction_date"),
            key_to_date("last_in_key").alias("last_interaction_date"),
            F.coalesce(rounded(F.col("lifetime_cents"), 0), F.lit(0.0)).alias("total_txn_value_lifetime"),
        )
