"""Transactions that stand out from the recent ones of their account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.aggregates import nonzero
from ledgerlens.functions.dates import to_second
from ledgerlens.functions.money import cents
from ledgerlens.operators.sequence import keep_first


def unusual_transactions(staged: DataFrame, days: int = 90, times: int = 10, fewest: int = 10) -> DataFrame:
    """Transactions of more than ``times`` the mean size of those in the ``days`` times 24 hours before.

    ``staged`` holds staged transactions with their arrival.  Size is the amount
    without its sign; accounts with fewer than ``fewest`` transactions in that
    time are left alone.

    The past of a second is put together from the earlier seconds of its day,
    the whole days before, and the later part of the day on which it begins.  So no
    window holds more than the seconds of two days, however busy the account.
    """
    columns = ["transaction_pk", "landed_at", "source_file", "transaction_amount", "product_id", "transaction_ts"]
    first = keep_first(staged.select(*columns), "transaction_pk", ["landed_at", "source_file", "transaction_amount"])
    rows = first.where(F.col("product_id").isNotNull() & nonzero("transaction_amount")).select(
        "transaction_pk",
        "product_id",
        to_second("transaction_ts").alias("transaction_ts"),
        "transaction_amount",
        F.abs(cents("transaction_amount")).alias("_size"),
    )
    ts = F.col("transaction_ts")
    second = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts).cast("int")
    seconds = rows.groupBy("product_id", F.unix_date(F.to_date(ts)).alias("_day"), second.alias("_second")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_size").alias("_sum"), F.max("_size").alias("_most")
    )

    # Each second also asks, without adding anything, on the day on which its past begins.
    asking = seconds.select(
        "product_id", (F.col("_day") - days).alias("_day"), "_second", F.lit(0).alias("_n"), F.lit(0).alias("_sum"), "_most", F.lit(True).alias("_asks")
    )
    both = seconds.withColumn("_asks", F.lit(False)).unionByName(asking)
    day = Window.partitionBy("product_id", "_day")
    earlier = day.orderBy("_second").rangeBetween(Window.unboundedPreceding, -1)

    def part(name: str):
        before = F.coalesce(F.sum(name).over(earlier), F.lit(0))
        return F.when(F.col("_asks"), F.sum(name).over(day) - before).otherwise(before).alias(name)

    parts = both.select("product_id", F.when(F.col("_asks"), F.col("_day") + days).otherwise(F.col("_day")).alias("_day"), "_second", "_most", part("_n"), part("_sum"))
    ends = parts.groupBy("product_id", "_day", "_second").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"), F.max("_most").alias("_most"))
    between = Window.partitionBy("product_id").orderBy("_day").rangeBetween(1 - days, -1)
    totals = seconds.groupBy("product_id", "_day").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    whole = totals.select("product_id", "_day", *(F.coalesce(F.sum(c).over(between), F.lit(0)).alias(f"_days{c}") for c in ("_n", "_sum")))

    def unusual(size: str):
        return (F.col("past_count") >= fewest) & (F.col(size) * F.col("past_count") > times * F.col("_past"))

    past = ends.join(whole, ["product_id", "_day"]).select(
        "product_id",
        F.timestamp_add("SECOND", F.col("_second"), F.date_from_unix_date("_day").cast("timestamp_ntz")).alias("transaction_ts"),
        (F.col("_n") + F.col("_days_n")).alias("past_count"),
        (F.col("_sum") + F.col("_days_sum")).cast("decimal(30,2)").alias("_past"),
        "_most",
    )
    # Few seconds hold an unusual transaction, so few rows are looked up.
    return rows.join(past.where(unusual("_most")).drop("_most"), ["product_id", "transaction_ts"]).where(unusual("_size")).select(
        "transaction_pk",
        "product_id",
        "transaction_ts",
        "transaction_amount",
        "past_count",
        (F.col("_past").cast("double") / F.col("past_count")).alias("past_mean"),
    )
