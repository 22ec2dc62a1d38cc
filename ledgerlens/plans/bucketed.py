"""Profiles of any reporting date from tables that are stored in buckets of customers.

Customers, their activity per day and their holdings are kept in the same number of
buckets by customer id.  Rows of a customer then lie in the same bucket of every table,
so profiles are joined and added up where they lie, without a shuffle.  All three tables
are small per customer (at most a row a day), however many transactions one has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_key, date_lit, window_bounds
from ledgerlens.operators.history import current_versions
from ledgerlens.plans.daily_activity import DailyActivity
from ledgerlens.plans.marts import assembled_profiles, holdings
from ledgerlens.plans.staging import CUSTOMER_ATTRIBUTES

TABLES = ("profile_customers", "profile_days", "profile_holdings")


def store_profile_tables(wh, activity: DailyActivity, path: str, database: str = "gold", buckets: int = 200) -> None:
    """Write the three tables into the new folder ``path``, under names in ``database``.

    Choose ``buckets`` so that one bucket of a year of days fits an executor's memory.
    """
    spark = wh.spark
    customers = current_versions(wh.dim_customer).select("customer_id", *CUSTOMER_ATTRIBUTES)
    held = holdings(wh.fact_product_enrollments, wh.dim_product)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, df in zip(TABLES, (customers, activity.sums(), held), strict=True):
        writer = df.repartition(buckets, "customer_id").write.mode("overwrite").bucketBy(buckets, "customer_id").sortBy("customer_id")
        writer.option("path", f"{path}/{name}").saveAsTable(f"{database}.{name}")


def profiles_at(spark: SparkSession, as_of: dt.date, days: int = 90, database: str = "gold") -> DataFrame:
    """The profile of every current customer for a reporting date, active or not."""
    customers, activity, held = (spark.table(f"{database}.{name}") for name in TABLES)
    first, last = window_bounds(as_of, days)
    day = F.col("activity_date")
    within = day.between(date_lit(first), date_lit(last))
    metrics = activity.groupBy("customer_id").agg(
        F.sum(F.when(within, F.col("txn_count"))).alias("txn_count_90d"),
        F.sum(F.when(within, F.col("txn_cents"))).alias("_window_sum"),
        F.max(F.when(within & (F.col("txn_count") > 0), date_key(day))).alias("_last_key"),
        F.sum("txn_cents").alias("_lifetime_sum"),
        F.sum(F.when(within, F.col("interaction_count"))).alias("interactions_90d"),
        F.max(F.when(within & (F.col("interaction_count") > 0), day)).alias("last_interaction_date"),
    )
    return assembled_profiles(customers.join(metrics, "customer_id", "left").join(held, "customer_id", "left"))
