"""Quarantine of customer feed rows that fail staging validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import is_bad_date
from ledgerlens.plans.staging import CUSTOMER_ATTRIBUTES, stage_customer


def customer_feed_rejects(raw: DataFrame) -> DataFrame:
    """One row per (feed row, reason): bad dates and conflicting rows.

    A customer conflicts within an extract when its staged rows are not all
    identical; every feed row of that customer and extract is listed.  The
    conflict test is a grouped min/max, so it aggregates map-side.
    """
    staged_cols = [F.col(c) for c in CUSTOMER_ATTRIBUTES]
    staged = stage_customer(raw).select(
        "customer_id", "extract_date", F.struct(*staged_cols).alias("_row")
    )
    conflicts = (
        staged.groupBy("customer_id", "extract_date")
        .agg(F.min("_row").alias("_lo"), F.max("_row").alias("_hi"))
        .where(~F.col("_lo").eqNullSafe(F.col("_hi")))
        .select("customer_id", "extract_date", F.lit(True).alias("_conflict"))
    )
    rows = raw.select("customer_id", "extract_date", "date_of_birth", "signup_date").join(
        conflicts, ["customer_id", "extract_date"], "left"
    )
    reasons = F.array(
        F.when(is_bad_date("date_of_birth"), F.lit("bad_date_of_birth")),
        F.when(is_bad_date("signup_date"), F.lit("bad_signup_date")),
        F.when(F.col("_conflict"), F.lit("conflicting_rows")),
    )
    return rows.select(
        "customer_id",
        "extract_date",
        F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"),
        "date_of_birth",
        "signup_date",
    )
