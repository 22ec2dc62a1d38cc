"""Dimensions: customer and product versions, interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.history import HistorySpec
from ledgerlens.plans.staging import CUSTOMER_ATTRIBUTES

# Customers: every attribute is tracked; a customer missing from an extract
# keeps its open version.
CUSTOMER_HISTORY = HistorySpec(
    key="customer_id",
    columns=CUSTOMER_ATTRIBUTES,
    tracked=CUSTOMER_ATTRIBUTES,
    close_missing=False,
)

# Enrollments: keyed by the enrollment hash; type and limit are tracked and an
# enrollment missing from an extract is closed.
ENROLLMENT_HISTORY = HistorySpec(
    key="enrollment_pk",
    columns=("product_id", "customer_id", "enrollment_date", "product_type", "credit_limit"),
    tracked=("product_type", "credit_limit"),
    close_missing=True,
)


def customer_history_input(stg_customer: DataFrame) -> DataFrame:
    """Staged customers with the run time of their extract."""
    return stg_customer.withColumn("run_ts", F.col("extract_date").cast("timestamp_ntz"))


def enrollment_history_input(stg_enrollments: DataFrame) -> DataFrame:
    """Staged enrollments as the history stores them (type upper-cased)."""
    return stg_enrollments.select(
        "enrollment_pk",
        "product_id",
        "customer_id",
        "enrollment_date",
        F.upper("product_type").alias("product_type"),
        "credit_limit",
        "extract_date",
        F.col("extract_date").cast("timestamp_ntz").alias("run_ts"),
    )


def dim_customer(history: DataFrame) -> DataFrame:
    """Every customer version with its validity and a current-row flag."""
    return history.select(
        "customer_id",
        *CUSTOMER_ATTRIBUTES,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def dim_product(history: DataFrame) -> DataFrame:
    """Every enrollment version: id, type, validity and current-row flag."""
    return history.select(
        "enrollment_pk",
        "product_id",
        "product_type",
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def dim_interactions(stg_interactions: DataFrame) -> DataFrame:
    """One row per interaction whose type is not blank (type as staged)."""
    return stg_interactions.where(F.trim("interaction_type") != "").select(
        "interaction_pk", "interaction_id", "interaction_type"
    )
