"""Churn-risk scores and value segments for current customers (Spark MLlib).

Both start from per-customer features computed as of a reporting date from
the facts (only events on or before that date), so the same code builds the
training set at an earlier date and the scoring set at the reporting date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_lit, key_of, key_to_date
from ledgerlens.operators.history import current_versions
from ledgerlens.plans import marts

FEATURES = (
    "txn_count_90d",
    "txn_amount_90d_log",
    "interactions_90d",
    "days_since_activity",
    "never_active",
    "lifetime_log",
    "products_held_count",
    "tenure_days",
)


def _signed_log(col):
    return F.signum(col) * F.log1p(F.abs(col))


def customer_features(wh, at: dt.date, days: int = 90) -> DataFrame:
    """Activity, value and holdings features of current customers as of ``at``."""
    limit = key_of(at)
    tx = wh.fact_transactions.where(F.col("transaction_date_pk") <= limit)
    intr = wh.interaction_events.where(F.col("interaction_date_pk") <= limit)
    metrics = marts.transaction_metrics(tx, at, days)
    contacts = marts.interaction_activity(intr, at, days)
    last_any = (
        tx.select("customer_id", F.col("transaction_date_pk").alias("_k"))
        .unionByName(intr.select("customer_id", F.col("interaction_date_pk").alias("_k")))
        .where(F.col("customer_id").isNotNull() & F.col("_k").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("_k").alias("_last"))
    )
    held = marts.holdings(wh.fact_product_enrollments, wh.dim_product).select("customer_id", "products_held_count")
    customers = current_versions(wh.dim_customer).select("customer_id", "signup_date")
    j = (
        customers.join(metrics, "customer_id", "left")
        .join(contacts, "customer_id", "left")
        .join(last_any, "customer_id", "left")
        .join(held, "customer_id", "left")
    )
    at_col = date_lit(at)
    return j.select(
        "customer_id",
        F.coalesce("txn_count_90d", F.lit(0)).cast("double").alias("txn_count_90d"),
        _signed_log(F.coalesce(F.col("_window_sum").cast("double"), F.lit(0.0))).alias("txn_amount_90d_log"),
        F.coalesce("interactions_90d", F.lit(0)).cast("double").alias("interactions_90d"),
        F.coalesce(F.datediff(at_col, key_to_date("_last")), F.lit(0)).cast("double").alias("days_since_activity"),
        F.col("_last").isNull().cast("double").alias("never_active"),
        _signed_log(F.coalesce(F.col("_lifetime_sum").cast("double"), F.lit(0.0))).alias("lifetime_log"),
        F.coalesce("products_held_count", F.lit(0)).cast("double").alias("products_held_count"),
        F.greatest(F.coalesce(F.datediff(at_col, "signup_date"), F.lit(0)), F.lit(0)).cast("double").alias("tenure_days"),
    )


def inactive_after(wh, at: dt.date, days: int = 90) -> DataFrame:
    """Label 1.0 for customers with no transaction or interaction in the
    ``days`` days after ``at``."""
    lo, hi = key_of(at + dt.timedelta(days=1)), key_of(at + dt.timedelta(days=days))
    tx = wh.fact_transactions.where(
        F.col("transaction_date_pk").between(lo, hi) & (F.col("transaction_amount") != 0)
    ).select("customer_id")
    intr = wh.interaction_events.where(F.col("interaction_date_pk").between(lo, hi)).select("customer_id")
    active = tx.unionByName(intr).where(F.col("customer_id").isNotNull()).distinct().withColumn("_active", F.lit(1))
    customers = current_versions(wh.dim_customer).select("customer_id")
    return customers.join(active, "customer_id", "left").select(
        "customer_id", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0).alias("label")
    )


def _holdout(df: DataFrame, share: float = 0.2, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Split by a seeded hash of the customer id (independent of partitioning)."""
    h = F.pmod(F.xxhash64(F.lit(seed), F.col("customer_id")), F.lit(1000))
    return df.where(h >= int(share * 1000)), df.where(h < int(share * 1000))


def churn_model(wh, as_of: dt.date | None = None, days: int = 90):
    """Fit on features at ``as_of - days`` with labels from the following
    ``days`` days; returns (model, held-out area under ROC)."""
    as_of = as_of or wh.period.as_of
    train_at = as_of - dt.timedelta(days=days)
    data = customer_features(wh, train_at, days).join(inactive_after(wh, train_at, days), "customer_id")
    # iterative fitting re-reads its input: keep the (per-customer, small) set
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    train, test = _holdout(data)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    data.unpersist()
    return model, auc


def churn_risk_scores(wh, as_of: dt.date | None = None, days: int = 90) -> DataFrame:
    """Probability that each current customer is inactive in the next ``days``
    days, with a risk band."""
    as_of = as_of or wh.period.as_of
    model, _ = churn_model(wh, as_of, days)
    scored = model.transform(customer_features(wh, as_of, days))
    prob = vector_to_array("probability")[1]
    band = F.when(prob >= 0.7, "high").when(prob >= 0.4, "medium").otherwise("low")
    return scored.select(
        "customer_id",
        prob.alias("churn_risk"),
        band.alias("risk_band"),
        "txn_count_90d",
        "interactions_90d",
        "days_since_activity",
    )


SEGMENT_FEATURES = ("lifetime_log", "txn_count_90d", "txn_amount_90d_log", "interactions_90d", "products_held_count")


def value_segments(wh, k: int = 4, seed: int = 11, as_of: dt.date | None = None) -> DataFrame:
    """K-means segments of current customers on standardized value and
    engagement features; segments are numbered by rising mean lifetime value."""
    as_of = as_of or wh.period.as_of
    feats = customer_features(wh, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="_cluster", k=k, seed=seed),
        ]
    )
    assigned = pipeline.fit(feats).transform(feats)
    # k rows: one per cluster, ranked by mean lifetime value
    order = assigned.groupBy("_cluster").agg(F.avg("lifetime_log").alias("_v"))
    ranked = order.select("_cluster", F.row_number().over(Window.orderBy("_v", "_cluster")).cast("int").alias("segment"))
    return assigned.join(F.broadcast(ranked), "_cluster").select(
        "customer_id",
        "segment",
        "lifetime_log",
        "txn_count_90d",
        "txn_amount_90d_log",
        "interactions_90d",
        "products_held_count",
    )

