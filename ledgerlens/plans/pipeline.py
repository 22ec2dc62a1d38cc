"""The scheduled end-to-end build, and erasing customers from everything it keeps.

Layers are built in lineage order into folders of the build's own, except the
histories, which persist between builds and advance one run per extract.  After
each layer its quality report is written; a failed blocking item stops the build.
Only when every layer has passed do the published names (``silver.dim_customer``
and so on) move to the new tables, all together, so a failed or stopped build leaves
the earlier ones as they were.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import history, marts, quality
from ledgerlens.plans.facts import clustered_fact_transactions, duplicate_transaction_copies
from ledgerlens.plans.rejects import customer_feed_rejects
from ledgerlens.plans.warehouse import Period, Warehouse
from ledgerlens.session import tune
from ledgerlens.sources import feeds
from ledgerlens.sources.publishing import Build, row_counts
from ledgerlens.sources.store import publish_table, read_or_empty, run_id

STAGING = ("stage_customer", "stage_crm_interactions", "stage_product_enrollments", "stage_transaction_history")
HISTORIES = {"snapshot_customer_history": "customer_history", "snapshot_enrollment_history": "enrollment_history"}
SILVER = (
    "dim_date",
    "dim_time",
    "dim_interactions",
    "dim_customer",
    "dim_product",
    "fact_transactions",
    "fact_product_enrollments",
    "fact_interactions",
)
LAYERS = ("bronze", "staging", "silver", "gold")

# The key comes second, so that a busy day is spread over several files.
DATE_CLUSTERED = {"fact_interactions": ["interaction_date_pk", "interaction_pk"]}


class CustomerBuild:
    """One run of the build; each method builds a layer from those before it."""

    def __init__(self, spark: SparkSession, feed_dir: str, root: str, run_ts: dt.datetime, period: Period = Period()):
        self.spark = tune(spark)
        self.root = root.rstrip("/")
        self.run = run_id(run_ts)
        self.output = Build(spark, f"{self.root}/tables")
        self.wh = Warehouse(spark, feed_dir, period)
        self.counts = quality.WriteCounts(period.as_of)
        self.histories = (
            history.customer_store(spark, f"{self.root}/history/customer"),
            history.enrollment_store(spark, f"{self.root}/history/enrollment"),
        )

    def _report(self, report: DataFrame, layer: str) -> DataFrame:
        return publish_table(report, f"{self.root}/quality/run={self.run}/layer={layer}")

    def _gate(self, relations: tuple[str, ...], layer: str) -> None:
        """Write the layer's quality report, then stop on a failed blocking item."""
        quality.enforce(self._report(quality.quality_report(self.wh, relations=set(relations), counts=self.counts), layer))

    def _relation(self, layer: str, name: str) -> None:
        """Write a relation, count violations on the way, and go on from what was written."""
        watch = functools.partial(self.counts.watch, name)
        written = self.output.write(getattr(self.wh, name), layer, name, cluster_by=DATE_CLUSTERED.get(name), watch=watch)
        self.wh.use(name, written)

    def bronze(self) -> None:
        """Copy the feeds, without customers that were erased."""
        erased = erased_customers(self.spark, self.root)
        raw = {}
        for name in feeds.FEED_NAMES:
            feed = self.wh.raw(name)
            raw[name] = self.output.write(feed.join(erased, "customer_id", "left_anti").select(*feed.columns), "bronze", name)
        self.wh = Warehouse(self.spark, period=self.wh.period, raw=raw)

    def staging(self) -> None:
        for name in STAGING:
            self._relation("staging", name)
        self.output.write(customer_feed_rejects(self.wh.raw(feeds.CUSTOMER_FEED)), "quarantine", "customer_feed_rejects")
        self._gate(STAGING, "staging")

    def history(self) -> None:
        """Advance the persisted histories by every new extract."""
        customers, enrollments = self.histories
        history.apply_customer_extracts(customers, self.wh.raw(feeds.CUSTOMER_FEED))
        history.apply_enrollment_extracts(enrollments, self.wh.raw(feeds.ENROLLMENT_FEED))
        for store, (name, relation) in zip(self.histories, HISTORIES.items(), strict=True):
            self.wh.use(relation, self.output.write(store.read(), "silver", name))
            self.output.write(store.quarantine(), "quarantine", f"{relation}_conflicts")

    def silver(self) -> None:
        """Dimensions and facts, the latter clustered by date so that date-bounded readers prune."""
        self.wh.use("fact_transactions", clustered_fact_transactions(self.wh.stg_transactions_with_arrival))
        for name in SILVER:
            self._relation("silver", name)
        self.wh.use("interaction_events", self.wh.fact_interactions)
        copies = duplicate_transaction_copies(self.wh.stg_transactions_with_arrival)
        self.output.write(copies, "quarantine", "transaction_copies")
        self._gate(SILVER, "silver")

    def gold(self) -> DataFrame:
        profile = self.output.write(marts.customer_profiles(self.wh, active_only=True), "gold", "customer_360")
        quality.enforce(self._report(quality.profile_report(profile), "gold"))
        return profile


def daily_customer_build(
    spark: SparkSession,
    feed_dir: str,
    root: str,
    run_ts: dt.datetime,
    period: Period = Period(),
) -> DataFrame:
    """Load, stage, update history, build dimensions and facts, gate on
    quality and publish every layer; returns the published profile.
    """
    build = CustomerBuild(spark, feed_dir, root, run_ts, period)
    build.bronze()
    build.staging()
    build.history()
    build.silver()
    profile = build.gold()
    build.output.publish()
    return profile


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Layer, name and rows of every table that builds under ``root`` have published."""
    return row_counts(spark, f"{root.rstrip('/')}/tables", LAYERS)


def erased_customers(spark: SparkSession, root: str) -> DataFrame:
    """Ids of all customers whose erasure was requested."""
    schema = spark.createDataFrame([], "customer_id bigint").schema
    return read_or_empty(spark, f"{root.rstrip('/')}/erased_customers", schema).distinct()


def erase_customers(
    spark: SparkSession, feed_dir: str, root: str, requests: DataFrame, run_ts: dt.datetime, period: Period = Period()
) -> DataFrame:
    """Remove the customers listed in ``requests`` (customer_id) from all tables under ``root``.

    The ids are recorded first, so that later builds leave out what the feeds still hold.
    Then both histories are written without them, closed versions included, and every
    layer is built anew.  Names move to the new tables at the end; a run that stops
    before can be started again.  Returns (relation, rows_erased, rows_left) for the four
    feeds and two histories.

    Files that this leaves unused still hold the customers until they are deleted:
    ``HistoryStore.superseded`` and ``superseded_tables`` list them.
    """
    relations = (*feeds.FEED_NAMES, *HISTORIES)
    before = {r.table_name: r.row_count for r in table_counts(spark, root).where(F.col("table_name").isin(*relations)).collect()}
    new = requests.select("customer_id").where("customer_id IS NOT NULL").distinct()
    new.join(erased_customers(spark, root), "customer_id", "left_anti").write.mode("append").parquet(f"{root}/erased_customers")
    for store in CustomerBuild(spark, feed_dir, root, run_ts, period).histories:
        store.erase(erased_customers(spark, root))
    daily_customer_build(spark, feed_dir, root, run_ts, period)
    left = {r.table_name: r.row_count for r in table_counts(spark, root).where(F.col("table_name").isin(*relations)).collect()}
    rows = [(name, before.get(name, left[name]) - left[name], left[name]) for name in relations]
    return spark.createDataFrame(rows, "relation string, rows_erased bigint, rows_left bigint")
