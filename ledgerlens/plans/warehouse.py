"""All model relations derived from one feed folder.

``Warehouse`` wires staging, history, dimensions and facts together lazily:
each property is a DataFrame plan, built on first use and shared by every
report that needs it.  Histories come from :func:`replay_extracts` over the
archive of extracts; the scheduled build (``plans.pipeline``) instead applies
extracts one run at a time to a persisted history, and both give the same
versions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.dates import CALENDAR_END, CALENDAR_START
from ledgerlens.operators import calendar
from ledgerlens.operators.history import replay_extracts
from ledgerlens.plans import dimensions as dims
from ledgerlens.plans import facts, staging
from ledgerlens.session import tune
from ledgerlens.sources import feeds


@dataclass(frozen=True)
class Period:
    """Reporting parameters: the reporting date and the activity window."""

    as_of: dt.date = dt.date(2024, 12, 31)
    window_days: int = 90
    calendar_start: dt.date = CALENDAR_START
    calendar_end: dt.date = CALENDAR_END


def extract_runs(df: DataFrame, col: str = "extract_date") -> list[dt.date]:
    """The distinct extract dates of a feed, in order.

    One value per extract: metadata that stays tiny however large the feed.
    """
    return sorted(r[0] for r in df.select(col).distinct().collect() if r[0] is not None)


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str | None = None,
        period: Period = Period(),
        raw: dict[str, DataFrame] | None = None,
    ):
        self.spark = tune(spark)
        self.feed_dir = feed_dir
        self.period = period
        self._raw = dict(raw or {})

    def use(self, name: str, df: DataFrame) -> None:
        """Replace a relation by ``df`` (for instance its published table)."""
        self.__dict__[name] = df
        if name.startswith("stage_"):
            self.__dict__["stg_" + name[len("stage_"):]] = df

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = feeds.read_feed(self.spark, self.feed_dir, name)
        return self._raw[name]

    # staging -----------------------------------------------------------
    @cached_property
    def stg_customer(self) -> DataFrame:
        return staging.stage_customer(self.raw(feeds.CUSTOMER_FEED))

    @cached_property
    def stg_crm_interactions(self) -> DataFrame:
        return staging.stage_crm_interactions(self.raw(feeds.INTERACTION_FEED))

    @cached_property
    def stg_product_enrollments(self) -> DataFrame:
        return staging.stage_product_enrollments(self.raw(feeds.ENROLLMENT_FEED))

    @cached_property
    def stg_transaction_history(self) -> DataFrame:
        return staging.stage_transaction_history(self.raw(feeds.TRANSACTION_FEED))

    @cached_property
    def stg_transactions_with_arrival(self) -> DataFrame:
        return staging.stage_transaction_history(self.raw(feeds.TRANSACTION_FEED), keep_arrival=True)

    # history -----------------------------------------------------------
    @cached_property
    def customer_history(self) -> DataFrame:
        staged = dims.customer_history_input(self.stg_customer)
        runs = [dt.datetime.combine(d, dt.time()) for d in extract_runs(self.raw(feeds.CUSTOMER_FEED))]
        return replay_extracts(staged, dims.CUSTOMER_HISTORY, "run_ts", runs)

    @cached_property
    def enrollment_history(self) -> DataFrame:
        staged = dims.enrollment_history_input(self.stg_product_enrollments)
        runs = [dt.datetime.combine(d, dt.time()) for d in extract_runs(self.raw(feeds.ENROLLMENT_FEED))]
        return replay_extracts(staged, dims.ENROLLMENT_HISTORY, "run_ts", runs)

    # dimensions --------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return dims.dim_customer(self.customer_history)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dims.dim_product(self.enrollment_history)

    @cached_property
    def dim_interactions(self) -> DataFrame:
        return dims.dim_interactions(self.stg_crm_interactions)

    @cached_property
    def dim_date(self) -> DataFrame:
        return calendar.dim_date(self.spark, self.period.calendar_start, self.period.calendar_end)

    @cached_property
    def dim_time(self) -> DataFrame:
        return calendar.dim_time(self.spark)

    # facts -------------------------------------------------------------
    @cached_property
    def distinct_transactions(self) -> DataFrame:
        return facts.distinct_transactions(self.stg_transactions_with_arrival)

    @cached_property
    def fact_transactions(self) -> DataFrame:
        return facts.fact_transactions(self.distinct_transactions)

    @cached_property
    def fact_interactions(self) -> DataFrame:
        return facts.fact_interactions(self.stg_crm_interactions)

    @cached_property
    def interaction_events(self) -> DataFrame:
        return facts.interaction_events(self.raw(feeds.INTERACTION_FEED))

    @cached_property
    def fact_product_enrollments(self) -> DataFrame:
        return facts.fact_product_enrollments(self.stg_product_enrollments, self.dim_product)

    # relation names as published --------------------------------------
    @cached_property
    def stage_customer(self) -> DataFrame:
        return self.stg_customer

    @cached_property
    def stage_crm_interactions(self) -> DataFrame:
        return self.stg_crm_interactions

    @cached_property
    def stage_product_enrollments(self) -> DataFrame:
        return self.stg_product_enrollments

    @cached_property
    def stage_transaction_history(self) -> DataFrame:
        return self.stg_transaction_history
