"""The declared data-quality checks of the model and the quality gate."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerlens.functions.dates import date_lit
from ledgerlens.operators import checks
from ledgerlens.operators.history import current_versions
from ledgerlens.session import stored

# Columns declared not-null, per relation.
NOT_NULL = {
    "stage_customer": ["customer_id"],
    "stage_crm_interactions": ["interaction_pk", "interaction_id", "customer_id", "interaction_date"],
    "stage_product_enrollments": ["enrollment_pk", "product_id", "customer_id", "enrollment_date"],
    "stage_transaction_history": [
        "transaction_pk",
        "transaction_id",
        "customer_id",
        "product_id",
        "transaction_ts",
    ],
    "fact_transactions": ["transaction_date_pk", "transaction_time_pk", "customer_id", "product_id"],
    "fact_interactions": ["interaction_date_pk", "customer_id"],
}

# Keys that must be unique, per relation.
UNIQUE_KEYS = {
    "stage_customer": ["customer_id", "extract_date"],
    "stage_product_enrollments": ["enrollment_pk", "extract_date"],
    "stage_transaction_history": ["transaction_pk"],
    "stage_crm_interactions": ["interaction_pk"],
    "dim_customer": ["customer_id", "valid_from"],
    "dim_product": ["enrollment_pk", "valid_from"],
    "fact_transactions": ["transaction_pk"],
}

# Controlled vocabularies: (relation, column) -> accepted values.
GENDERS = ("male", "female")
INTERACTION_TYPES = ("call", "email", "chat")
ACCEPTED_VALUES = [
    ("stage_customer", "gender", GENDERS),
    ("stage_crm_interactions", "interaction_type", INTERACTION_TYPES),
    ("dim_interactions", "interaction_type", INTERACTION_TYPES),
]

# Foreign keys: (child, column, parent, field); parents in any version.
RELATIONSHIPS = [
    ("fact_transactions", "customer_id", "dim_customer", "customer_id"),
    ("fact_transactions", "product_id", "dim_product", "product_id"),
    ("fact_transactions", "transaction_date_pk", "dim_date", "date_pk"),
    ("fact_transactions", "transaction_time_pk", "dim_time", "time_pk"),
    ("fact_interactions", "customer_id", "dim_customer", "customer_id"),
    ("fact_interactions", "interaction_date_pk", "dim_date", "date_pk"),
    ("fact_product_enrollments", "customer_id", "dim_customer", "customer_id"),
    ("fact_product_enrollments", "product_enrollment_pk", "dim_product", "enrollment_pk"),
]

FIXED_SIZE = {"dim_date", "dim_time"}

# Unique-key items of dimensions and facts stop the build when they fail.
BLOCKING_UNIQUE = {"dim_customer", "dim_product", "fact_transactions"}

PAYABLE_STATUSES = ("SUCCESS", "PENDING")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def relation(wh, name: str) -> DataFrame:
    return getattr(wh, name)


def check_not_null(wh) -> DataFrame:
    return _union([checks.null_counts(relation(wh, r), r, cols) for r, cols in NOT_NULL.items()])


def check_unique_keys(wh) -> DataFrame:
    return _union([checks.duplicate_keys(relation(wh, r), r, key) for r, key in UNIQUE_KEYS.items()])


def check_accepted_values(wh) -> DataFrame:
    return _union(
        [checks.rejected_values(relation(wh, r), r, c, values) for r, c, values in ACCEPTED_VALUES]
    )


def store_dimensions(wh) -> None:
    """Write both versioned dimensions once, for reports that read them many times."""
    for name in ("dim_customer", "dim_product"):
        wh.use(name, stored(relation(wh, name), name))


def check_fact_relationships(wh) -> DataFrame:
    return _union(
        [
            checks.orphans(relation(wh, child), child, col, relation(wh, parent), field, parent in FIXED_SIZE)
            for child, col, parent, field in RELATIONSHIPS
        ]
    )


def check_mobile_format(wh) -> DataFrame:
    m = F.col("mobile")
    return wh.stg_customer.where(m.isNotNull() & ~m.startswith("0")).select(
        "customer_id", "extract_date", "mobile"
    )


def check_no_future_dates(wh, as_of: dt.date | None = None) -> DataFrame:
    limit = date_lit(as_of or wh.period.as_of)
    tx = wh.stg_transaction_history.where(F.col("transaction_date") > limit).select(
        F.lit("stage_transaction_history").alias("relation"),
        F.col("transaction_pk").alias("row_key"),
        F.col("transaction_date").alias("event_date"),
    )
    intr = wh.stg_crm_interactions.where(F.col("interaction_date") > limit).select(
        F.lit("stage_crm_interactions").alias("relation"),
        F.col("interaction_pk").alias("row_key"),
        F.col("interaction_date").alias("event_date"),
    )
    return tx.unionByName(intr)


def check_payable_nonzero(wh) -> DataFrame:
    status = F.upper(F.trim("status"))
    return wh.stg_transaction_history.where(
        status.isin(*PAYABLE_STATUSES) & (F.col("transaction_amount") == 0)
    ).select("transaction_pk", "transaction_id", "status", "transaction_ts")


def check_shared_product_ids(wh) -> DataFrame:
    current = current_versions(wh.dim_product)
    return (
        current.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("current_versions"),
            F.array_join(F.sort_array(F.collect_list("enrollment_pk")), ",").alias("enrollment_pks"),
        )
        .where(F.col("current_versions") > 1)
    )


def check_history_overlap(dim_customer: DataFrame) -> DataFrame:
    return checks.overlapping_versions(dim_customer, "customer_id")


def _item(check: str, rel, col, violations, blocking: bool = False) -> DataFrame:
    return violations.select(
        F.lit(check).alias("check_name"),
        (rel if not isinstance(rel, str) else F.lit(rel)).alias("relation"),
        (col if not isinstance(col, str) else F.lit(col)).alias("column_name"),
        F.col("violations").cast("bigint").alias("violations"),
    ).withColumn("blocking", F.lit(blocking))


FUTURE_DATES = {"stage_transaction_history": "transaction_date", "stage_crm_interactions": "interaction_date"}


def row_conditions(as_of: dt.date) -> dict[str, list[tuple[str, str, Column]]]:
    """What single rows are checked for: per relation the check, the column and what a violation is."""
    conditions: dict[str, list[tuple[str, str, Column]]] = {}
    for rel, cols in NOT_NULL.items():
        for c in cols:
            conditions.setdefault(rel, []).append(("check_not_null", c, F.col(c).isNull()))
    for rel, c, values in ACCEPTED_VALUES:
        conditions.setdefault(rel, []).append(
            ("check_accepted_values", c, F.col(c).isNotNull() & ~F.col(c).isin(*values))
        )
    conditions["stage_customer"].append(
        ("check_mobile_format", "mobile", F.col("mobile").isNotNull() & ~F.col("mobile").startswith("0"))
    )
    for rel, c in FUTURE_DATES.items():
        conditions[rel].append(("check_no_future_dates", c, F.col(c) > date_lit(as_of)))
    return conditions


class WriteCounts:
    """Counts violations of single rows while their relation is written, without reading it again."""

    def __init__(self, as_of: dt.date):
        self.conditions = row_conditions(as_of)
        self.running: dict[str, Observation] = {}

    def watch(self, name: str, df: DataFrame) -> DataFrame:
        """The same rows, counted as they pass; watch the last step before the write."""
        checks_here = self.conditions.get(name)
        if not checks_here:
            return df
        self.running[name] = Observation()
        return df.observe(self.running[name], *(F.count_if(bad).alias(f"_v{i}") for i, (_, _, bad) in enumerate(checks_here)))

    def items(self, name: str) -> list[tuple[str, str, str, int, bool]] | None:
        """The relation's report items, or None if it was not written under watch."""
        if name not in self.running:
            return None
        counts = self.running[name].get
        return [(check, name, column, counts[f"_v{i}"], False) for i, (check, column, _) in enumerate(self.conditions[name])]


def _row_level_items(wh, as_of: dt.date, wanted, counts: WriteCounts | None) -> list[DataFrame]:
    """Not-null, accepted-value, mobile-format and future-date items: counted while the
    relation was written, or else in one conditional aggregate (one scan) per relation."""
    items, known = [], []
    for rel, conds in row_conditions(as_of).items():
        if not wanted(rel):
            continue
        counted = counts.items(rel) if counts else None
        if counted is not None:
            known += counted
            continue
        names = [f"_v{i}" for i in range(len(conds))]
        found = relation(wh, rel).agg(*[F.count_if(cond).alias(n) for n, (_, _, cond) in zip(names, conds)])
        labels = F.array(
            *[
                F.struct(F.lit(check).alias("check_name"), F.lit(col).alias("column_name"), F.col(n).alias("violations"))
                for n, (check, col, _) in zip(names, conds)
            ]
        )
        items.append(
            found.select(F.explode(labels).alias("_i")).select(
                "_i.check_name", F.lit(rel).alias("relation"), "_i.column_name", "_i.violations", F.lit(False).alias("blocking")
            )
        )
    if known:
        schema = "check_name string, relation string, column_name string, violations bigint, blocking boolean"
        items.append(wh.spark.createDataFrame(known, schema))
    return items


def quality_report(
    wh, as_of: dt.date | None = None, relations: set[str] | None = None, counts: WriteCounts | None = None
) -> DataFrame:
    """One row per check item with its violation count, pass flag and whether
    a failure blocks the next layer.

    Row-level items share one scan per relation; key uniqueness,
    relationships and shared product ids each need their own aggregation.
    ``relations`` restricts the report to items on those relations (a layer
    of the build), so relations of later layers are not even built.  ``counts``
    holds what was counted while relations were written.
    """
    as_of = as_of or wh.period.as_of

    def wanted(rel: str) -> bool:
        return relations is None or rel in relations

    items: list[DataFrame] = _row_level_items(wh, as_of, wanted, counts)
    for rel, key in UNIQUE_KEYS.items():
        if not wanted(rel):
            continue
        v = checks.repeated_rows(relation(wh, rel), key)
        items.append(_item("check_unique_keys", rel, "", v, rel in BLOCKING_UNIQUE))
    for child, col, parent, field in RELATIONSHIPS:
        if not wanted(child):
            continue
        bad = checks.orphans(relation(wh, child), child, col, relation(wh, parent), field, parent in FIXED_SIZE)
        v = bad.agg(F.coalesce(F.sum("child_rows"), F.lit(0)).alias("violations"))
        items.append(_item("check_fact_relationships", child, col, v))
    if wanted("dim_product"):
        items.append(
            _item(
                "check_shared_product_ids",
                "dim_product",
                "product_id",
                check_shared_product_ids(wh).agg(F.count(F.lit(1)).alias("violations")),
            )
        )
    report = _union(items)
    return report.select(
        "check_name",
        "relation",
        "column_name",
        "violations",
        (F.col("violations") == 0).alias("passed"),
        "blocking",
    )


def profile_report(profile: DataFrame, relation_name: str = "customer_360") -> DataFrame:
    """Checks of the published profile: customer_id present and unique
    (blocking), and only active customers published."""
    nulls = profile.agg(F.count(F.when(F.col("customer_id").isNull(), 1)).alias("violations"))
    dup = checks.duplicate_keys(profile, relation_name, ["customer_id"])
    dups = dup.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("violations"))
    inactive = profile.agg(F.count(F.when(~F.coalesce(F.col("is_active90"), F.lit(False)), 1)).alias("violations"))
    report = _union(
        [
            _item("check_not_null", relation_name, "customer_id", nulls, True),
            _item("check_unique_keys", relation_name, "", dups, True),
            _item("check_accepted_values", relation_name, "is_active90", inactive),
        ]
    )
    return report.select(
        "check_name", "relation", "column_name", "violations", (F.col("violations") == 0).alias("passed"), "blocking"
    )


class QualityGateFailed(RuntimeError):
    """Raised when a blocking check item fails."""


def enforce(report: DataFrame) -> None:
    """Stop the build when a blocking item fails.

    Only the failing blocking items (a handful of rows) reach the driver.
    """
    failed = report.where(F.col("blocking") & ~F.col("passed")).select("check_name", "relation").collect()
    if failed:
        names = ", ".join(f"{r.check_name}:{r.relation}" for r in failed)
        raise QualityGateFailed(f"blocking checks failed: {names}")
