"""Assertions on the published model: dimensions, facts and the customer profile."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.checks import orphans
from ledgerlens.session import stored

NOT_NULL = {
    "dim_customer": ["customer_id", "valid_from", "is_current"],
    "dim_product": ["enrollment_pk", "product_id", "is_current"],
    "dim_date": ["date_pk", "date"],
    "dim_time": ["time_pk", "second_of_day"],
    "dim_interactions": ["interaction_pk", "interaction_id", "interaction_type"],
    "fact_interactions": ["interaction_pk"],
    "fact_transactions": ["transaction_pk", "transaction_id"],
    "customer_360": ["customer_id"],
}
UNIQUE = {
    "dim_date": ["date_pk", "date"],
    "dim_time": ["time_pk", "second_of_day"],
    "dim_interactions": ["interaction_pk"],
    "fact_interactions": ["interaction_pk"],
    "customer_360": ["customer_id"],
}
ACCEPTED = {
    "dim_customer": {"is_current": [True, False]},
    "dim_product": {"is_current": [True, False]},
    "fact_interactions": {"interaction_type": ["call", "email", "chat"]},
    "customer_360": {"is_active90": [True]},
}


def _items(df: DataFrame, relation: str, violations: dict[tuple[str, str], Column]) -> DataFrame:
    """One row per (assertion, column), all counted in one pass."""
    counted = df.agg(*(F.coalesce(c, F.lit(0)).cast("bigint").alias(f"_{i}") for i, c in enumerate(violations.values())))
    rows = [
        F.struct(F.lit(rule).alias("assertion"), F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), F.col(f"_{i}").alias("violations"))
        for i, (rule, column) in enumerate(violations)
    ]
    return counted.select(F.inline(F.array(*rows)))


def check_model_assertions(wh, profiles: DataFrame) -> DataFrame:
    """Count the rows that break each assertion; items without any are listed too.

    A relation that several items need is written once and read by each.
    """
    found = []
    for relation, columns in NOT_NULL.items():
        df = profiles if relation == "customer_360" else getattr(wh, relation)
        accepted, unique = ACCEPTED.get(relation, {}), UNIQUE.get(relation, [])
        df = df.select(*dict.fromkeys([*columns, *accepted, *unique]))
        if unique:
            df = stored(df, f"asserted-{relation}")
        rules = {("not_null", c): F.count_if(F.col(c).isNull()) for c in columns}
        rules |= {("accepted_values", c): F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(values)) for c, values in accepted.items()}
        found.append(_items(df, relation, rules))
        for column in unique:
            repeated = df.where(F.col(column).isNotNull()).groupBy(column).count().where("count > 1")
            found.append(_items(repeated, relation, {("unique", column): F.sum("count")}))
    child, key = "fact_product_enrollments", "enrollment_date_pk"
    missing = orphans(getattr(wh, child), child, key, wh.dim_date, "date_pk", small_parent=True)
    found.append(_items(missing, child, {("relationships", key): F.sum("child_rows")}))
    return reduce(DataFrame.unionByName, found).withColumn("passed", F.col("violations") == 0)
