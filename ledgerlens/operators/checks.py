"""Data-quality checks.  Each returns the offending rows or counts as a
DataFrame; a check passes when its result is empty (or its count is zero)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_counts(df: DataFrame, relation: str, columns: Sequence[str]) -> DataFrame:
    """NULL count of each column in one scan: (relation, column_name, null_rows)."""
    agg = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in columns])
    return agg.unpivot([], list(columns), "column_name", "null_rows").select(
        F.lit(relation).alias("relation"), "column_name", F.col("null_rows").cast("bigint")
    )


def _key_text(df: DataFrame, col: str) -> Column:
    dtype = dict(df.dtypes)[col]
    c = F.col(col)
    if dtype.startswith("timestamp"):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def duplicate_keys(df: DataFrame, relation: str, key: Sequence[str]) -> DataFrame:
    """Key values found in two or more rows; keys with a NULL part are ignored.

    (relation, key_value, occurrences) with the key parts joined by '|'.
    """
    present = df.where(F.lit(True) if not key else F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in key)))
    counted = present.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
    dup = counted.where(F.col("occurrences") > 1)
    return dup.select(
        F.lit(relation).alias("relation"),
        F.concat_ws("|", *[_key_text(dup, k) for k in key]).alias("key_value"),
        "occurrences",
    )


def repeated_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """How many rows (``violations``) share their key with another; keys with a NULL part are ignored.

    Keys are compared by 128 bits of hashes, since long texts would take several times the room.
    """
    hashes = F.xxhash64(*key).alias("_a"), F.xxhash64(F.lit(1), *key).alias("_b")
    present = df.where(" AND ".join(f"`{k}` IS NOT NULL" for k in key)).select(*hashes)
    counted = present.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("_rows"))
    return counted.where("_rows > 1").agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("violations"))


def rejected_values(df: DataFrame, relation: str, column: str, accepted: Sequence) -> DataFrame:
    """Values outside ``accepted`` (compared exactly; NULL passes), with counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(*accepted))
        .groupBy(c.alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def orphans(
    child: DataFrame,
    relation: str,
    column: str,
    parent: DataFrame,
    field: str,
    small_parent: bool = False,
) -> DataFrame:
    """Non-NULL foreign key values of ``child`` with no row in ``parent``.

    The child is grouped by the key before the anti join, so each value is
    joined once however many rows carry it.  ``small_parent`` broadcasts the
    parent; pass it only for parents of fixed, known size (the calendars).
    """
    values = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("_v"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    keys = parent.select(F.col(field).alias("_v")).distinct()
    if small_parent:
        keys = F.broadcast(keys)
    missing = values.join(keys, "_v", "left_anti")
    return missing.select(
        F.lit(relation).alias("relation"),
        F.lit(column).alias("column_name"),
        F.col("_v").cast("string").alias("value"),
        "child_rows",
    )


def overlapping_versions(
    versions: DataFrame, key: str, valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> DataFrame:
    """Versions starting before an earlier version of the same key has ended.

    prior_end is the greatest ``valid_to`` among versions of the key with an
    earlier ``valid_from`` (NULL, meaning still open, counts as infinitely
    late and is reported as NULL).
    """
    far = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    w = Window.partitionBy(key).orderBy(valid_from).rowsBetween(Window.unboundedPreceding, -1)
    prior = F.max(F.coalesce(F.col(valid_to), far)).over(w)
    marked = versions.select(key, valid_from, prior.alias("_prior"))
    return marked.where(F.col(valid_from) < F.col("_prior")).select(
        key, valid_from, F.when(F.col("_prior") != far, F.col("_prior")).alias("prior_end")
    )
