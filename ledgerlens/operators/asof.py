"""Point-in-time (as-of) joins against versioned tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def valid_at(at: Column, valid_from: Column, valid_to: Column) -> Column:
    """``valid_from <= at < valid_to``; a NULL ``valid_to`` is open-ended."""
    return (at >= valid_from) & (valid_to.isNull() | (at < valid_to))


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    at: str | Column,
    how: str = "left",
    version_key: str | None = None,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Join each event to the version of its key valid at ``at``.

    ``versions`` may carry only the columns the caller wants back; they are
    returned as they are, apart from ``version_key`` which is dropped after
    the match (defaults to ``key``).  The join is an equi-join on the key with
    the validity range as a residual condition, so Spark plans it as a hash or
    sort-merge join (never a nested loop), and adaptive execution can split a
    hot key's partition.
    """
    vkey = version_key or key
    at_col = F.col(at) if isinstance(at, str) else at
    v = versions.withColumnRenamed(vkey, "_v_key")
    v = v.withColumnRenamed(valid_from, "_v_from").withColumnRenamed(valid_to, "_v_to")
    cond = (F.col(key) == F.col("_v_key")) & valid_at(at_col, F.col("_v_from"), F.col("_v_to"))
    return events.join(v, cond, how)


def latest_version(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    slice_unit: str = "day",
) -> DataFrame:
    """Add ``version``, the version of each event's key that is valid at ``at``, or NULL.

    For keys with very many versions, where :func:`as_of_join` would compare every event
    with each of them.  Where versions of a key overlap, the one that started last counts.  Events and versions are
    sorted together by time, and each event takes the last version before it.  That runs
    within slices of time; a slice starts with the version that the earlier ones end
    with, so no key is sorted as a whole.  ``version`` holds the columns of ``versions``
    but for the key.
    """
    kept = F.struct(*[F.col(c) for c in versions.columns if c != key])
    # Events without a key match nothing; they are spread over slices of their own.
    part = F.when(F.col(key).isNull(), F.date_trunc("second", at)).otherwise(F.date_trunc(slice_unit, at))
    rows = events.select(key, F.col(at).alias("_at"), part.alias("_slice"), F.struct(*events.columns).alias("_event"))
    changes = versions.where(F.col(key).isNotNull()).select(
        key, F.col(valid_from).alias("_at"), F.date_trunc(slice_unit, valid_from).alias("_slice"), kept.alias("_version")
    )
    both = rows.unionByName(changes, allowMissingColumns=True)
    so_far = Window.partitionBy(key, "_slice").orderBy("_at", F.col("_event").isNotNull())
    here = F.last("_version", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow))

    last = both.where(F.col(key).isNotNull()).groupBy(key, "_slice").agg(F.max_by("_version", F.when(F.col("_version").isNotNull(), F.col("_at"))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(key, "_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))

    found = both.withColumn("_here", here).where(F.col("_event").isNotNull()).join(carried, [key, "_slice"], "left")
    version = F.coalesce("_here", "_carried")
    ended = F.coalesce(F.col("_at") >= version[valid_to], F.lit(False))
    return found.select("_event.*", F.when(~ended, version).alias("version"))
