"""Ordering-based operators: occurrence numbers, first copies, version pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Most numbers that one array holds while repeated rows are spread out.
CHUNK = 100_000


def keep_first(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (then by value).

    Written as a grouped ``min`` over a struct led by the ordering columns, so
    it runs as a partial aggregation: every map task already collapses the
    copies it holds.  A key repeated millions of times therefore never lands
    in one task as millions of rows, which a ranking window would do.

    Copies that tie on ``order`` are ranked column by column in the frame's
    order, a present value before a NULL and then by value, so the most
    complete copy wins and the choice never depends on row order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = [F.col(c) for c in order]
    for c in rest:
        fields += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c)]
    first = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in df.columns if c not in keys])


def consecutive_versions(
    versions: DataFrame,
    key: str | Sequence[str],
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Pairs of versions of one key where the earlier ends as the later starts.

    Returned columns are prefixed ``old_`` and ``new_``.  This is an equi-join
    on (key, end = start), not a window, so no key is ever gathered in one
    task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    old = versions.select(*[F.col(c).alias(f"old_{c}") for c in versions.columns])
    new = versions.select(*[F.col(c).alias(f"new_{c}") for c in versions.columns])
    cond = [F.col(f"old_{k}") == F.col(f"new_{k}") for k in keys]
    cond.append(F.col(f"old_{valid_to}") == F.col(f"new_{valid_from}"))
    return old.join(new, cond, "inner")


def previous_in_sequence(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    bucket: Column,
    values: Sequence[str],
) -> DataFrame:
    """Add ``prev_<v>`` for each value column: the value of the row before in
    ``order`` within the same ``key`` (NULL for the first row of the key).

    A plain ``lag`` over ``partitionBy(key)`` puts all rows of a key in one
    task, which breaks when one account carries a large share of the data.
    Here the sequence of a key is cut into ``bucket`` slices (for instance the
    day of the timestamp); ``lag`` runs within each (key, bucket), and the
    first row of a slice takes the last row of the previous non-empty slice,
    found from a small per-slice summary.  ``bucket`` must not decrease along
    ``order``.
    """
    packed = F.struct(*[F.col(c) for c in list(order) + list(values)])
    with_bucket = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = with_bucket.withColumn("_prev", F.lag(packed).over(w))
    tails = with_bucket.groupBy(key, "_bucket").agg(F.max(packed).alias("_tail"))
    tails = tails.withColumn(
        "_prev_tail", F.lag("_tail").over(Window.partitionBy(key).orderBy("_bucket"))
    ).select(key, "_bucket", "_prev_tail")
    joined = local.join(tails, [key, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_tail"))
    out = joined
    for v in values:
        out = out.withColumn(f"prev_{v}", prev.getField(v))
    return out.drop("_bucket", "_prev", "_prev_tail")


def numbered_occurrences(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    name: str = "occurrence",
) -> DataFrame:
    """Rows of ``df`` (columns ``key`` and ``order`` only) numbered 1, 2, ...
    within each key in ``order`` (ascending, NULLs first).

    Rows equal in all columns are interchangeable, so they are first
    collapsed into one row with a count by a map-side combined aggregation;
    a key repeated millions of times with few distinct rows costs almost
    nothing.  Offsets are then taken per (key, first order column) slice and
    across slices from a small per-slice summary, so no key is gathered in
    one task either; the numbered rows are expanded back at the end.
    """
    bucket = order[0]
    counted = df.groupBy(key, *order).agg(F.count(F.lit(1)).alias("_n"))
    sort = [F.col(c).asc_nulls_first() for c in order[1:]]
    local = counted.withColumn(
        "_local",
        F.coalesce(F.sum("_n").over(Window.partitionBy(key, bucket).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    slices = counted.groupBy(key, bucket).agg(F.sum("_n").alias("_slice_n"))
    slices = slices.withColumn(
        "_slice_start",
        F.coalesce(
            F.sum("_slice_n").over(
                Window.partitionBy(key).orderBy(F.col(bucket).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select(F.col(key).alias("_s_key"), F.col(bucket).alias("_s_bucket"), "_slice_start")
    joined = local.join(
        slices, F.col(key).eqNullSafe(F.col("_s_key")) & F.col(bucket).eqNullSafe(F.col("_s_bucket"))
    )
    start = F.col("_slice_start") + F.col("_local")
    # Numbers are laid out in chunks, so no array grows with the copies of a row.
    last = start + F.col("_n")
    chunks = joined.select(key, *order, last.alias("_last"), F.explode(F.sequence(start + 1, last, F.lit(CHUNK))).alias("_from"))
    numbers = F.sequence("_from", F.least(F.col("_from") + CHUNK - 1, F.col("_last")))
    return chunks.select(key, *order, F.explode(numbers).alias(name))
