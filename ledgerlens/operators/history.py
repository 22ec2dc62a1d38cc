"""Type 2 history (slowly changing dimensions) over full extracts.

A history holds row versions per key with a half-open validity interval
``[valid_from, valid_to)``; a NULL ``valid_to`` marks the open version.

Two ways to build it give the same result:

* :func:`apply_extract` applies one extract to a stored history.  Daily jobs
  use it: only the open versions are joined with the extract; closed
  versions never change.
* :func:`replay_extracts` derives the whole history from an archive of
  extracts in one pass (one shuffle on the key plus windows over each key's
  handful of extracts).  It is the backfill path and what read-only reports
  use.

Rules shared by both: exact repeated rows of a key within an extract count
once; a key with two or more different rows in one extract is skipped for that
extract (left as it was); only ``tracked`` columns decide whether a version
changes (NULL equals NULL, NULL differs from a value); a key without an open
version opens one; with ``close_missing`` an open key absent from an extract
is closed and a later return opens a new version, leaving a gap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HistorySpec:
    """What a history tracks.

    ``columns`` are the stored attributes (besides the key), in output order;
    ``tracked`` is the subset whose change opens a new version.
    """

    key: str
    columns: tuple[str, ...]
    tracked: tuple[str, ...]
    close_missing: bool = False
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"

    @property
    def version_columns(self) -> list[str]:
        return [self.key, *self.columns, self.valid_from, self.valid_to]


def group_extract(incoming: DataFrame, spec: HistorySpec) -> DataFrame:
    """One row per key of an extract: its row and whether the rows conflict.

    Uses a grouped min/max over the row as a struct, which aggregates
    partially on the map side; repeated copies of a hot key collapse before
    the shuffle.
    """
    row = F.struct(*[F.col(c) for c in spec.columns])
    grouped = incoming.groupBy(spec.key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return grouped.select(
        spec.key,
        F.col("_lo").alias("_row"),
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("_conflict"),
    )


def _tracked_differs(a: str, b: str, tracked: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def apply_extract(
    history: DataFrame, incoming: DataFrame, spec: HistorySpec, run_ts: Column
) -> tuple[DataFrame, DataFrame]:
    """Apply one extract to a history.

    Returns ``(versions, conflicts)``: ``versions`` are the versions this run
    writes - the previously open ones (kept, or closed at ``run_ts``) and the
    newly opened ones.  Closed versions of ``history`` are not touched and are
    not returned; callers keep them where they are.  ``conflicts`` holds one row
    for each key that is skipped because its rows disagree.
    """
    vf, vt = spec.valid_from, spec.valid_to
    cols = list(spec.columns)
    open_rows = history.where(F.col(vt).isNull()).select(
        spec.key, F.struct(*[F.col(c) for c in cols]).alias("_old"), F.col(vf).alias("_old_from")
    )
    grouped = group_extract(incoming, spec)
    joined = open_rows.join(grouped, spec.key, "full_outer")

    has_old = F.col("_old").isNotNull()
    has_new = F.col("_row").isNotNull() & ~F.col("_conflict")
    changed = has_new & has_old & _tracked_differs("_old", "_row", spec.tracked)
    absent = F.col("_row").isNull()
    close_old = changed | (absent & F.lit(spec.close_missing))

    def version(src: str, start: Column, end: Column) -> Column:
        return F.struct(
            *[F.col(f"{src}.{c}").alias(c) for c in cols],
            start.alias(vf),
            end.alias(vt),
        )

    null_ts = F.lit(None).cast("timestamp_ntz")
    kept = F.when(has_old, version("_old", F.col("_old_from"), F.when(close_old, run_ts).otherwise(null_ts)))
    opened = F.when(has_new & (~has_old | changed), version("_row", run_ts, null_ts))
    out = joined.select(
        spec.key, F.explode(F.filter(F.array(kept, opened), lambda v: v.isNotNull())).alias("_v")
    ).select(spec.key, *[F.col(f"_v.{c}").alias(c) for c in [*cols, vf, vt]])
    conflicts = grouped.where(F.col("_conflict")).select(spec.key, "_row.*")
    return out, conflicts


def replay_extracts(
    staged: DataFrame,
    spec: HistorySpec,
    run_col: str,
    runs: Sequence,
) -> DataFrame:
    """The history left by applying every extract of ``staged`` in order.

    ``run_col`` holds each row's run time (a ``timestamp_ntz``) and ``runs``
    lists all run times in order, including runs in which a key is absent.
    The run list is metadata (one entry per extract), so it is passed in
    rather than derived with an unpartitioned window.
    """
    vf, vt = spec.valid_from, spec.valid_to
    cols = list(spec.columns)
    run_array = F.array(*[F.lit(str(r)).cast("timestamp_ntz") for r in runs])
    last = len(runs)

    row = F.struct(*[F.col(c) for c in cols])
    per_run = (
        staged.groupBy(spec.key, run_col)
        .agg(F.min(row).alias("_row"), F.max(row).alias("_hi"))
        .withColumn("_conflict", ~F.col("_row").eqNullSafe(F.col("_hi")))
        .withColumn("_ord", F.array_position(run_array, F.col(run_col)).cast("int"))
    )
    by_key = Window.partitionBy(spec.key).orderBy("_ord")
    # Present runs of a key form islands of consecutive ordinals; a key is
    # continuously present (hence never closed for absence) inside an island.
    present = per_run.withColumn("_island", F.col("_ord") - F.row_number().over(by_key))
    present = present.withColumn(
        "_island_end", F.max("_ord").over(Window.partitionBy(spec.key, "_island"))
    )
    clean = present.where(~F.col("_conflict"))
    clean = clean.withColumn("_prev_row", F.lag("_row").over(by_key)).withColumn(
        "_prev_island", F.lag("_island").over(by_key)
    ).withColumn("_prev_ord", F.lag("_ord").over(by_key))

    starts_new = F.col("_prev_ord").isNull() | _tracked_differs("_prev_row", "_row", spec.tracked)
    if spec.close_missing:
        starts_new = starts_new | (F.col("_prev_island") != F.col("_island"))
    starts = clean.where(starts_new)
    next_start = F.lead("_ord").over(by_key)
    if spec.close_missing:
        gone = F.when(F.col("_island_end") < last, F.col("_island_end") + 1)
        end_ord = F.least(next_start, gone)
    else:
        end_ord = next_start
    starts = starts.withColumn("_end_ord", end_ord)
    return starts.select(
        spec.key,
        *[F.col(f"_row.{c}").alias(c) for c in cols],
        F.col(run_col).alias(vf),
        F.when(F.col("_end_ord").isNotNull(), F.element_at(run_array, F.col("_end_ord")))
        .cast("timestamp_ntz")
        .alias(vt),
    )


def current_versions(history: DataFrame, valid_to: str = "valid_to") -> DataFrame:
    """The open version of each key."""
    return history.where(F.col(valid_to).isNull())
