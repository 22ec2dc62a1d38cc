"""Publishing tables and keeping versioned state without a table format.

Plain Parquet cannot be merged into or overwritten while it is being read, so
state that changes run by run (Type 2 history) is kept as folders plus a log:

* ``writes/write=<n>/run=<id>/state=closed`` - versions closed by that run;
* ``.../state=open``     - every open version after that run (the newest run's counts);
* ``.../state=conflict`` - rows of keys that the run skipped because their
  rows in the extract disagree (the quarantine);
* ``_commits`` - for each write, the runs that it holds.

A write comes first and its log entry last, in one file.  Readers take each run
from the newest write in the log that holds it, so a write stopped half-way is
invisible, and doing it again overwrites its own folder.  An ordinary run writes
itself only.  Working in a late extract or erasing keys writes the runs anew that
it changes, and all of them change at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.dates import ts_lit
from ledgerlens.operators.history import HistorySpec, apply_extract
from ledgerlens.session import stored

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("write", T.LongType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("run_ts", T.TimestampNTZType(), False),
    ]
)


def run_id(run_ts: dt.datetime) -> int:
    return int(run_ts.strftime("%Y%m%d%H%M%S"))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet folder, or an empty frame when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            # The filter tells Spark that no rows come, so joins with them move nothing.
            return spark.createDataFrame([], schema).where(F.lit(False))
        raise


def publish_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    cluster_by: list[str] | None = None,
    watch: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Fully replace the table at ``path`` with ``df`` and return a reader of it.

    ``partition_by`` lays the table out one folder per value (rows are
    rebalanced on those columns first, so adaptive execution splits a large
    value over several files and merges small ones).  ``cluster_by`` instead
    range-partitions and sorts the rows on those columns: every file then
    covers a narrow, contiguous range, and readers filtering on them skip
    files and row groups by their min/max statistics, without one folder per
    value.  ``watch`` may add an observation to the rows as they are written.
    Files are packed with zstd, which halves the hexadecimal keys.
    """
    if partition_by:
        writer = watch(df.hint("rebalance", *partition_by)).write.mode("overwrite").partitionBy(*partition_by)
    elif cluster_by:
        writer = watch(df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)).write.mode("overwrite")
    else:
        writer = watch(df).write.mode("overwrite")
    writer.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def append_since_watermark(source: DataFrame, target_path: str, col: str) -> DataFrame:
    """Append to the table at ``target_path`` the source rows strictly newer
    than the table's newest ``col``; an empty or missing table takes every
    row.  Existing files are never rewritten.  Returns the appended rows.
    """
    spark = source.sparkSession
    target = read_or_empty(spark, target_path, source.schema)
    newest = target.agg(F.max(col).alias("_m")).first()["_m"]
    fresh = source if newest is None else source.where(F.col(col) > F.lit(newest).cast(dict(source.dtypes)[col]))
    fresh.write.mode("append").parquet(target_path)
    if newest is None:
        return spark.read.parquet(target_path)
    return spark.read.parquet(target_path).where(F.col(col) > F.lit(newest).cast(dict(source.dtypes)[col]))


class HistoryStore:
    """A persisted Type 2 history, advanced one extract (run) at a time.

    A store has a single writer.
    """

    def __init__(self, spark: SparkSession, path: str, spec: HistorySpec, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self.schema = schema
        self._log: list[tuple[int, int, dt.datetime]] | None = None

    def _entries(self) -> list[tuple[int, int, dt.datetime]]:
        """The log (one small row per run and write), read once and then kept up to date."""
        if self._log is None:
            log = read_or_empty(self.spark, f"{self.path}/_commits", COMMIT_SCHEMA)
            self._log = sorted(tuple(r) for r in log.collect())
        return self._log

    def _writes(self) -> dict[int, int]:
        """The write that holds each completed run."""
        return {run: write for write, run, _ in self._entries()}

    def committed(self) -> list[int]:
        """Ids of completed runs, in order."""
        return sorted(self._writes())

    def run_times(self) -> list[dt.datetime]:
        """Times of completed runs, in order."""
        return sorted({ts for _, _, ts in self._entries()})

    def _rows(self, runs: list[int], states: tuple[str, ...]) -> DataFrame:
        """Stored rows of completed runs with their ``run`` and ``state``.

        Only folders are compared, so files of other runs and states are not read.
        """
        folders = [T.StructField("write", T.LongType()), T.StructField("run", T.LongType()), T.StructField("state", T.StringType())]
        every = read_or_empty(self.spark, f"{self.path}/writes", T.StructType([*self.schema.fields, *folders]))
        writes = self._writes()
        wanted = F.concat_ws("/", "write", "run").isin([f"{writes[run]}/{run}" for run in runs])
        return every.where(wanted & F.col("state").isin(*states)).drop("write")

    def _versions(self, closed_by: list[int]) -> DataFrame:
        """Versions that the given runs closed, and those still open."""
        newest = self._rows(self.committed()[-1:], ("open",))
        return self._rows(closed_by, ("closed",)).unionByName(newest)

    def read(self) -> DataFrame:
        """The history as of the newest completed run."""
        return self._versions(self.committed()).select(*self.schema.fieldNames())

    def _write(self, rows: DataFrame) -> int:
        """Write rows with their ``run`` and ``state`` into the folder of the next write."""
        number = 1 + max((write for write, _, _ in self._entries()), default=0)
        rows.write.mode("overwrite").partitionBy("run", "state").parquet(f"{self.path}/writes/write={number}")
        return number

    def _commit(self, write: int, times: list[dt.datetime]) -> None:
        rows = [(write, run_id(ts), ts) for ts in times]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/_commits")
        self._log = sorted([*self._entries(), *rows])

    def _placed(self, versions: DataFrame, newest: int) -> DataFrame:
        """Versions with the run that they belong to: the one that closed them, or the newest."""
        end = F.col(self.spec.valid_to)
        closed_by = F.date_format(end, "yyyyMMddHHmmss").cast("long")
        return versions.select(
            *self.schema.fieldNames(),
            F.coalesce(closed_by, F.lit(newest)).alias("run"),
            F.when(end.isNull(), "open").otherwise("closed").alias("state"),
        )

    def _skipped(self, conflicts: DataFrame, run_ts: dt.datetime) -> DataFrame:
        """Keys that a run skips, with the run's time as the start of their validity."""
        ends = {self.spec.valid_from: ts_lit(run_ts), self.spec.valid_to: F.lit(None).cast("timestamp_ntz")}
        rows = conflicts.withColumns(ends).select(*self.schema.fieldNames())
        return rows.withColumns({"run": F.lit(run_id(run_ts)), "state": F.lit("conflict")})

    def stage_run(self, incoming: DataFrame, run_ts: dt.datetime) -> bool:
        """Write the run's versions without committing it; only open versions are read.

        Returns False (and writes nothing) when a run at or after ``run_ts``
        is already committed.
        """
        done, rid = self.committed(), run_id(run_ts)
        if done and rid <= done[-1]:
            return False
        versions, conflicts = apply_extract(self._versions([]), incoming, self.spec, ts_lit(run_ts))
        self._write(self._placed(versions, rid).unionByName(self._skipped(conflicts, run_ts)))
        return True

    def commit_run(self, run_ts: dt.datetime) -> None:
        """Make the run that was staged last visible."""
        self._commit(1 + max((write for write, _, _ in self._entries()), default=0), [run_ts])

    def apply(self, incoming: DataFrame, run_ts: dt.datetime) -> bool:
        """Apply one extract as one run; False when it was already applied."""
        if not self.stage_run(incoming, run_ts):
            return False
        self.commit_run(run_ts)
        return True

    def apply_late(self, incoming: DataFrame, run_ts: dt.datetime, later: dict[dt.datetime, DataFrame]) -> bool:
        """Work in an extract that arrives after newer ones, at its place in time.

        ``later`` holds the extracts of all completed runs after ``run_ts``.  The history
        is taken back to that time, the late extract applied, and the later ones applied
        again to the keys for which it makes a difference.  Other keys keep their
        versions, and runs before ``run_ts`` are neither read nor written.  Readers see
        the old history until everything is written.  Returns False, and changes
        nothing, when the run was already applied.
        """
        rid, after = run_id(run_ts), [ts for ts in self.run_times() if ts > run_ts]
        if rid in self._writes():
            return False
        if not after:
            return self.apply(incoming, run_ts)
        if sorted(later) != after:
            raise ValueError(f"the extracts of these runs are needed: {after}")

        key, start, end = self.spec.key, F.col(self.spec.valid_from), F.col(self.spec.valid_to)
        runs = [run_id(ts) for ts in after]
        now = self._versions(runs)
        then = now.where(start < ts_lit(run_ts)).withColumn(self.spec.valid_to, F.lit(None).cast("timestamp_ntz"))
        versions, conflicts = apply_extract(then, incoming, self.spec, ts_lit(run_ts))
        versions = stored(versions, "late-extract")
        changed = stored(versions.where(end.isNotNull() | (start == ts_lit(run_ts))).select(key).distinct(), "changed-keys")

        state = versions.join(changed, key, "left_semi")
        corrected = state.where(end.isNotNull())
        for ts in after:
            state, _ = apply_extract(state, later[ts].join(changed, key, "left_semi"), self.spec, ts_lit(ts))
            state = stored(state, "later-extract")
            corrected = corrected.unionByName(state.where(end.isNotNull()))
        corrected = self._placed(corrected.unionByName(state.where(end.isNull())), runs[-1])

        kept = now.join(changed, key, "left_anti").unionByName(self._rows(runs, ("conflict",)))
        write = self._write(kept.unionByName(corrected).unionByName(self._skipped(conflicts, run_ts)))
        self._commit(write, [run_ts, *after])
        return True

    def erase(self, erased: DataFrame) -> bool:
        """Remove every version and conflict with a value listed in ``erased`` (one column).

        Only runs that hold such rows are written anew, and all change at once.  Returns
        False when there are none.  The folders that this leaves unused are listed by
        :meth:`superseded`.
        """
        column = erased.columns[0]
        done = self.committed()
        every = self._versions(done).unionByName(self._rows(done, ("conflict",)))
        touched = [r.run for r in every.join(erased, column, "left_semi").select("run").distinct().collect()]
        if not touched:
            return False
        write = self._write(every.where(F.col("run").isin(touched)).join(erased, column, "left_anti"))
        self._commit(write, [ts for ts in self.run_times() if run_id(ts) in touched])
        return True

    def superseded(self) -> list[str]:
        """Folders of runs that a later write replaced; no reader needs them any more."""
        current = self._writes()
        return [f"{self.path}/writes/write={write}/run={run}" for write, run, _ in self._entries() if current[run] != write]

    def quarantine(self) -> DataFrame:
        """Keys skipped by completed runs because their rows conflicted."""
        skipped = self._rows(self.committed(), ("conflict",))
        return skipped.select(self.spec.key, F.col(self.spec.valid_from).alias("run_ts"))


VERSION_SCHEMA = T.StructType([T.StructField("version", T.LongType(), False)])


class VersionedTable:
    """A small state table replaced as a whole per version (for instance per
    streaming micro-batch).

    Each version is written to ``v=<n>`` and then recorded in ``_commits``;
    readers see the newest recorded version, so a version interrupted while
    being written is never read, and writing a version again replaces it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def committed(self) -> list[int]:
        log = read_or_empty(self.spark, f"{self.path}/_commits", VERSION_SCHEMA)
        return sorted({r.version for r in log.collect()})

    def read(self, before: int | None = None) -> DataFrame:
        """The newest committed version (older than ``before`` if given)."""
        done = [v for v in self.committed() if before is None or v < before]
        if not done:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={max(done)}")

    def write(self, df: DataFrame, version: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/v={version}")
        self.spark.createDataFrame([(version,)], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.path}/_commits"
        )


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Write ``df`` partitioned by ``partition_by``, replacing only the
    partitions present in ``df`` (dynamic overwrite); other partitions of the
    table stay as they are.  Returns a reader of the whole table."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
