"""Session helpers shared by every job."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime SQL settings every job relies on: adaptive execution coalesces small
# shuffle partitions, turns joins against small (measured, not guessed) sides
# into broadcasts and splits skewed join partitions at run time.  Folders are listed
# many to a task.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Tasks that list folders; by default each folder has its own, which sends kilobytes back.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

# Whether the shuffle files of a write go as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs are designed for."""
    for key, value in ADAPTIVE_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def storage_root(spark: SparkSession) -> str:
    """Shared folder for persisted intermediate tables.

    Jobs that must persist state (history, streaming progress, published
    layers) write under the cluster's checkpoint folder, which on a cluster is
    shared storage visible to every executor.  The folder is read from the
    session; it is an error to run such a job without one.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; persisted jobs need a shared folder"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the storage root for one job run."""
    return f"{storage_root(spark)}/ledgerlens/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to shared storage once and read it back.

    The plan behind it is cut, so later steps neither repeat it nor depend on
    the executors that ran it.  What the write has shuffled is removed at its end, not
    only when the driver next collects its garbage.
    """
    return _stored_in(df, fresh_dir(df.sparkSession, name))


def _stored_in(df: DataFrame, path: str) -> DataFrame:
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before) if before is not None else conf.unset(SHUFFLE_CLEANUP)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables that are needed only within a ``with`` block, and removed at its end.

    What outlives the block must not read them: store it by ``stored`` before the end.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: list[str] = []

    def folder(self, name: str) -> str:
        self.folders.append(fresh_dir(self.spark, name))
        return self.folders[-1]

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        return _stored_in(df, self.folder(name))

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        context = self.spark.sparkContext
        for folder in self.folders:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
