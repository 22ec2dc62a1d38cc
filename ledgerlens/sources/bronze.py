"""Bronze layer: untouched copies of the raw feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import feeds
from ledgerlens.sources.delimited import read_lines
from ledgerlens.sources.landing import LandingTable
from ledgerlens.sources.store import read_or_empty


def load_bronze(spark: SparkSession, feed_dir: str, bronze_dir: str) -> DataFrame:
    """Copy every feed, unchanged and under its declared schema, into its own
    bronze table, fully replacing the previous content.

    Returns (feed, rows_loaded) counted on the written tables.
    """
    counts = []
    for name in feeds.FEED_NAMES:
        target = f"{bronze_dir.rstrip('/')}/{name}"
        feeds.read_feed(spark, feed_dir, name).write.mode("overwrite").parquet(target)
        loaded = spark.read.schema(feeds.SCHEMAS[name]).parquet(target)
        counts.append(loaded.agg(F.count(F.lit(1)).alias("rows_loaded")).select(F.lit(name).alias("feed"), "rows_loaded"))
    return reduce(lambda a, b: a.unionByName(b), counts)


def load_landing(spark: SparkSession, landing_dir: str, bronze_dir: str, replace: bool = False) -> dict[str, LandingTable]:
    """Load the delimited files of every feed, each in its own folder, into its bronze table.

    Only files that are new are loaded, or, with ``replace``, all of them anew.
    """
    tables = {name: LandingTable(spark, f"{bronze_dir.rstrip('/')}/{name}", feeds.SCHEMAS[name]) for name in feeds.FEED_NAMES}
    for name, table in tables.items():
        table.load_files(f"{landing_dir.rstrip('/')}/{name}", replace)
    return tables


def load_damaged_lines(spark: SparkSession, landing_dir: str, feed: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Load delimited files of a feed in which lines may be damaged.

    One pass writes good lines into the table ``damaged=false`` under ``path`` and damaged
    ones, with their text, into ``damaged=true``.  Returns both tables.
    """
    lines = read_lines(spark, landing_dir, feeds.SCHEMAS[feed])
    lines.withColumn("damaged", F.col("damaged_line").isNotNull()).write.mode("overwrite").partitionBy("damaged").parquet(path)
    good = read_or_empty(spark, f"{path}/damaged=false", feeds.SCHEMAS[feed])
    return good, read_or_empty(spark, f"{path}/damaged=true", lines.select("damaged_line").schema)
