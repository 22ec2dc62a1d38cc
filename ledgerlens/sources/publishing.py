"""Tables that SQL users read by layer and name, and that change all at once.

Every build writes its tables into folders of its own.  The names are views on the
newest published build, which one small file records, so appending that file moves all
names of a build to their new rows together.  A build that stops earlier leaves them
as they were.
"""

from __future__ import annotations

import time
import zlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.store import publish_table, read_or_empty

BUILDS_SCHEMA = T.StructType(
    [
        T.StructField("build", T.LongType()),
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)


class Build:
    """One set of tables under ``root``, which :meth:`publish` makes visible."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Microseconds since 1970: later builds have larger numbers.
        self.number = time.time_ns() // 1000
        self.tables: dict[tuple[str, str], DataFrame] = {}

    def write(self, df: DataFrame, layer: str, name: str, **layout) -> DataFrame:
        """Write a table of this build (``layout`` as in :func:`publish_table`) and return a reader of it."""
        path = f"{self._folder(df, layer, name)}/build={self.number}"
        self.tables[layer, name] = publish_table(df, path, **layout)
        return self.tables[layer, name]

    def _folder(self, df: DataFrame, layer: str, name: str) -> str:
        """Tables with other columns lie apart, so each folder has one schema."""
        columns = zlib.crc32(df.schema.simpleString().encode())
        return f"{self.root}/{layer}/{name}/{columns:08x}"

    def publish(self) -> None:
        """Point the names of all tables written so far to this build."""
        rows = []
        for (layer, name), df in self.tables.items():
            folder = self._folder(df, layer, name)
            rows.append((self.number, layer, name, f"{folder}/build={self.number}"))
        entry = self.spark.createDataFrame(rows, BUILDS_SCHEMA).coalesce(1).write.mode("append")
        if read_or_empty(self.spark, f"{self.root}/_builds", BUILDS_SCHEMA).isEmpty():
            entry.parquet(f"{self.root}/_builds")  # views need the record to exist
            self._define()
        else:
            self._define()
            entry.parquet(f"{self.root}/_builds")

    def _define(self) -> None:
        for (layer, name), df in self.tables.items():
            columns = ", ".join(f"`{c}`" for c in df.columns)
            newest = f"SELECT max(build) FROM parquet.`{self.root}/_builds` WHERE layer = '{layer}' AND table_name = '{name}'"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS "
                f"SELECT {columns} FROM parquet.`{self._folder(df, layer, name)}` WHERE build = ({newest})"
            )


def published_tables(spark: SparkSession, root: str) -> DataFrame:
    """The newest build of every published table: layer, table_name, build and path."""
    log = read_or_empty(spark, f"{root.rstrip('/')}/_builds", BUILDS_SCHEMA)
    newest = log.groupBy("layer", "table_name").agg(F.max(F.struct("build", "path")).alias("_newest"))
    return newest.select("layer", "table_name", "_newest.build", "_newest.path")


def row_counts(spark: SparkSession, root: str, layers: tuple[str, ...]) -> DataFrame:
    """Rows of every published table of the given layers, read through their names."""
    names = published_tables(spark, root).where(F.col("layer").isin(*layers)).collect()
    counts = [
        spark.table(f"`{r.layer}`.`{r.table_name}`")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(r.layer).alias("layer"), F.lit(r.table_name).alias("table_name"), "row_count")
        for r in names
    ]
    if not counts:
        return spark.createDataFrame([], "layer string, table_name string, row_count bigint")
    return reduce(DataFrame.unionByName, counts)


def superseded_tables(spark: SparkSession, root: str) -> DataFrame:
    """Folders (``path``) of published tables that a later build has replaced."""
    log = read_or_empty(spark, f"{root.rstrip('/')}/_builds", BUILDS_SCHEMA)
    return log.select("path").join(published_tables(spark, root), "path", "left_anti")
