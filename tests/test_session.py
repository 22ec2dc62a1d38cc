"""Intermediate tables leave nothing behind but themselves."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from ledgerlens.session import SHUFFLE_CLEANUP, Scratch, stored


def shuffle_files(spark) -> set[Path]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {file for folder in folders for file in Path(folder).rglob("shuffle_*.data")}


def test_stored_tables_release_what_they_shuffled(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    found = stored(rows, "released")
    assert sorted(r.k for r in found.collect()) == list(range(7))
    assert shuffle_files(spark) <= before
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert rows.count() == 7


def test_scratch_tables_go_at_the_end_of_their_block(spark):
    with Scratch(spark) as held:
        rows = held.stored(spark.range(10), "passing")
        kept = stored(rows.where("id > 6"), "kept")
        folder = Path(held.folders[0].removeprefix("file:"))
        assert folder.exists()
    assert not folder.exists()
    assert kept.count() == 3
