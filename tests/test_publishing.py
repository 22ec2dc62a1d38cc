"""Published names, failed builds and products that many enrollments share."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import jobs, marts, pipeline, quality
from ledgerlens.sources import feeds, store
from ledgerlens.sources.publishing import Build, published_tables, row_counts, superseded_tables


def _publish(spark, root, **tables) -> None:
    build = Build(spark, root)
    for name, df in tables.items():
        build.write(df, "trial", name)
    build.publish()


def test_names_move_together(spark, tmp_path):
    root = str(tmp_path)

    def rows():
        return spark.table("trial.one").count(), spark.table("trial.two").count()

    _publish(spark, root, one=spark.range(3), two=spark.range(4))
    assert rows() == (3, 4)
    stopped = Build(spark, root)
    stopped.write(spark.range(5), "trial", "one")
    assert rows() == (3, 4)
    stopped.write(spark.range(6), "trial", "two")
    stopped._define()  # stopped just before the end
    assert rows() == (3, 4)
    _publish(spark, root, one=spark.range(7), two=spark.range(8))
    assert rows() == (7, 8)
    _publish(spark, root, one=spark.range(9).withColumnRenamed("id", "other"))
    assert (rows(), spark.table("trial.one").columns) == ((9, 8), ["other"])
    counts = {(r.layer, r.table_name): r.row_count for r in row_counts(spark, root, ("trial",)).collect()}
    assert counts == {("trial", "one"): 9, ("trial", "two"): 8}
    assert superseded_tables(spark, root).count() == 3


def test_published_relations_do_not_double(spark, small_dir):
    for _ in range(2):
        written = jobs.dim_interactions(spark, small_dir).count()
    assert spark.table("silver.dim_interactions").count() == written


def test_builds_publish_all_or_nothing_and_forget_erased_customers(spark, small_dir, tmp_path, monkeypatch):
    root, run_ts = str(tmp_path), dt.datetime(2025, 1, 1, 6)
    published = pipeline.daily_customer_build(spark, small_dir, root, run_ts)
    before = {r.table_name: r.row_count for r in pipeline.table_counts(spark, root).collect()}
    assert len(before) == 19 and before["customer_360"] == published.count()

    # A tenth of the customers, some of them with conflicting rows, and one that nobody knows.
    listed = feeds.read_feed(spark, small_dir, feeds.CUSTOMER_FEED).select("customer_id").distinct()
    requests = listed.where("customer_id % 10 = 1").unionByName(spark.createDataFrame([(-5,), (None,)], "customer_id bigint"))
    enforce = quality.enforce

    def fail(report):
        raise RuntimeError("a blocking item failed")

    monkeypatch.setattr(quality, "enforce", fail)
    with pytest.raises(RuntimeError, match="blocking"):
        pipeline.erase_customers(spark, small_dir, root, requests, run_ts)
    assert {r.table_name: r.row_count for r in pipeline.table_counts(spark, root).collect()} == before

    monkeypatch.setattr(quality, "enforce", enforce)
    for again in (False, True):
        report = {r.relation: (r.rows_erased, r.rows_left) for r in pipeline.erase_customers(spark, small_dir, root, requests, run_ts).collect()}
        assert len(report) == 6
        for name, (erased, left) in report.items():
            assert (erased == 0) if again else (erased > 0 and erased + left == before[name])
    for row in published_tables(spark, f"{root}/tables").collect():
        table = spark.table(f"{row.layer}.{row.table_name}")
        if "customer_id" in table.columns:
            assert table.join(requests, "customer_id", "left_semi").isEmpty(), row.table_name
    assert not spark.table("quarantine.transaction_copies").isEmpty()


def test_holdings_of_a_widely_shared_product(spark):
    size = 10_000
    held = spark.range(size).select(F.lit(1).alias("product_id"), (F.col("id") % 10).alias("customer_id"), F.lit(2).cast("decimal(18,2)").alias("credit_limit"))
    kind = F.when(F.col("id") % 2 == 0, "Credit Card ").otherwise("savings")
    versions = spark.range(size).select(F.lit(1).alias("product_id"), kind.alias("product_type"), F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"))
    for row in marts.holdings(held, versions).collect():
        assert row.products_held_count == size // 10 * size
        assert row.product_types_held == "credit card, savings"
        assert row.total_credit_limit_current == 2 * size // 10 * size // 2


def test_published_files_are_packed_with_zstd(spark, tmp_path):
    store.publish_table(spark.range(3), f"{tmp_path}/table")
    assert all(".zstd." in f.name for f in (tmp_path / "table").glob("part-*"))
