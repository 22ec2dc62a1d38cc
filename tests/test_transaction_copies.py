"""The transaction fact is made from numbers; the longer text keys do not move."""

from __future__ import annotations

from ledgerlens.operators import checks
from ledgerlens.plans import facts
from ledgerlens.plans.pipeline import erased_customers
from ledgerlens.plans.staging import stage_transaction_history
from ledgerlens.plans.warehouse import Warehouse
from ledgerlens.sources.feeds import SCHEMAS, TRANSACTION_FEED


def test_text_keys_are_not_shuffled(spark, capsys):
    staged = stage_transaction_history(spark.createDataFrame([], SCHEMAS[TRANSACTION_FEED]), keep_arrival=True)
    staged = staged.union(staged.sparkSession.range(1).selectExpr(*(f"cast(null as {t}) {c}" for c, t in staged.dtypes)))
    facts.distinct_transactions(staged).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(transaction_id" in plan and "hashpartitioning(transaction_pk" not in plan


def test_the_fact_is_put_in_order_before_it_gets_text_keys(spark, small_dir):
    fact = facts.clustered_fact_transactions(Warehouse(spark, small_dir).distinct_transactions)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "md5" in plan[: plan.index("rangepartitioning")]
    assert "md5" not in plan[plan.index("rangepartitioning") :]


def test_leaving_out_nobody_moves_no_rows(spark, small_dir, tmp_path):
    feed = Warehouse(spark, small_dir).raw(TRANSACTION_FEED)
    kept = feed.join(erased_customers(spark, str(tmp_path)), "customer_id", "left_anti")
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()


def test_the_fact_moves_its_rows_once(spark, small_dir):
    wh = Warehouse(spark, small_dir)
    fact = facts.clustered_fact_transactions(wh.stg_transactions_with_arrival)
    assert fact._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert fact.exceptAll(wh.fact_transactions).isEmpty() and wh.fact_transactions.exceptAll(fact).isEmpty()


def test_repeated_rows_are_counted_without_moving_their_text_keys(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", None), ("b", None), (None, 1)], "k string, n int")
    assert [checks.repeated_rows(rows, key).first().violations for key in (["k"], ["k", "n"], ["n"])] == [5, 2, 3]
    plan = checks.repeated_rows(rows, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_a" in plan and "hashpartitioning(k" not in plan
