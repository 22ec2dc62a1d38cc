"""Shared tables name nobody, and join as the originals do."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.plans import marts, sharing
from ledgerlens.plans.warehouse import Warehouse

PROFILE = "customer_id long, date_of_birth date, gender string, is_active90 boolean, txn_count_90d long, products_held_count long, product_types_held string"


@pytest.fixture
def secret_file(tmp_path):
    path = tmp_path / "secret"
    path.write_text("made up for this test\n")
    return str(path)


def test_rare_pairs_are_left_out(spark, secret_file):
    born = {"common": dt.date(1999, 12, 31), "rare": dt.date(2000, 1, 1), "none": None}
    groups = [("common", "female", 5), ("rare", "female", 4), ("none", "", 5), ("none", None, 1), ("common", None, 6)]
    people = [(born[b], g) for b, g, n in groups for _ in range(n)]
    rows = [(i, b, g, True, 1, 0, None) for i, (b, g) in enumerate(people)]
    found = sharing.shared_profiles(spark.createDataFrame(rows, PROFILE), sharing.Pseudonyms(spark, secret_file)).collect()
    pairs = [(r.birth_decade, r.gender) for r in found]
    assert {p: pairs.count(p) for p in pairs} == {(1990, "female"): 5, (None, None): 5, (None, ""): 5, (1990, None): 6}
    assert len({r.customer_key for r in found}) == len(rows)


def test_shared_tables_join_without_numbers(spark, small_dir, secret_file):
    wh = Warehouse(spark, small_dir)
    profiles = sharing.share_without_personal_data(wh, marts.customer_profiles(wh, active_only=False), secret_file)
    paid, contacts = spark.table("shared.transactions"), spark.table("shared.contacts")
    hidden = {"customer_id", "product_id", "transaction_id", "transaction_pk", "interaction_id", "interaction_pk"}
    assert not hidden & {*profiles.columns, *paid.columns, *contacts.columns}
    customers = wh.dim_customer.where("is_current").select("customer_id")
    assert paid.join(profiles, "customer_key").count() == wh.fact_transactions.join(customers, "customer_id").count()
    assert contacts.join(profiles, "customer_key").count() == wh.fact_interactions.join(customers, "customer_id").count()
    plan = paid._jdf.queryExecution().toString() + sharing.shared_profiles(
        marts.customer_profiles(wh), sharing.Pseudonyms(spark, secret_file)
    )._jdf.queryExecution().toString()
    assert "made up for this test" not in plan


def test_a_short_secret_is_refused(spark, tmp_path):
    (tmp_path / "short").write_text("abc")
    with pytest.raises(ValueError, match="16 characters"):
        sharing.Pseudonyms(spark, str(tmp_path / "short"))
