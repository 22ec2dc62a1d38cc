"""Every job that has reference SQL gives the same rows as DuckDB running
that SQL over the same feed tables (the smallest scale and the dirty copy)."""

from __future__ import annotations

import os

import pytest

from ledgerlens.plans import jobs
from ledgerlens.plans.reference_sql import names
from tests.frames import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", [n for n in names() if hasattr(jobs, n)])
def test_matches_reference_sql(spark, data_root, folder, name):
    feed_dir = os.path.join(data_root, folder)
    assert_same_rows(getattr(jobs, name)(spark, feed_dir), feed_dir, name)
