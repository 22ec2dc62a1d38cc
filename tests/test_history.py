"""Type 2 history: one-run application against whole-archive replay, and the
rules on conflicts, absences, returns and untracked columns."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators.history import HistorySpec, apply_extract, replay_extracts
from ledgerlens.sources.store import HistoryStore

SPEC_KEEP = HistorySpec(key="k", columns=("a", "b", "u"), tracked=("a", "b"), close_missing=False)
SPEC_CLOSE = HistorySpec(key="k", columns=("a", "b", "u"), tracked=("a", "b"), close_missing=True)
SCHEMA = "k bigint, a string, b bigint, u bigint, run_ts timestamp_ntz"
RUNS = [dt.datetime(2024, m, 1) for m in (1, 4, 7, 10)]


def _ordered(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: [(v is None, v if v is not None else 0) for v in r])


def _empty_history(spark):
    return spark.createDataFrame(
        [], "k bigint, a string, b bigint, u bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
    )


def iterate(spark, rows, spec):
    """Reference: apply each run in turn, keeping closed versions aside."""
    staged = spark.createDataFrame(rows, SCHEMA)
    hist = _empty_history(spark)
    for run in RUNS:
        incoming = staged.where(F.col("run_ts") == F.lit(run))
        closed = hist.where(F.col("valid_to").isNotNull())
        out, _ = apply_extract(hist, incoming, spec, F.lit(run).cast("timestamp_ntz"))
        hist = closed.unionByName(out)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    return _ordered(hist.collect())


def replay(spark, rows, spec):
    staged = spark.createDataFrame(rows, SCHEMA)
    return _ordered(replay_extracts(staged, spec, "run_ts", RUNS).collect())


def test_rules_hand_worked(spark):
    r1, r2, r3, r4 = RUNS
    rows = [
        # key 1: unchanged, then a tracked change, then absent (closes with close_missing)
        (1, "x", 1, 0, r1), (1, "x", 1, 0, r1), (1, "x", 1, 5, r2), (1, "y", 1, 0, r3),
        # key 2: absent in run 2, returns in run 3 (gap), NULL compared with NULL
        (2, None, None, 0, r1), (2, None, None, 0, r3), (2, None, None, 0, r4),
        # key 3: conflicting rows in run 2 are skipped, then a change
        (3, "p", 1, 0, r1), (3, "p", 2, 0, r2), (3, "q", 2, 0, r2), (3, "p", 3, 0, r3), (3, "p", 3, 0, r4),
        # key 4: first seen as a conflict
        (4, "m", 1, 0, r2), (4, "n", 1, 0, r2), (4, "m", 1, 0, r3), (4, "m", 1, 0, r4),
    ]
    closing = replay(spark, rows, SPEC_CLOSE)
    assert closing == iterate(spark, rows, SPEC_CLOSE)
    assert closing == _ordered(
        [
            (1, "x", 1, 0, r1, r3),  # untracked u changed in run 2: version kept with old value
            (1, "y", 1, 0, r3, r4),  # absent in run 4: closed
            (2, None, None, 0, r1, r2),
            (2, None, None, 0, r3, None),  # returned after a gap
            (3, "p", 1, 0, r1, r3),  # conflict in run 2 left it as it was
            (3, "p", 3, 0, r3, None),
            (4, "m", 1, 0, r3, None),
        ]
    )
    keeping = replay(spark, rows, SPEC_KEEP)
    assert keeping == iterate(spark, rows, SPEC_KEEP)
    assert (1, "y", 1, 0, r3, None) in keeping
    assert (2, None, None, 0, r1, None) in keeping


def _stored(spark, path, spec):
    return HistoryStore(spark, str(path), spec, _empty_history(spark).schema)


def _extract(spark, rows, run):
    return spark.createDataFrame(rows, SCHEMA).where(F.col("run_ts") == F.lit(run))


# Made-up rows: limits that change there and back, keys that come and go, conflicts and repeats.
CHANCE = random.Random(11)
LATE_ROWS = [
    (key, CHANCE.choice(["a", "b"]), CHANCE.choice([1, None]), CHANCE.randint(0, 9), run)
    for key in range(80)
    for run in RUNS
    for _ in range(CHANCE.choice([0, 1, 1, 1, 1, 2]))
]


@pytest.mark.parametrize(("spec", "late"), [(SPEC_KEEP, 1), (SPEC_CLOSE, 0), (SPEC_CLOSE, 2), (SPEC_CLOSE, 3)])
def test_a_late_extract_takes_its_place(spark, tmp_path, spec, late):
    store = _stored(spark, tmp_path, spec)
    for run in RUNS[:late] + RUNS[late + 1 :]:
        store.apply(_extract(spark, LATE_ROWS, run), run)
    before = _ordered(store.read().collect())
    later = {run: _extract(spark, LATE_ROWS, run) for run in RUNS[late + 1 :]}
    with_stop = _stored(spark, tmp_path, spec)
    with_stop._commit = lambda write, times: None  # stopped just before the end
    with_stop.apply_late(_extract(spark, LATE_ROWS, RUNS[late]), RUNS[late], later)
    store = _stored(spark, tmp_path, spec)
    assert _ordered(store.read().collect()) == before
    for applied in (True, False):
        assert store.apply_late(_extract(spark, LATE_ROWS, RUNS[late]), RUNS[late], later) == applied
        assert _ordered(store.read().collect()) == iterate(spark, LATE_ROWS, spec)
    variants = Counter((row[0], row[4]) for row in set(LATE_ROWS))
    skipped = {key_and_run for key_and_run, count in variants.items() if count > 1}
    assert {tuple(r) for r in store.quarantine().collect()} == skipped


def test_a_late_extract_needs_all_later_ones(spark, tmp_path):
    store = _stored(spark, tmp_path, SPEC_CLOSE)
    store.apply(_extract(spark, LATE_ROWS, RUNS[3]), RUNS[3])
    with pytest.raises(ValueError, match="2024"):
        store.apply_late(_extract(spark, LATE_ROWS, RUNS[0]), RUNS[0], {})


def test_a_run_reads_no_closed_versions(spark, tmp_path):
    store = _stored(spark, tmp_path, SPEC_CLOSE)
    for run in RUNS:
        store.apply(_extract(spark, LATE_ROWS, run), run)
    files = {r[0] for r in store._versions([]).select(F.input_file_name()).distinct().collect()}
    assert files and all("run=20241001000000/state=open" in f for f in files)


def test_erased_keys_leave_every_run(spark, tmp_path):
    store = _stored(spark, tmp_path, SPEC_CLOSE)
    for run in RUNS:
        store.apply(_extract(spark, LATE_ROWS, run), run)
    erased = spark.createDataFrame([(k,) for k in range(0, 80, 5)], "k bigint")
    expected = [r for r in _ordered(store.read().collect()) if r[0] % 5]
    for applied in (True, False):
        assert store.erase(erased) == applied
        store = _stored(spark, tmp_path, SPEC_CLOSE)
        assert _ordered(store.read().collect()) == expected
        assert all(r.k % 5 for r in store.quarantine().collect())
    assert store.superseded() and not any("write=5/" in path for path in store.superseded())


row_strategy = st.tuples(
    st.integers(1, 4),
    st.sampled_from(["a", "b", None]),
    st.sampled_from([1, 2, None]),
    st.integers(0, 1),
    st.sampled_from(RUNS),
)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(row_strategy, min_size=0, max_size=14), st.booleans())
def test_replay_equals_run_by_run(spark, rows, close_missing):
    spec = SPEC_CLOSE if close_missing else SPEC_KEEP
    got = replay(spark, rows, spec)
    assert got == iterate(spark, rows, spec)
    # at most one open version per key, and versions of a key never overlap
    by_key: dict = {}
    for r in got:
        by_key.setdefault(r[0], []).append((r[4], r[5]))
    for versions in by_key.values():
        versions.sort(key=lambda v: v[0])
        assert sum(1 for _, end in versions if end is None) <= 1
        for (s1, e1), (s2, _) in zip(versions, versions[1:]):
            assert e1 is not None and e1 <= s2
