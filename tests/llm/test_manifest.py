"""Manifests, proofs and checks against trees that are hashed level by level."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and the siblings on the way from each leaf."""
    paths: list[list[str]] = [[] for _ in leaves]
    under = [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [range(i, min(i + 3, len(leaves))) for i in range(0, len(leaves), 3)]
        for run in runs:
            for at in run:
                for leaf in under[at]:
                    paths[leaf] += [leaves[i] for i in run if i != at]
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        leaves = [digest(*(leaves[i] for i in run)) for run in runs]
    return leaves[0], paths


def plain_manifest(rows: list[tuple]) -> dict[int, tuple]:
    """Leaf, subroot, root and siblings of each row (key, tree, text)."""
    def first(v):
        return (v is not None, v.encode() if isinstance(v, str) else v)

    order = sorted(range(len(rows)), key=lambda i: (first(rows[i][1]), first(rows[i][0]), plain_leaf(rows[i])))
    trees = [list(g) for _, g in itertools.groupby(order, key=lambda i: rows[i][1])]
    built = [plain_tree([plain_leaf(rows[i]) for i in tree]) for tree in trees]
    root, upper = plain_tree([subroot for subroot, _ in built])
    return {
        i: (plain_leaf(rows[i]), subroot, root, path + above)
        for tree, (subroot, paths), above in zip(trees, built, upper, strict=True)
        for i, path in zip(tree, paths, strict=True)
    }


def test_closed_positions_follow_completion():
    for leaves in (1, 2, 3, 4, 9, 10, 26, 28, 100):
        levels = manifest.height(leaves)
        given = [bytes([i]) * 32 for i in range(leaves)]
        log = manifest.completed(given, levels)
        root, _ = plain_tree([g.hex() for g in given])
        assert log[-32:].hex() == root
        every = [manifest.positions(leaves, level, np.arange(-(-leaves // 3**level))) for level in range(levels + 1)]
        assert sorted(np.concatenate(every).tolist()) == list(range(len(log) // 32))
        assert [log[32 * p : 32 * p + 32] for p in every[0]] == given


@pytest.fixture(scope="module")
def rows():
    # Made-up records: one large tree, small ones, missing values, and rows that are repeated.
    rows = [(i * 7 % 2000, "large", f"text\n{i}") for i in range(2000)]
    rows += [(5000 + 10 * n + i, tree, "x") for n, tree in enumerate(("é", "one", None, "")) for i in range(n + 1)]
    return rows + [(9000, "a", None)] * 4 + [(None, "a", "no key"), (9001, "a", ""), (9001, "b", "same key")]


def test_proofs_equal_plain_trees(spark, rows, tmp_path):
    records = spark.createDataFrame(rows, "key int, tree string, place string")
    manifest.write_manifest(records, f"{tmp_path}/manifest", records.columns, tree="tree", key="key")
    found = manifest.proofs(spark, f"{tmp_path}/manifest").collect()
    expected = sorted(plain_manifest(rows).values())

    def siblings(row):
        return [side[i : i + 32].hex() for step in row.steps for side in step for i in range(0, len(side), 32)]

    assert sorted((r.leaf.hex(), r.subroot.hex(), r.root.hex(), siblings(r)) for r in found) == expected

    changed = records.withColumn("place", F.when(F.col("key") % 2 == 0, F.replace("place", F.lit("\n"))).otherwise(F.col("place")))
    extra = spark.createDataFrame([(77777, "a", "new")], records.schema)
    checked = manifest.verify(changed.union(extra), f"{tmp_path}/manifest", records.columns, key="key").collect()
    assert len(checked) == len(rows) + 1
    for row in checked:
        tampered = row.key is not None and row.key < 2000 and row.key % 2 == 0
        if row.key != 9001:
            assert row.verified == (not tampered and row.key != 77777)
    assert sorted(r.verified for r in checked if r.key == 9001) == [False, True]


@pytest.mark.parametrize("count", [0, 1])
def test_none_and_one(spark, tmp_path, count):
    records = spark.createDataFrame([(1, "a")][:count], "id long, name string")
    manifest.write_manifest(records, f"{tmp_path}/manifest", records.columns, tree="name", key="id")
    checked = manifest.verify(records, f"{tmp_path}/manifest", records.columns, key="id").collect()
    assert [(r.verified, r.steps, r.root == r.leaf) for r in checked] == [(True, [], True)][:count]
