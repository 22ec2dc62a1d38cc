"""Exact search against a full sort of all scores."""

from __future__ import annotations

import math

import numpy as np

from ledgerlens.llm import topk


def test_equals_brute_force_over_many_shards(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 12)) * np.linspace(2, 0.05, 12)
    vectors[100:160] = vectors[100]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(700, None), (720, [1.0] * 11 + [None]), (740, [math.nan] * 12), (760, [math.inf] * 12), (None, [1.0] * 12)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    ready = topk.quantized(df, "embedding", 64.0, "vector").withColumn("asks", topk.F.col("vec_id") % 20 == 0)
    found = {}
    for r in topk.search(ready, "asks", k=7, shard_vectors=90).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = np.floor(64 * vectors).astype(int)
    assert sorted(found) == list(range(0, 600, 20))
    for query, got in found.items():
        scores = whole @ whole[query]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != query)[:7]
        assert sorted(got) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_fewer_rows_than_asked_for(spark):
    df = spark.createDataFrame([(0, [1, 2], True), (1, [3, 4], False)], "vec_id long, vector array<long>, asks boolean")
    assert [tuple(r) for r in topk.search(df, "asks", k=20).collect()] == [(0, 1, 1, 11)]
    assert topk.search(df.where("false"), "asks", k=20).count() == 0
