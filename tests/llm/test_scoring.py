"""Word counts against a plain sum, the attention model against itself and held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from ledgerlens.llm import scoring


def test_scores(spark, odd_documents, tokenizer_path):
    # Made-up sentences with a fixed word order, which only a model with context can use.
    chance = random.Random(4)
    turns = ["red blue", "cat dog", "runs sleeps", "here there"]
    rows = [(i, " ".join(chance.choice(t.split()) for _ in range(12) for t in turns)) for i in range(100, 260)]
    df = spark.createDataFrame(rows, "doc_id long, text string").union(odd_documents.select("doc_id", "text"))
    df = df.withColumn("score", scoring.F.lit("clash")).withColumn("learn", scoring.F.expr("coalesce(doc_id % 5 != 1, true)"))
    found = scoring.score_texts(df, "learn", tokenizer_path).collect()
    source = df.collect()
    assert len(found) == len(source)

    def words(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(w for r in source if r.learn for w in words(r.text))
    total, different = sum(counts.values()), len(counts)
    expected = Counter()
    for r in source:
        own = words(r.text)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (different + 1))) for w in own)
        expected[r.doc_id, len(own), sum(counts[w] > 0 for w in own), round(base, 5)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 5)) for r in found) == expected
    assert all(r.train_tokens == total and r.score < 0 for r in found)
    held_out = [r for r in found if r.doc_id and r.doc_id >= 100 and not r.learn]
    assert all(r.score > r.base_score for r in held_out)


def test_windows_score_every_token_once_and_probabilities_sum_to_one():
    draw = np.random.default_rng(0)
    model = scoring.train([draw.integers(0, 90, 300) for _ in range(5)], 90, steps=20)
    for length in (0, 1, 15, 16, 17, 40):
        start = draw.integers(0, 90, length)
        ways = model.score([np.append(start, i) for i in range(90)])
        before = model.score([start])[0] if length else 0.0
        assert abs((10 ** (ways - before)).sum() - 1) < 1e-3


def test_nothing_to_learn_from(spark, tokenizer_path):
    df = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, learn boolean")
    assert [tuple(r)[2:5] for r in scoring.score_texts(df, "learn", tokenizer_path).collect()] == [(3, 0, 0)]
    assert scoring.score_texts(df.where("false"), "learn", tokenizer_path).count() == 0


def test_attention_model_learns_from_every_text(spark, tokenizer_path):
    # Made-up texts: one word occurs only in the 200 keys whose hashes come last.
    keys = [r.id for r in spark.range(1700).orderBy(scoring.F.xxhash64("id")).collect()]
    rows = [(key, "the house and the garden" if i >= 1500 else "the house and the street", True) for i, key in enumerate(keys)]
    rows += [(5000, "the house and the garden", False), (5001, "the house and the window", False)]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    found = {r.doc_id: r.score for r in scoring.score_texts(df, "learn", tokenizer_path).where("not learn").collect()}
    assert found[5000] > found[5001] + 1


def test_weights_are_fitted_to_every_window(spark):
    # Made-up ids: 40 texts of 32 windows each.
    draw = np.random.default_rng(0)
    texts = [draw.integers(0, 90, 32 * scoring.WINDOW).astype(np.uint8) for _ in range(40)]
    ids = spark.createDataFrame([(t.tobytes(),) for t in texts], "ids binary").repartition(3)
    model = scoring.train(texts, 90, steps=1)
    before = model.output.copy()
    assert scoring.go_through(ids, np.dtype(np.uint8), model) == 40 * 32
    assert np.isfinite(model.output).all() and (model.output != before).all()
