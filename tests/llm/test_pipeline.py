"""The stages one after the other on made-up documents."""

from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from ledgerlens.llm import linededup, neardup
from ledgerlens.session import storage_root, stored
from tests.llm.test_filters import made_up


def test_stages_keep_clean_documents_once(spark):
    clean = {i: "\n".join(f"{made_up('en', 10 * i + k, 30)} part{i}x{k} unit{i}y{k}" for k in range(3)) for i in range(40)}
    rows = [(i, t, "en", "a", len(t), "clash") for i, t in clean.items()]
    rows += [(100, clean[7], "en", "b", 1, "clash"), (101, "12 34 !", "en", "b", 7, None), (102, None, None, None, None, None), (103, "too short", "en", "b", 9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, docs, ""), "stage")
        assert after.columns == docs.columns, name
        docs = after
    assert sorted(r.doc_id for r in docs.collect()) == list(range(40))
    assert {r.score for r in docs.collect()} == {"clash"}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {p.doc_id for p in pieces} == set(range(40))


def test_documents_without_any_label_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, "en")], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_one_row_of_each_group_whatever_the_ids(spark):
    one, two, three = (made_up("en", i, 30) for i in (1, 2, 3))
    rows = [(1, one), (5, one), (5, two), (7, three), (7, three), (None, three), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, one), (5, two), (7, three)]


def test_fragments_that_repeated_lines_leave_go(spark):
    shared, own, short = made_up("en", 1, 40), made_up("en", 2, 25), "only a few words"
    rows = [(1, shared), (2, f"{shared}\n{short}"), (3, f"{shared}\n{own}"), (4, "short from the start")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.first_lines(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(1, shared), (3, own), (4, "short from the start")]


@pytest.mark.parametrize("find", [linededup.remove_repeated_lines, neardup.near_duplicates])
def test_a_step_leaves_one_small_table_behind(spark, find):
    # Made-up documents that repeat and resemble each other.
    rows = [(i, " ".join(f"w{i % 7 + k}" for k in range(40)) + "\nshared line of some words") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    root = Path(storage_root(spark).removeprefix("file:")) / "ledgerlens"
    before = set(root.glob("*"))
    assert find(docs).count() == 30
    assert len(set(root.glob("*")) - before) == 1
