"""Token ids, decoded texts and packed sequences against the tokenizers library and brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerlens.llm import bpe, packing


@pytest.fixture(scope="module")
def library(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


def test_ids_and_text_equal_the_library(odd_documents, tokenizer_path, library):
    both = bpe.decode(bpe.encode(odd_documents, tokenizer_path), tokenizer_path)
    assert both.columns == ["doc_id", "text", "length", "ids", "decoded"]
    for row in both.collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


@settings(max_examples=200, deadline=None)
@given(text=st.text(st.characters(codec="utf-8", categories=("L", "N", "P", "S", "Z")), max_size=60))
def test_any_text_encodes_as_in_the_library(text, tokenizer_path, library):
    own = bpe.encoder(bpe.read_tokenizer(tokenizer_path))
    assert np.frombuffer(own.encode([text])[0], "<i4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_full_memory_changes_no_ids(tokenizer_path, library):
    own = bpe.Encoder(bpe.read_tokenizer(tokenizer_path), remembered=2)
    texts = ["alpha beta gamma", "beta delta, epsilon!"]
    assert [np.frombuffer(x, "<i4").tolist() for x in own.encode(texts)] == [library.encode(t).ids for t in texts]


def test_decoding_nulls_and_unknown_ids(spark, tokenizer_path):
    rows = [(None,), ([],), ([320, None, -1, 10**6, 49407],)]
    texts = [r.decoded for r in bpe.decode(spark.createDataFrame(rows, "ids array<int>"), tokenizer_path).collect()]
    assert texts == [None, "", "a</w> <|endoftext|>"]


def test_every_id_lies_in_one_piece(odd_documents, tokenizer_path, library):
    pieces = packing.pack(odd_documents.coalesce(1), tokenizer_path, length=256, end_id=2).collect()
    expected = [[*library.encode(r.text or "", add_special_tokens=False).ids, 2] for r in odd_documents.coalesce(1).collect()]
    assert list(itertools.chain.from_iterable(np.frombuffer(p.ids, "<i4").tolist() for p in pieces)) == sum(expected, [])
    filled = {}
    for p in pieces:
        assert p.length == len(p.ids) // 4 and p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 256


def test_packing_an_empty_table(spark, tokenizer_path):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10), st.integers(0, 6)), min_size=1, max_size=9))
def test_cuts_are_the_cheapest(steps):
    positions = np.cumsum([0, *(s for s, _ in steps)])
    penalties = np.array([0, *(p for _, p in steps[:-1]), 0])

    def cost(cuts):
        spans = np.diff(positions[cuts])
        return None if spans.max() > 10 else sum(10 - spans) + sum(penalties[cuts])

    inner = range(1, len(positions) - 1)
    choices = (cost([0, *c, len(positions) - 1]) for n in range(len(positions) - 1) for c in itertools.combinations(inner, n))
    chosen = np.searchsorted(positions, packing.best_cuts(positions, penalties, 10))
    assert cost(chosen.tolist()) == min(c for c in choices if c is not None)


def test_many_small_parts_need_little_padding(spark, tokenizer_path):
    # Made-up texts of 100 to 700 words, spread over tasks that hold a few each.
    rows = spark.range(400).selectExpr("id as doc_id", "repeat('A plain word. ', int(30 + id * 37 % 200)) as text")
    pieces = packing.pack(rows.repartition(100), tokenizer_path, length=4096).groupBy("sequence_id").sum("length").collect()
    sizes = [size for _, size in pieces]
    assert max(sizes) <= 4096
    assert sum(4096 - size for size in sizes if size & (size - 1)) < 0.03 * sum(sizes)


@pytest.mark.parametrize(("size", "ends"), [(8, [8]), (2052, [2048, 2052]), (4090, [4090]), (4096, [4096]), (1, [1])])
def test_short_windows_fill_powers_of_two(size, ends):
    assert packing.ends_within(100, 100 + size, 4096) == [100 + end for end in ends]
