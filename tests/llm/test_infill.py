"""Fill-in-the-middle examples against plain string operations, and back to the text."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerlens.llm import infill, jobs


def plain_example(doc_id: int | None, text: str | None, unit: str, share: int):
    """The expected count, form, lengths and output, by slicing a Python string."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, third, fourth = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted([first % (len(units) + 1), second % (len(units) + 1)])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or third % 100 >= share:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if fourth % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = ["a\nb\nc\n", "no line feed", "\n\n\n", "é日\n👩‍👩‍👧x\n\r\n<", "has <M> inside", "S><P\n<S\n>", "\x00\n \n\x85y", "ab\n" * 5000]


@pytest.mark.parametrize(("unit", "share"), [("line", 100), ("character", 100), ("line", 40)])
def test_examples_equal_plain_slicing(spark, odd_documents, unit, share):
    rows = [(100 + i, t, "clash", 0) for i, t in enumerate(TEXTS * 6)]
    df = odd_documents.unionByName(spark.createDataFrame(rows, odd_documents.schema)).withColumnRenamed("ids", "form")
    found = infill.fill_in_middle(df, unit=unit, share=share).withColumn("restored", infill.restored()).collect()
    assert len(found) == df.count()
    for row in found:
        expected = plain_example(row.doc_id, row.text, unit, share)
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == expected
        assert row.restored == (row.text or "")


@given(st.text(max_size=40), st.data())
def test_cuts_convert_both_ways(text, data):
    text = text.encode("utf-8", "replace").decode()
    index = infill.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    place = data.draw(st.integers(0, len(text)))
    offset = len(text[:place].encode())
    assert index.to_bytes(np.array([place])) == [offset]
    assert index.to_places(np.array([offset])) == [place]


def test_markers_that_could_be_confused_are_refused():
    for names in (("<P>", "<P>", "<M>"), ("aba", "<S>", "<M>"), ("<P>", "x<", "<M>"), ("", "<S>", "<M>")):
        with pytest.raises(ValueError):
            infill.Markers(*names)


def test_no_documents(spark):
    assert infill.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_job_gives_hashes_of_examples_and_texts(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate([*TEXTS, None, ""])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in jobs.make_infill_examples(spark, str(tmp_path)).collect()}
    for doc_id, text in rows:
        *facts, output = plain_example(doc_id, text, "line", 100)
        hashes = [hashlib.sha256(t.encode()).hexdigest() for t in (output, text or "")]
        assert list(found[doc_id]) == [doc_id, *facts, *hashes]
