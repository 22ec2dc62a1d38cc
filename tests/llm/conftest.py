from __future__ import annotations

import os

import pytest

# Texts that are made up for the tests, with nulls, repeats and unusual characters.
ODD_TEXTS = [
    None,
    "",
    " \t\n ",
    "One plain sentence. And another one!",
    "One plain sentence. And another one!",
    "ΑΣ Σ İstanbul I'LL don't x\x1cy!\x1f! a b <|endoftext|>q a<|startoftext|>b",
    "é ́x ﬁ 日本語 12345 ½ \x00\x01\x7f 👩‍👩‍👧 zz qxzjvk",
    "word " * 9000,
    "x" * 30000,
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i if i else None, text, "clash", i) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, length long")


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
