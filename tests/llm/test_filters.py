"""Language identification by held-out accuracy, quality figures against a plain count."""

from __future__ import annotations

import random
import re

from ledgerlens.llm import language, quality

# Invented sentences built from common words, enough to tell the languages apart.
WORDS = {
    "de": "der die und nicht schön über Straße gegangen haben werden zwischen möglich".split(),
    "en": "the of and which though would people between thing working could never".split(),
    "fr": "le les et très été où français garçon beaucoup toujours être fenêtre".split(),
}


def made_up(name: str, seed: int, words: int = 40) -> str:
    return " ".join(random.Random(seed).choices(WORDS[name], k=words))


def test_languages_of_held_out_texts(spark, odd_documents):
    rows = [(3 * i + k, made_up(name, 3 * i + k), name) for i in range(40) for k, name in enumerate(WORDS)]
    rows += [(1000, None, "en"), (None, "the", "en"), (1001, "the of", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    model = language.fit(df.where("doc_id is null or doc_id < 60 or doc_id >= 1000"))
    assert model.languages == sorted(WORDS)
    assert 0.2 < (model.weights == 0).mean()
    found = language.predict(df.where("doc_id between 60 and 999"), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in found)
    odd = {r.length: r for r in language.predict(odd_documents, model).collect()}
    assert len(odd) == odd_documents.count()
    assert [(odd[i].lang_pred, odd[i].score) for i in range(3)] == [("und", 0.0)] * 3
    assert odd[3].lang_pred in WORDS


def test_nothing_to_learn_from(spark, odd_documents):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language.fit(empty) is None
    assert {r.lang_pred for r in language.predict(odd_documents, None).collect()} == {"und"}


def plain_figures(text: str) -> tuple[int, ...]:
    words, places, covered = re.findall(r"[^\x20\x09-\x0D]+", text), {}, set()
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    for at in places.values():
        if len(at) > 1:
            covered.update(j for i in at for j in range(i, i + 8))
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_figures_and_verdicts(spark, odd_documents):
    texts = [r.text for r in odd_documents.collect()]
    passage = " ".join(map(str, range(11)))
    texts += [made_up("en", i, 80) for i in range(60)]
    texts += [f"{passage} x {passage} y\n{passage}\n{passage}", "a b c d e f g h a b c d e f g h a", "### $$$ %%% || " * 20 + made_up("en", 9, 30)]
    texts += [" ".join(f"<{i}>*#" for i in range(100))]
    rows = [(i, t, "en" if i % 3 else None, "clash") for i, t in enumerate(texts)]
    figures = quality.measured(spark.createDataFrame(rows, "doc_id long, text string, lang string, kinds string"))
    found = {r.doc_id: r for r in quality.judged(figures, quality.references(figures)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        expected = plain_figures(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, i
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert not (r.kept and r.base_failed)
    ordinary = range(odd_documents.count(), odd_documents.count() + 60)
    assert all(found[i].kept for i in ordinary)
    assert not found[len(texts) - 1].kept and not found[len(texts) - 1].base_failed


def test_labelled_documents(spark, medium_dir):
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    figures = quality.measured(documents)
    found = quality.judged(figures, quality.references(figures)).join(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id")
    good, bad = ([r.kept for r in found.where(f"quality = {q} and n_words >= 50 and not base_failed").collect()] for q in (1, 0))
    assert sum(good) >= 0.99 * len(good) > 0
    assert sum(bad) <= 0.1 * len(bad)


def test_no_documents(spark):
    figures = quality.measured(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert quality.judged(figures, quality.references(figures)).count() == 0
