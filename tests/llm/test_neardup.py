"""Near-duplicate components against all pairs of full shingle sets."""

from __future__ import annotations

import random

from ledgerlens.llm import neardup


def plain_components(texts: list[str | None], size: int, percent: int) -> list[int]:
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and label[i] != label[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_components_equal_all_pairs(spark):
    # Made-up documents: an original with edited copies of it, chains of edits, and unrelated ones.
    chance = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]

    def edited(words: list[str], changes: int) -> list[str]:
        words = words[:]
        for at in chance.sample(range(len(words)), changes):
            words[at] = chance.choice(vocabulary)
        return words

    original = chance.choices(vocabulary, k=200)
    documents = [edited(original, chance.choice([1, 2, 3, 5, 9])) for _ in range(40)] + [original]
    step = chance.choices(vocabulary, k=150)
    for _ in range(12):
        step = edited(step, 2)
        documents.append(step)
    documents += [chance.choices(vocabulary, k=chance.randint(1, 80)) for _ in range(30)]
    texts = [" ".join(d) for d in documents]
    texts += [None, "", " \n", "two words", "TWO  words", "é É", texts[3].upper(), texts[3]]
    chance.shuffle(texts)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("node", neardup.F.lit("clash"))
    for size, percent in ((3, 85), (5, 80)):
        found = {r.doc_id: r for r in neardup.near_duplicates(df, size=size, percent=percent).collect()}
        expected = plain_components(texts, size, percent)
        assert [found[i].component_id for i in range(len(texts))] == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_no_documents_and_no_keys(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert neardup.near_duplicates(empty).count() == 0
    rows = neardup.near_duplicates(spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "a b")], "doc_id long, text string")).collect()
    assert sorted((r.component_id or 0, r.kept) for r in rows) == [(0, True), (0, True), (1, True)]
