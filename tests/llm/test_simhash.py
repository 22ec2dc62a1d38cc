"""Fingerprint components against all pairs, and the planning of the search."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerlens.llm import jobs, simhash


def plain_fingerprint(text: str | None, size: int) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], distance: int) -> list[int]:
    label = list(range(len(prints)))
    for i, j in itertools.combinations(range(len(prints)), 2):
        if label[i] != label[j] and (prints[i] ^ prints[j]).bit_count() <= distance:
            old, new = max(label[i], label[j]), min(label[i], label[j])
            label = [new if x == old else x for x in label]
    return label


def partition(pairs) -> set[frozenset]:
    groups = {}
    for node, component in pairs:
        groups.setdefault(component, set()).add(node)
    return {frozenset(g) for g in groups.values()}


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, distance):
    chance = random.Random(distance)
    centre = chance.getrandbits(64)
    # A crowd that shares most bits, chains of single steps, and fingerprints on their own.
    prints = {centre ^ sum(1 << b for b in chance.sample(range(12, 64), chance.randint(0, 4))) for _ in range(250)}
    prints |= {chance.getrandbits(64) for _ in range(200)} | {0, (1 << 64) - 1, 1 << 63}
    step = chance.getrandbits(64)
    for _ in range(40):
        step ^= sum(1 << b for b in chance.sample(range(64), 2))
        prints.add(step)
    signed = np.array(sorted(prints), dtype=np.uint64).view(np.int64).tolist()
    nodes = spark.createDataFrame([(n,) for n in signed], "node long")
    edges = simhash.links(nodes, distance).collect()
    label = {n: n for n in signed}
    for edge in edges:
        old, new = label[edge.src], label[edge.dst]
        label = {n: new if x == old else x for n, x in label.items()}
    unsigned = [n % (1 << 64) for n in signed]
    assert partition(label.items()) == partition(zip(signed, plain_components(unsigned, distance), strict=True))


def test_thresholds_cover_every_pair_within_the_distance():
    sample = np.random.default_rng(1).integers(0, 1 << 63, 500, dtype=np.uint64)
    for total, distance in itertools.product((10, 10**6, 10**11), (0, 1, 2, 3)):
        parts = simhash.plan(sample, total, distance)
        covered = [p for part, _ in parts for p in part]
        assert len(covered) == len(set(covered))
        for flipped in itertools.islice(itertools.combinations(range(0, 64, 3), distance), 500):
            assert any(len(set(part) & set(flipped)) <= threshold for part, threshold in parts)


def test_cheapest_thresholds_equal_all_choices():
    chance = random.Random(5)
    costs = [{t: chance.random() for t in range(-1, 4)} for _ in range(4)]
    choices = [c for c in itertools.product(range(-1, 4), repeat=4) if sum(c) == 0]
    best = min(sum(part[t] for part, t in zip(costs, c, strict=True)) for c in choices)
    assert simhash.cheapest_thresholds(costs, 0)[0] == pytest.approx(best)


def test_no_documents_and_no_keys(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b"), (None, "A  b"), (1, "a b"), (None, "c d"), (2, None), (2, ""), (2, "a b")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), distance=0).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 1), (0, 1), (1, 1), (2, 1), (2, 2), (2, 2)]


def test_job_names_the_smallest_document(spark, tmp_path, odd_documents):
    chance = random.Random(9)
    vocabulary = [f"word{i}" for i in range(900)]
    original = chance.choices(vocabulary, k=400)
    texts = [r.text for r in odd_documents.collect()]
    for _ in range(60):
        copy = original[:]
        copy[chance.randrange(400)] = "changed"
        texts.append(" ".join(copy))
    rows = [(1000 - i, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, node string").write.parquet(f"{tmp_path}/documents.parquet")
    rows.sort()
    prints = [plain_fingerprint(t, 3) for _, t, _ in rows]
    expected = [(r[0], f"{p:016x}", rows[c][0]) for r, p, c in zip(rows, prints, plain_components(prints, 2), strict=True)]
    found = jobs.group_by_fingerprint(spark, str(tmp_path))
    assert found.columns == ["doc_id", "fingerprint", "component_id"]
    assert sorted(tuple(r) for r in found.collect()) == expected
