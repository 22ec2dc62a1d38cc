"""Removed lines against a comparison of every line with all earlier ones."""

from __future__ import annotations

import random

from ledgerlens.llm import linededup


def plain_result(texts: dict[int, str | None], percent: int) -> dict[int, str | None]:
    earlier, out = [], {}
    for key, text in sorted(texts.items()):
        kept = []
        for line in (text or "").split("\n"):
            own = set(line.lower().split())
            found = any(100 * len(own & s) >= percent * len(own | s) for s in earlier) if own else False
            if own:
                earlier.append(own)
            if not found:
                kept.append(line)
        out[key] = None if text is None else "\n".join(kept)
    return out


def test_equals_all_pairs(spark):
    # Made-up lines: common and rare words, with copies that differ in a few of them.
    chance = random.Random(11)
    rare, common = [f"r{i}" for i in range(4000)], ["the", "of", "and", "to", "in", "a"]
    pool = [chance.choices(rare, k=chance.randint(3, 40)) + chance.choices(common, k=6) for _ in range(60)]
    texts: dict[int, str | None] = {}
    for key in range(120):
        lines = []
        for _ in range(chance.randint(1, 6)):
            line = list(chance.choice(pool))
            for _ in range(chance.choice([0, 0, 1, 2, 5])):
                line[chance.randrange(len(line))] = chance.choice(rare)
            chance.shuffle(line)
            lines.append(" ".join(line))
        texts[key] = "\n".join(lines)
    texts |= {200: None, 201: "", 202: "\n\n", 203: texts[5].upper(), 204: "short line\nshort line", 205: "x " * 5000}
    texts |= {206: "Line short\na b c d e f g h i", 207: "a b c d e f g h i j\na b c d e f g h\na b c d\na b c d e", 208: "x\n\n!"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    df = df.withColumn("removed_lines", linededup.F.lit("clash")).withColumn("n_chars", linededup.F.lit(1))
    for percent in (90, 80):
        found = linededup.remove_repeated_lines(df, percent=percent)
        assert found.columns == ["doc_id", "text", "n_chars", "removed_lines"]
        rows = {r.doc_id: r for r in found.collect()}
        assert {k: r.text for k, r in rows.items()} == plain_result(texts, percent)


def test_rows_without_key_and_no_rows(spark):
    line = " ".join(map(str, range(20)))
    df = spark.createDataFrame([(None, line), (None, line + " x"), (7, line)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text, r.removed_lines) for r in linededup.remove_repeated_lines(df).collect()) == [
        (0, "", 1), (0, "", 1), (7, line, 0)
    ]
    assert linededup.remove_repeated_lines(df.where("false")).count() == 0


def test_other_white_space_separates_words(spark):
    words = [f"w{i}" for i in range(12)]
    texts = [(1, " ".join(words)), (2, "\t".join(words)), (3, "\x0b".join(words).upper() + "\r"), (4, "\f\t"), (5, "\f\t")]
    found = linededup.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.doc_id: r.removed_lines for r in found.collect()} == {1: 0, 2: 1, 3: 1, 4: 0, 5: 0}
