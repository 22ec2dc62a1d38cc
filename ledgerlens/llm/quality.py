"""Quality rules by divergence from what is usual in a language.

Every document gives two histograms, of its kinds of characters and of the most
common words of its language.  Each is compared with the language's own, counted
over all documents, by Jensen-Shannon distance.  Texts too short for a steady
histogram are left to the plain rules.  Everything runs as column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# A text with fewer words is no document.
FEWEST_WORDS = 20
SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Frequent function words of each language.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "das", "ist", "nicht", "ein", "mit", "von", "auf"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on"],
    "es": ["de", "la", "que", "el", "en", "y", "los", "se", "del", "las", "un", "por"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est"],
}
# The distance (0 to 1) by kinds of characters beyond which a text is not ordinary
# writing, the one by words as a share of that of a text without any common word,
# and the words a text must have to be judged by them.
MOST_BY_KIND, MOST_BY_WORD, LEAST_WORDS = 0.28, 0.6, 50


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is read."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x.cast("double"))


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more, from the hash of each window.

    Sorting brings equal windows together; their positions, sorted again, give
    the words they cover without counting any twice.
    """

    def positions(placed: Column) -> Column:
        def again(item: Column, i: Column) -> Column:
            after = F.get(placed, i + 1)["hash"] == item["hash"]
            before = (i > 0) & (F.get(placed, F.greatest(i - 1, F.lit(0)))["hash"] == item["hash"])
            return F.coalesce(after, F.lit(False)) | before

        return F.sort_array(F.transform(F.filter(placed, again), lambda item: item["at"]))

    def covered(at: Column) -> Column:
        return _total(F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW)))))

    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return _once(_once(placed, positions), covered)


def measured(df: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """Add the figures that the rules need; a null text counts as an empty one.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, and the histograms ``kinds`` and ``common`` (null for a
    language without a word list).  Input columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    listed = sorted({word for own in COMMON_WORDS.values() for word in own})

    def windows(hashes: Column) -> Column:
        def at(i: Column) -> Column:
            return F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW)))

        last = F.size(hashes) - WINDOW
        return F.when(last > 0, F.transform(F.sequence(F.lit(0), last), at))

    out = df.withColumn("_words", F.filter(F.split(whole, WHITE_SPACE), lambda w: w != ""))
    out = out.withColumn("_lines", F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    out = out.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": _length_without(whole, " \t\n\x0b\f\r").cast("long"),
            "n_symbols": (F.length(whole) - _length_without(whole, SYMBOLS)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_letters": F.length(F.regexp_replace(whole, r"\P{L}+", "")),
            "_digits": F.length(whole) - _length_without(whole, "0123456789"),
            "_listed": F.filter(F.transform("_words", F.lower), lambda w: w.isin(listed)),
            "_windows": _once(F.transform("_words", lambda w: F.xxhash64(w)), windows),
        }
    ).drop("_words", "_lines")
    repeats = F.size("_windows") > F.size(F.array_distinct("_windows"))
    signs = F.col("word_chars") - F.col("_letters") - F.col("_digits") - F.col("n_symbols")
    kinds = [F.col("_letters"), F.col("_digits"), signs, F.col("n_symbols"), F.length(whole) - F.col("word_chars")]
    in_list = F.size("_listed")
    common = reduce(
        lambda rest, item: F.when(
            F.col(language) == item[0],
            F.array(*(in_list - F.size(F.array_remove("_listed", word)) for word in item[1])),
        ).otherwise(rest),
        COMMON_WORDS.items(),
        F.lit(None),
    )
    out = out.withColumns(
        {
            "n_repeat_words": F.when(repeats, repeated_words(F.col("_windows"))).otherwise(0).cast("long"),
            "kinds": F.array(*(k.cast("double") for k in kinds)),
            "common": common.cast("array<double>"),
        }
    ).drop("_windows", "_letters", "_digits", "_listed")
    return out.withColumn("common", F.concat("common", F.array(F.col("n_words") - _total(F.col("common")))))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def references(figures: DataFrame, language: str = "lang") -> dict[str | None, tuple[list[float], list[float] | None]]:
    """Each listed language's histograms over all documents that pass the plain rules.

    The key None stands for all other languages together, so the result has at
    most one entry more than there are word lists.
    """
    known = F.when(F.col(language).isin(list(COMMON_WORDS)), F.col(language))
    sizes = {"kinds": 5, "common": 1 + len(COMMON_WORDS["en"])}
    sums = [F.array(*(F.sum(F.when(~base_failed(), F.get(c, F.lit(i)))) for i in range(n))).alias(c) for c, n in sizes.items()]
    found = figures.groupBy(known.alias("_known")).agg(*sums).collect()
    return {r["_known"]: (r["kinds"], r["common"]) for r in found if r["kinds"][0] is not None}


def _distance(own: Column, usual: Column) -> Column:
    """Jensen-Shannon distance, from 0 to 1, of two histograms."""

    def shares(values: Column) -> Column:
        return _once(_total(values), lambda total: F.transform(values, lambda x: x / F.greatest(total, F.lit(1.0))))

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(shares(own), shares(usual), lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(_total(terms) / 2, F.lit(0.0)))


def without_common_words(usual: list[float]) -> float:
    """The squared distance of a text that has none of its language's common words."""
    total = sum(usual) or 1.0
    listed, others = sum(usual[:-1]) / total, usual[-1] / total
    return (listed + log2(2 / (1 + others)) + (others * log2(2 * others / (1 + others)) if others else 0.0)) / 2


def _most_by_word(usual: dict[str | None, tuple[list[float], list[float] | None]], language: str) -> Column:
    """The largest word distance of ordinary writing: the language's own limit, and what chance adds in a text of this length."""
    own = F.lit(None)
    for name, (_, common) in usual.items():
        if name is not None:
            own = F.when(F.col(language) == name, F.lit(MOST_BY_WORD**2 * without_common_words(common))).otherwise(own)
    by_chance = len(COMMON_WORDS["en"]) / (8 * log(2))
    return F.sqrt(own.cast("double") + by_chance / F.col("n_words"))


def judged(figures: DataFrame, usual: dict[str | None, tuple[list[float], list[float] | None]], language: str = "lang") -> DataFrame:
    """Add ``base_failed``, both distances and ``kept``.

    A language without a reference is judged by the plain rules alone, one
    without a word list by its characters too.
    """

    def reference(which: int) -> Column:
        other = usual.get(None, (None, None))[which]
        start = F.lit(None) if other is None or which else F.array(*map(F.lit, other))
        return reduce(
            lambda rest, name: F.when(F.col(language) == name, F.array(*map(F.lit, usual[name][which]))).otherwise(rest),
            [name for name in usual if name is not None],
            start,
        ).cast("array<double>")

    steady = F.col("n_words") >= LEAST_WORDS
    out = figures.withColumns(
        {
            "base_failed": base_failed(),
            "kind_distance": F.when(steady, _distance(F.col("kinds"), reference(0))),
            "word_distance": F.when(steady, _distance(F.col("common"), reference(1))),
        }
    )
    by_word = F.coalesce(F.col("word_distance") <= _most_by_word(usual, language), F.lit(True))
    ordinary = (F.coalesce("kind_distance", F.lit(0.0)) <= MOST_BY_KIND) & by_word
    return out.withColumn("kept", ~F.col("base_failed") & ordinary)
