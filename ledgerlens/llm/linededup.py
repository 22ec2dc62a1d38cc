"""Removal of lines that repeat an earlier line, by an exact set-similarity join.

A line is the set of its words, ordered from rare to frequent.  Two sets that
share enough words must share one among their first few, so only those prefixes
are joined; lengths, positions and a few parity bits rule most pairs out before the
full sets are compared.  Equal sets are one from the start.  Each set first meets the earliest
line behind each of its prefix words; only sets without a match there meet all
earlier ones.  Everything runs as column expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import Scratch, stored

# White space within a line besides the space.
OTHER_SPACES = "\t\x0b\f\r"
# Words are counted in this many classes of their hashes, so the counts stay small at any size of the corpus.
CLASSES = 1 << 16
# The columns of a line, and their names for the earlier line that it is held against.
OTHER = {"at": "by", "_n": "_m", "_bits": "_other_bits", "_pos": "_at"}


def _plain(text: Column) -> Column:
    """The text in lower case, with spaces as its only white space within lines."""
    lower = F.lower(text)
    # Few texts have other spaces, and looking for them costs less than the expression that replaces them.
    other = reduce(or_, (F.contains(text, F.lit(space)) for space in OTHER_SPACES))
    return F.when(other, F.regexp_replace(lower, f"[{OTHER_SPACES}]", " ")).otherwise(lower)


def _class(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(F.lit(CLASSES - 1)).cast("int")


def word_counts(df: DataFrame, text: str) -> Column:
    """How frequent the words of each class are in all texts, in half powers of two.

    The counts only order the words, and any order finds the same lines.  So the texts
    are read as they are: a capitalised word counts for a class of its own.
    """
    spaced = F.replace(F.col(text), F.lit("\n"), F.lit(" "))
    words = df.select(F.explode(F.split(spaced, " ")).alias("_word")).where("_word != ''")
    counts = words.groupBy(_class(F.xxhash64("_word")).alias("_class")).count()
    steps = ["0"] * CLASSES
    for row in counts.select("_class", F.floor(2 * F.log2("count")).alias("_step")).collect():
        steps[row["_class"]] = str(row["_step"])
    return F.split(F.lit(",".join(steps)), ",").cast("array<long>")


def _by_rarity(line: Column, counts: Column) -> Column:
    """The distinct words of a plain line as codes that sort from rare to frequent."""
    words = F.array_remove(F.split(line, " "), "")
    hashes = F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))

    def code(word_hash: Column) -> Column:
        # Spark sorts an array much faster if none of its items can be null.
        step = F.coalesce(F.get(counts, _class(word_hash)), F.lit(0).cast("long"))
        return F.shiftleft(step, 56) + word_hash.bitwiseAND(F.lit((1 << 56) - 1))

    return F.sort_array(F.transform(hashes, code))


def _parities(codes: Column) -> Column:
    """64 bits, each telling whether an odd number of the words fall on it."""
    one = F.lit(1).cast("long")
    return F.aggregate(codes, F.lit(0).cast("long"), lambda bits, code: bits.bitwiseXOR(F.call_function("shiftleft", one, code.bitwiseAND(F.lit(63)).cast("int"))))


def remove_repeated_lines(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 90) -> DataFrame:
    """Take out every line that an earlier line resembles, and count them in ``removed_lines``.

    Lines resemble each other if their sets of lower-cased words share ``percent``
    of their union; "earlier" goes by key, then place in the text.  Lines without
    a word always stay.  Other columns are returned as they are.  A null text stays null.  Rows without a
    key come last; rows that repeat both key and text count as one document.
    """
    names = [c for c in df.columns if c != "removed_lines"]
    # A document's name within the join: its key (null as the largest) and a hash of its text.
    place = F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    # Stored, so that all that led to it is gone before the texts move.
    with Scratch(df.sparkSession) as held:
        by_document = stored(_repeated(df, place, text, percent, held), "gone-lines")
    out = df.select(*names, F.xxhash64(F.struct(place)).alias("_name"))
    out = out.join(by_document, "_name", "left")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_gone", i)), "\n")
    cleaned = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept)
    removed = F.coalesce(F.size(F.when(F.col("_gone").isNotNull(), F.col("_gone"))), F.lit(0))
    return out.select(*(cleaned.alias(c) if c == text else F.col(c) for c in names), F.greatest(removed, F.lit(0)).cast("long").alias("removed_lines"))


def _repeated(df: DataFrame, place: Column, text: str, percent: int, held: Scratch) -> DataFrame:
    """The numbers of the lines to take out of each document, whose place is hashed to ``_name``."""
    counts = word_counts(df, text)
    # The place comes first, or it would be worked out from the whole text for each line.
    split = df.select(place.alias("_doc"), _plain(F.col(text)).alias("_text"))
    split = split.select("_doc", F.posexplode(F.split("_text", "\n")).alias("_line", "_text"))
    # A condition on the codes would have Spark work them out twice.
    split = split.where(F.trim("_text") != "")
    coded = split.select("_doc", "_line", _by_rarity(F.col("_text"), counts).alias("_codes"))
    size = F.size("_codes")
    shared = F.ceil(size * percent / 100).cast("int")
    lines = coded.select(
        F.struct("_doc", "_line").alias("at"),
        F.struct(F.xxhash64("_codes"), F.xxhash64(F.lit(1), "_codes")).alias("_set"),
        size.alias("_n"),
        _parities(F.col("_codes")).alias("_bits"),
        F.slice("_codes", F.lit(1), size - shared + 1).alias("_prefix"),
    )
    lines = held.stored(lines, "lines")
    sets = lines.groupBy("_set").agg(F.min("at").alias("at"), *(F.any_value(c).alias(c) for c in ("_n", "_bits", "_prefix")))
    # After the sort, ids follow the order of the places they stand for.
    sets = held.stored(sets.orderBy("at").withColumnRenamed("at", "_place").withColumn("at", F.monotonically_increasing_id()), "line-sets")
    # A short set resembles none but its equals: at best, another one has a single word more.
    long_enough = 100 * F.col("_n") >= percent * (F.col("_n") + 1)
    words = sets.where(long_enough).select("at", "_n", "_bits", F.posexplode("_prefix").alias("_pos", "_word"))

    # First against the earliest line behind each prefix word.
    # Numbers, unlike structs, are aggregated without a sort.
    first = words.groupBy("_word").agg(*(F.min_by(c, "at").alias(other) for c, other in OTHER.items()), F.count(F.lit(1)).alias("_size"))
    words = held.stored(words.join(first.where("_size > 1"), "_word").drop("_size"), "line-words")
    with Scratch(df.sparkSession) as tried:
        similar = held.stored(_similar(words.where(_possible(percent)), sets, df, place, text, counts, percent, tried), "similar-lines")

    # Then, what found no match there, against all earlier lines.
    alone = words.join(similar.select("at"), "at", "left_anti").drop(*OTHER.values())
    others = words.select("_word", *(F.col(c).alias(other) for c, other in OTHER.items()))
    more = _similar(alone.join(others, "_word").where(_possible(percent)), sets, df, place, text, counts, percent, held)

    # A set with an earlier match goes everywhere, any other stays in its first line only.
    matched = similar.unionByName(more).distinct().withColumn("_matched", F.lit(True))
    verdict = sets.select("_set", "at", F.col("_place").alias("_kept")).join(matched, "at", "left").drop("at")
    gone = lines.select("_set", "at").join(verdict, "_set").where(F.col("_matched") | (F.col("at") != F.col("_kept")))
    by_document = gone.groupBy(F.col("at._doc").alias("_doc")).agg(F.collect_set("at._line").alias("_gone"))
    return by_document.select(F.xxhash64(F.struct("_doc")).alias("_name"), "_gone")


def _possible(percent: int) -> Column:
    """An earlier line that can resemble this one by its length, its words from here on, and its parities.

    Every parity in which two lines differ stands for at least one word that only one of them has.
    """
    n, m = F.col("_n"), F.col("_m")
    most = F.least(n - F.col("_pos"), m - F.col("_at"))
    lengths = (100 * n >= percent * m) & (100 * m >= percent * n)
    apart = F.bit_count(F.col("_bits").bitwiseXOR(F.col("_other_bits")))
    enough = ((100 + percent) * most >= percent * (n + m)) & ((100 + percent) * apart <= (100 - percent) * (n + m))
    return (F.col("by") < F.col("at")) & lengths & enough


def _similar(pairs: DataFrame, sets: DataFrame, df: DataFrame, place: Column, text: str, counts: Column, percent: int, held: Scratch) -> DataFrame:
    """The lines ``at`` whose full sets resemble that of an earlier line ``by``."""
    pairs = held.stored(pairs.select("at", "by").distinct(), "line-pairs")
    wanted = pairs.select("at").distinct().union(pairs.select("by").distinct()).distinct().join(sets.select("at", "_place"), "at")
    wanted = wanted.groupBy(F.xxhash64(F.struct("_place._doc")).alias("_name")).agg(F.collect_list(F.struct("at", "_place._line")).alias("_lines"))
    texts = df.select(F.xxhash64(F.struct(place)).alias("_name"), F.col(text).alias("_text")).join(wanted, "_name")
    texts = texts.select("_lines", F.split("_text", "\n").alias("_split"))
    found = texts.select(F.explode(F.transform("_lines", lambda x: F.struct(x["at"], F.get("_split", x["_line"]).alias("line")))).alias("_line"))
    codes = found.select("_line.at", _by_rarity(_plain(F.col("_line.line")), counts).alias("_a"))
    codes = held.stored(codes.dropDuplicates(["at"]), "line-codes")
    both = pairs.join(codes, "at").join(codes.select(F.col("at").alias("by"), F.col("_a").alias("_b")), "by")
    common = F.size(F.array_intersect("_a", "_b"))
    return both.where(100 * common >= percent * (F.size("_a") + F.size("_b") - common)).select("at").distinct()
