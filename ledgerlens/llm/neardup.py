"""Near-duplicate documents by MinHash with tensored banding.

Each document's shingle set gives two small collections of band hashes.  Every
pair of one band from each collection is the key of a table, so 2 x 8 bands of two
minima make 64 tables of four, for the minima of only 16 bands.  Sets that meet in
a table are candidates; links are confirmed on the full sets.

Equal sets are one node from the start.  In each table all sets are first held
against the one that shares most bands with the others, usually the original of
a group of copies.  Only sets that are still in different components meet again,
and parity bits rule most of those pairs out before any text is read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.arrow import add_columns
from ledgerlens.llm.words import mix, shingles, word_hashes
from ledgerlens.operators.graph import connected_components
from ledgerlens.session import Scratch, stored

BANDS, MINIMA = 8, 2
# 64-bit words of parities kept for each set.
PARITIES = 8


def bands(members: np.ndarray) -> np.ndarray:
    """The band hashes of both collections, each from its own minima."""
    factors = mix(np.arange(1, 2 * BANDS * MINIMA + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for first in range(0, len(members), 4096):
        part = members[first : first + 4096]
        hashed = part[None, :] * factors[:, None]
        least = np.minimum(least, (hashed ^ (hashed >> np.uint64(29))).min(axis=1))
    joined = np.arange(2 * BANDS, dtype=np.uint64)
    for minima in least.reshape(2 * BANDS, MINIMA).T:
        joined = mix(joined + minima)
    return joined.view(np.int64)


def parities(members: np.ndarray) -> np.ndarray:
    """Bits that each tell whether an odd number of shingles fall on it."""
    counts = np.bincount((members >> np.uint64(7)).astype(np.int64) % (64 * PARITIES), minlength=64 * PARITIES)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _can_be_similar(one: str, two: str, percent: int) -> Column:
    """Whether two sets can share enough, by their sizes and parities.

    Every parity in which they differ stands for at least one shingle that only one of them has.
    """
    n, m = F.col(f"{one}._n"), F.col(f"{two}._n")
    apart = sum((F.bit_count(F.col(f"{one}._odd")[i].bitwiseXOR(F.col(f"{two}._odd")[i])) for i in range(PARITIES)), F.lit(0))
    return (100 * n >= percent * m) & (100 * m >= percent * n) & ((100 + percent) * apart <= (100 - percent) * (n + m))


def _first_table(one: str, two: str) -> Column:
    """The key of the first table in which two sets meet."""

    def shared(start: int) -> Column:
        pairs = ((F.col(f"{one}._bands")[i], F.col(f"{two}._bands")[i]) for i in range(start, start + BANDS))
        return F.coalesce(*(F.when(a == b, a) for a, b in pairs))

    return F.xxhash64(shared(0), shared(BANDS))


def sketches(df: DataFrame, text: str, size: int, keep: list[str]) -> DataFrame:
    """Add the number of distinct shingles, a 128-bit key of the set, its band hashes and its parities."""

    def start():
        def sketched(batch: pa.RecordBatch) -> list[pa.Array]:
            counts, keys, found, odd = [], [], [], []
            for value in batch.column(text).to_pylist():
                members = shingles(word_hashes(value), size)
                counts.append(len(members))
                sums = [mix(members).sum(dtype=np.uint64), mix(members + np.uint64(1)).sum(dtype=np.uint64)]
                keys.append(np.array(sums).tobytes())
                found.append(bands(members) if len(members) else None)
                odd.append(parities(members))
            lists = pa.list_(pa.int64())
            return [pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(found, lists), pa.array(odd, lists)]

        return sketched

    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("_set", T.BinaryType())]
    fields += [T.StructField(name, T.ArrayType(T.LongType())) for name in ("_bands", "_odd")]
    return add_columns(df, fields, start, keep)


def _table_keys(found: Column) -> Column:
    first, second = F.slice(found, 1, BANDS), F.slice(found, BANDS + 1, BANDS)
    return F.flatten(F.transform(first, lambda a: F.transform(second, lambda b: F.xxhash64(a, b))))


def _similar(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, text: str, size: int, percent: int, held: Scratch) -> DataFrame:
    """The pairs (src, dst) of nodes whose full sets share enough.

    ``nodes`` names a text by the columns that it shares with ``texts``.  Texts move once, to the nodes that are in a pair.
    """
    wanted = nodes.join(pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), "node")
    found = wanted.join(texts, [c for c in nodes.columns if c != "node"]).select("node", text)

    def members():
        return lambda batch: [pa.array([shingles(word_hashes(t), size).tobytes() for t in batch.column(text).to_pylist()], pa.binary())]

    sets = held.stored(add_columns(found, [T.StructField("_members", T.BinaryType())], members, ["node"]), "sets")
    src = sets.select(F.col("node").alias("src"), F.col("_members").alias("_a"))
    dst = sets.select(F.col("node").alias("dst"), F.col("_members").alias("_b"))

    def compare():
        def compared(batch: pa.RecordBatch) -> list[pa.Array]:
            found = []
            for a, b in zip(batch.column("_a"), batch.column("_b"), strict=True):
                one, two = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                shared = len(np.intersect1d(one, two, assume_unique=True))
                found.append(100 * shared >= percent * (len(one) + len(two) - shared))
            return [pa.array(found, pa.bool_())]

        return compared

    both = pairs.join(dst, "dst").join(src, "src")
    return add_columns(both, [T.StructField("similar", T.BooleanType())], compare, ["src", "dst"]).where("similar").drop("similar")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Label every document with the smallest key of its component.

    Documents are linked if 100 * intersection >= ``percent`` * union of their sets
    of ``size``-word shingles; a text with fewer words is one shingle.  Returns the
    key, ``n_shingles``, ``component_id`` and ``kept``, true for the document that
    stands for its component.  A null or wordless text has no shingles and is linked
    with nothing.  Rows without a key have the null component and are kept; rows that
    repeat a key with equal texts are all kept or all left out.
    """
    with Scratch(df.sparkSession) as held:
        return stored(_grouped(df, key, text, size, percent, held), "near-duplicates")


def _grouped(df: DataFrame, key: str, text: str, size: int, percent: int, held: Scratch) -> DataFrame:
    rows = held.stored(sketches(df.withColumn("_text", F.xxhash64(text)), text, size, [key, "_text"]), "sketches")
    full = rows.where((F.col("n_shingles") > 0) & F.col(key).isNotNull())
    nodes = full.groupBy("_set").agg(
        F.min(F.struct(key, "_text")).alias("_from"),
        F.min(key).alias("_least"),
        F.max("n_shingles").alias("_n"),
        *(F.any_value(c).alias(c) for c in ("_bands", "_odd")),
    )
    nodes = held.stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    # How many sets share a node's bands, summed: largest for the centre of a group.
    banded = nodes.select("node", F.explode("_bands").alias("_band"))
    shared = banded.groupBy("_band").agg(F.count(F.lit(1)).alias("_sharing")).where("_sharing > 1")
    weight = banded.join(shared, "_band").groupBy("node").agg(F.sum("_sharing").alias("_weight"))
    tabled = nodes.join(weight, "node").select("node", "_n", "_weight", F.explode(_table_keys(F.col("_bands"))).alias("_key"))
    tables = tabled.groupBy("_key").agg(F.max(F.struct("_weight", "node"))["node"].alias("_centre"), F.count(F.lit(1)).alias("_size"))
    members = held.stored(tabled.join(tables.where("_size > 1"), "_key").select("_key", "node", "_n", "_centre"), "tables")

    named = nodes.select("node", F.col("_from")[key].alias(key), F.col("_from._text").alias("_text"))
    texts = df.select(key, text, F.xxhash64(text).alias("_text")).where(F.col(key).isNotNull())
    star = members.where("node != _centre").select(F.col("_centre").alias("src"), F.col("node").alias("dst")).distinct()
    with Scratch(df.sparkSession) as sets:
        links = held.stored(_similar(star, named, texts, text, size, percent, sets), "links")
    groups = held.stored(connected_components(members.select("node"), links, held.folder("components"), "node"), "groups")

    # Tables that still hold several components: compare across them.
    placed = members.join(groups, "node").select("_key", "node", "_n", "component")
    mixed = placed.groupBy("_key").agg(F.min("component").alias("_a"), F.max("component").alias("_b")).where("_a != _b").select("_key")
    open_tables = held.stored(placed.join(mixed, "_key").join(nodes.select("node", "_bands", "_odd"), "node"), "open")
    one, two = open_tables.alias("one"), open_tables.alias("two")
    once = (F.col("one.component") < F.col("two.component")) & (F.col("one._key") == _first_table("one", "two"))
    across = one.join(two, (F.col("one._key") == F.col("two._key")) & once & _can_be_similar("one", "two", percent))
    tried = star.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    across = across.select(F.least("one.node", "two.node").alias("src"), F.greatest("one.node", "two.node").alias("dst")).distinct()
    across = held.stored(across.join(tried, ["src", "dst"], "left_anti"), "across")
    if across.limit(1).count():
        links = links.unionByName(_similar(across, named, texts, text, size, percent, held))
        groups = connected_components(members.select("node"), links, held.folder("components"), "node")

    labelled = nodes.select("node", "_set", "_least").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = labelled.groupBy("component").agg(F.min("_least").alias("component_id"))
    by_set = labelled.join(least, "component").select("_set", "component_id")
    out = rows.drop("_bands", "_odd").join(by_set, "_set", "left")
    alone = (F.col("n_shingles") == 0) | F.col(key).isNull()
    component = F.when(alone, F.col(key)).otherwise(F.col("component_id"))
    return out.select(key, "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col(key)).alias("kept"))
