"""Near-duplicate documents by 64-bit fingerprints and a generalised pigeonhole search.

The bits are dealt into parts that keep correlated bits together, and each part
gets a threshold of its own.  If the thresholds add up to the allowed distance less
the number of parts plus one, two fingerprints within that distance are within the
threshold of at least one part.  A threshold of -1 leaves a part out.  Which division
and thresholds make the fewest rows is estimated on a sample of fingerprints; the
choice changes the work, never the result.

Two fingerprints meet in a bucket if they agree on a part but for as many masked bits
as its threshold.  Small buckets are compared pair by pair.  Fingerprints in larger
ones are linked through the points between them instead, in linear work.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from ledgerlens.llm.arrow import add_columns
from ledgerlens.operators.graph import connected_components, star_edges
from ledgerlens.session import fresh_dir, stored

BITS = 64
# Fingerprints that the division into parts is planned on.
SAMPLE = 8192
# Larger buckets are not compared pair by pair.
PAIRED = 64
# Shingles hashed at a time.
CHUNK = 1 << 16


def fingerprint(text: bytes | None, size: int) -> int:
    """Bits set in over half of the hashes of all runs of ``size`` words; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - size + 1].tolist()
    ends = (ends[size - 1 :] - 1).tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    for first in range(0, len(starts), CHUNK):
        spans = zip(starts[first : first + CHUNK], ends[first : first + CHUNK], strict=True)
        hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, text: str, size: int, keep: list[str]) -> DataFrame:
    """Add ``fingerprint``, the 64 bits as a long."""

    def start():
        def computed(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = batch.column(text).cast(pa.binary())
            values = np.array([fingerprint(t.as_py(), size) for t in texts], dtype=np.uint64)
            return [pa.array(values.view(np.int64))]

        return computed

    return add_columns(df, [T.StructField("fingerprint", T.LongType())], start, keep)


def divided(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bit positions into equal parts, each filled with the bits most correlated with it."""
    centred = bits - bits.sum(axis=0) / max(1, len(bits))
    spread = np.sqrt((centred**2).sum(axis=0))
    alike = np.abs(centred.T @ centred) / np.maximum(np.outer(spread, spread), 1e-9)
    left, found = list(range(BITS)), []
    for number in range(parts):
        part = [left.pop(0)]
        while len(part) < len(range(number, BITS, parts)):
            closest = max(left, key=lambda bit: alike[bit, part].sum())
            left.remove(closest)
            part.append(closest)
        found.append(sorted(part))
    return found


def estimated_rows(bits: np.ndarray, part: list[int], threshold: int, total: int) -> float:
    """Bucket rows and candidate pairs that a part makes of ``total`` fingerprints."""
    if threshold < 0:
        return 0.0
    masks = math.comb(len(part), threshold)
    n = len(bits)
    weights = 1 << np.arange(len(part), dtype=np.uint64)
    counts = np.unique(bits[:, part].astype(np.uint64) @ weights, return_counts=True)[1]
    # A masked bit doubles the chance that two unlike values meet; one pair more than seen allows for small samples.
    meeting = (float((counts * (counts - 1.0)).sum()) / 2 + 1) / max(1.0, n * (n - 1) / 2)
    return total * masks + masks * min(1.0, meeting * 2**threshold) * total * (total - 1.0) / 2


def cheapest_thresholds(costs: list[dict[int, float]], budget: int) -> tuple[float, list[int]]:
    """One threshold for each part, adding up to ``budget`` at the least total cost."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for (spent, (cost, chosen)), (threshold, more) in itertools.product(best.items(), part.items()):
            option = (cost + more, [*chosen, threshold])
            if spent + threshold not in reached or option < reached[spent + threshold]:
                reached[spent + threshold] = option
        best = reached
    return best[budget]


def plan(sample: np.ndarray, total: int, distance: int) -> list[tuple[list[int], int]]:
    """The parts to search, each with its threshold, that are estimated to make the fewest rows."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
    options = []
    for parts in range(1, distance + 4):
        division = divided(bits, parts)
        costs = [{t: estimated_rows(bits, part, t, total) for t in range(-1, distance + 1)} for part in division]
        cost, thresholds = cheapest_thresholds(costs, distance - parts + 1)
        options.append((cost, [(part, t) for part, t in zip(division, thresholds, strict=True) if t >= 0]))
    return min(options)[1]


def _longs(choices: Iterable[Iterable[int]]) -> Column:
    """An array with one long for each choice of bit positions."""
    return F.lit(np.array([sum(1 << p for p in chosen) for chosen in choices], dtype=np.uint64).view(np.int64))


def _buckets(parts: list[tuple[list[int], int]]) -> Column:
    """The buckets of a fingerprint: each part's bits without every choice of as many bits as its threshold."""
    keys = []
    for number, (part, threshold) in enumerate(parts):
        kept = _longs(set(part) - set(masked) for masked in itertools.combinations(part, threshold))
        keys.append(F.transform(kept, lambda k, n=number: F.struct(F.lit(n).alias("part"), k.alias("kept"), F.col("node").bitwiseAND(k).alias("bits"))))
    return F.flatten(F.array(*keys))


def _points_between(distance: int) -> Column:
    """Points that two fingerprints share if and only if they are within ``distance``.

    For an even distance these are all points within half of it.  For an odd one, one
    more bit is left out.
    """
    flips = _longs(c for r in range(distance // 2 + 1) for c in itertools.combinations(range(BITS), r))
    masks = _longs(itertools.combinations(range(BITS), distance % 2))
    near = F.transform(flips, lambda f: F.col("node").bitwiseXOR(f))
    return F.flatten(F.transform(masks, lambda m: F.transform(near, lambda v: F.struct(m.alias("mask"), v.bitwiseAND(F.bitwise_not(m)).alias("point")))))


def links(nodes: DataFrame, distance: int) -> DataFrame:
    """Edges (src, dst) that connect all distinct fingerprints ``node`` within ``distance`` of each other."""
    total = nodes.count()
    chosen = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < math.ceil((1 << 20) * min(1.0, SAMPLE / max(1, total))))
    sample = np.array([r.node for r in chosen.collect()], dtype=np.int64).view(np.uint64)
    parts = plan(sample, total, distance)
    placed = nodes.select("node", F.explode(_buckets(parts)).alias("bucket"))
    sizes = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(placed.join(sizes, "bucket"), "buckets")

    small = shared.where(F.col("size") <= PAIRED).groupBy("bucket").agg(F.collect_list("node").alias("nodes"))
    one = small.select("nodes", F.explode("nodes").alias("src"))
    two = one.select("src", F.explode(F.filter("nodes", lambda n: (n > F.col("src")) & (F.bit_count(n.bitwiseXOR(F.col("src"))) <= distance))).alias("dst"))

    crowded = shared.where(F.col("size") > PAIRED).select("node").distinct()
    points = crowded.select("node", F.explode(_points_between(distance)).alias("point"))
    return two.unionByName(star_edges(points, "node", "point")).distinct()


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, distance: int = 3) -> DataFrame:
    """Give every document its ``fingerprint`` and the smallest key of its component.

    Documents are linked if their fingerprints differ in at most ``distance`` bits.  A
    text with fewer than ``size`` words is one shingle; null and wordless texts have the
    fingerprint 0 and are linked like any other.  Rows that repeat a key each keep their
    own fingerprint and component.  A null key never names a component, unless all keys
    in it are null.  An empty table gives an empty one.
    """
    rows = stored(fingerprints(df, text, size, [key]), "fingerprints")
    least = stored(rows.groupBy(F.col("fingerprint").alias("node")).agg(F.min(key).alias("_least")), "nodes")
    nodes = least.select("node")
    groups = connected_components(nodes, links(nodes, distance), fresh_dir(df.sparkSession, "components"), "node")
    labelled = least.join(groups, "node")
    named = labelled.groupBy("component").agg(F.min("_least").alias("component_id"))
    by_print = labelled.join(named, "component").select(F.col("node").alias("fingerprint"), "component_id")
    return rows.join(by_print, "fingerprint").select(key, "fingerprint", "component_id")
