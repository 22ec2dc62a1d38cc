"""A Merkle manifest of a dataset, with a proof for every record.

Records are leaves.  Each tree (for instance, each source) hashes its leaves in runs
of three, level by level, until one node remains; the trees' roots are hashed alike
into the root of the dataset.

The manifest is a log of nodes in the order in which they are complete: a node stands
right after its last child.  Builders work on aligned blocks of leaves, independently of
each other, and their roots are the leaves of the next tier.  Where a node stands
follows from the sizes of the subtrees before it, so the log holds digests only, and
the siblings of any leaf are found without a search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import stored

FANOUT = 3
# Levels that one builder completes, and the leaves below them.
LEVELS = 6
BLOCK = FANOUT**LEVELS


def record_digest(columns: list[str]) -> Column:
    """SHA-256 of the values: each as its length in bytes, a colon and its text; ``-`` if null."""

    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(field, columns)), 256))


def height(leaves: int) -> int:
    """Levels above the leaves until one node remains."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def positions(leaves: int, level: int, numbers: np.ndarray) -> np.ndarray:
    """Where the given nodes of a level stand in the log of a block.

    Before a node come all nodes that end where it starts or earlier, and those below it.
    """
    start = numbers * FANOUT**level
    end = np.minimum(start + FANOUT**level, leaves)
    earlier = sum(start // FANOUT**i for i in range(LEVELS + 1))
    return earlier + sum(-(-(end - start) // FANOUT**i) for i in range(level + 1)) - 1


def completed(leaves: list[bytes], levels: int) -> bytes:
    """The nodes of a block in the order in which they are complete."""
    log: list[bytes] = []
    open_runs: list[list[bytes]] = [[] for _ in range(levels + 1)]

    def add(node: bytes, level: int) -> None:
        log.append(node)
        open_runs[level].append(node)
        if len(open_runs[level]) == FANOUT and level < levels:
            close(level)

    def close(level: int) -> None:
        run = "".join(node.hex() for node in open_runs[level])
        open_runs[level] = []
        add(hashlib.sha256(run.encode()).digest(), level + 1)

    for leaf in leaves:
        add(leaf, 0)
    for level in range(levels):
        if open_runs[level]:
            close(level)
    return b"".join(log)


def _binary(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def siblings(nodes: bytes, leaves: int, levels: int) -> pa.Array:
    """For each leaf of a block, the siblings before and after its branch on every level."""
    digests = np.frombuffer(nodes, np.uint8).reshape(-1, 32)
    at = np.arange(leaves)[:, None] // FANOUT ** np.arange(levels)[None, :]
    counts = -(-leaves // FANOUT ** np.arange(levels))
    first = at - at % FANOUT
    run = first[:, :, None] + np.arange(FANOUT)
    places = np.zeros(run.shape, dtype=np.int64)
    for level in range(levels):
        places[:, level] = positions(leaves, level, np.minimum(run[:, level], counts[level] - 1))
    sides = []
    for chosen in (run < at[:, :, None], (run > at[:, :, None]) & (run < counts[None, :, None])):
        sides.append(_binary(digests[places[chosen]], 32 * chosen.sum(axis=2).ravel()))
    steps = pa.StructArray.from_arrays(sides, ["before", "after"])
    return pa.ListArray.from_arrays(pa.array(np.arange(leaves + 1) * levels, pa.int32()), steps)


def _numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add each leaf's ``place`` in its tree and the tree's ``size``, without sorting a tree in one task."""
    # Equal leaves may part too: a tree can hold any number of them.
    columns = ["tree", *order, "_copy"]
    laid = leaves.withColumn("_copy", F.monotonically_increasing_id()).repartitionByRange(*columns).sortWithinPartitions(*columns)
    laid = stored(laid.drop("_copy").withColumn("_at", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("_at", 33)
    pieces = laid.groupBy("tree", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    whole = Window.partitionBy("tree")
    before = F.sum("_rows").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select(
        F.col("tree").alias("_tree"), "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("size")
    )
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (part == F.col("_part"))
    return laid.join(pieces, same).select("tree", (F.col("_at") + F.col("_shift")).alias("place"), "size", "key", "digest")


def _write_tiers(leaves: DataFrame, path: str) -> DataFrame:
    """Write the log of every tree; returns (tree, digest of its root)."""
    spark, tier, roots = leaves.sparkSession, 0, []
    while True:
        block = F.floor(F.col("place") / BLOCK).alias("block")
        blocks = leaves.groupBy("tree", block, "size").agg(F.array_sort(F.collect_list(F.struct("place", "key", "digest"))).alias("leaves"))
        blocks = blocks.select("tree", "block", "size", F.col("leaves.key").alias("keys"), F.col("leaves.digest").alias("nodes"))
        schema = T.StructType([*blocks.schema.fields[:-1], T.StructField("nodes", T.BinaryType())])

        def build(batches: Iterator[pa.RecordBatch], names=schema.names) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes, given = batch.column("size").to_pylist(), batch.column("nodes")
                logs = [completed(g.as_py(), min(LEVELS, height(size))) for size, g in zip(sizes, given, strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(logs, pa.binary())], names=names)

        target = f"{path}/tier={tier}"
        blocks.mapInArrow(build, schema).write.parquet(target)
        done = spark.read.schema(schema).parquet(target)
        root = F.substring("nodes", -32, 32).alias("digest")
        roots.append(done.where(F.col("size") <= BLOCK).select("tree", root))
        above = done.where(F.col("size") > BLOCK)
        if above.isEmpty():
            break
        size = F.ceil(F.col("size") / BLOCK).alias("size")
        leaves, tier = above.select("tree", F.col("block").alias("place"), size, F.lit(None).cast("int").alias("key"), root), tier + 1
    found = roots[0]
    for more in roots[1:]:
        found = found.unionByName(more)
    return found


def write_manifest(records: DataFrame, path: str, columns: list[str], tree: str, key: str) -> None:
    """Write the manifest of all records under the new folder ``path``.

    A leaf is the digest of ``columns``.  The leaves of one value of ``tree`` ascend by
    ``key``, a null key first, and rows that share a key by digest; trees ascend by their
    value, null first.  Rows that are repeated are leaves of their own.
    """
    leaves = records.select(F.col(tree).alias("tree"), F.col(key).alias("key"), record_digest(columns).alias("digest"))
    roots = _write_tiers(_numbered(leaves, ["key", "digest"]), f"{path}/records")
    roots = roots.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest")
    _write_tiers(_numbered(roots, ["key"]), f"{path}/trees")


def _tiers(spark: SparkSession, path: str) -> list[DataFrame]:
    """The logs under a folder, from the leaves up."""
    top = spark.read.parquet(path).agg(F.max("tier")).first()[0] or 0
    return [spark.read.parquet(f"{path}/tier={tier}") for tier in range(top + 1)]


def _proven(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The leaves of all blocks, each with the siblings on its way up.

    ``above`` has the ``steps`` from a block's root on, and columns that all its leaves repeat.
    """
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_block"))
    blocks = blocks.join(above, same & ((F.col("size") <= BLOCK) == F.col("_top"))).drop("_tree", "_block", "_top")
    carried = [c for c in blocks.columns if c not in ("block", "size", "keys", "nodes")]
    steps = blocks.schema["steps"].dataType
    own = [("place", T.LongType()), ("key", blocks.schema["keys"].dataType.elementType), ("leaf", T.BinaryType()), ("own", steps)]
    schema = T.StructType([blocks.schema[c] for c in carried] + [T.StructField(*field) for field in own])

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                keys, nodes = batch.column("keys")[i].values, batch.column("nodes")[i].as_py()
                count, levels = len(keys), min(LEVELS, height(batch.column("size")[i].as_py()))
                leaves = np.frombuffer(nodes, np.uint8).reshape(-1, 32)[positions(count, 0, np.arange(count))]
                place = batch.column("block")[i].as_py() * BLOCK + np.arange(count)
                repeated = batch.slice(i, 1).take(pa.array(np.zeros(count, dtype=np.int64)))
                new = [pa.array(place), keys, _binary(leaves, np.full(count, 32)), siblings(nodes, count, levels)]
                yield pa.RecordBatch.from_arrays([*(repeated.column(c) for c in carried), *new], names=schema.names)

    return blocks.mapInArrow(unfold, schema).withColumn("steps", F.concat("own", "steps")).drop("own")


def _proofs(tiers: list[DataFrame], trees: DataFrame) -> DataFrame:
    """The proofs of all leaves below the given proofs of their trees."""
    whole = trees.withColumns({"_block": F.lit(0).cast("long"), "_top": F.lit(True)})
    above = whole
    for blocks in reversed(tiers):
        leaves = _proven(blocks, above)
        inner = leaves.withColumnsRenamed({"tree": "_tree", "place": "_block"}).withColumn("_top", F.lit(False))
        above = whole.unionByName(inner.drop("key", "leaf"))
    return leaves


def proofs(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of a manifest: tree, place, key, leaf, subroot, root and steps.

    Digests are binary.  ``steps`` holds, for each level, the siblings before and after
    the record's branch; :func:`folded` leads from the leaf over them to the root.
    """
    trees = _tiers(spark, f"{path}/trees")
    last = F.substring("nodes", -32, 32)
    none = F.array().cast("array<struct<before: binary, after: binary>>")
    top = trees[-1].select(F.col("tree").alias("_tree"), last.alias("root"), none.alias("steps"))
    subroots = _proofs(trees, top).select(F.col("key").alias("_tree"), F.col("leaf").alias("subroot"), "root", "steps")
    return _proofs(_tiers(spark, f"{path}/records"), subroots).select("tree", "place", "key", "leaf", "subroot", "root", "steps")


def as_text(digest: Column) -> Column:
    """A digest in lowercase hexadecimal."""
    return F.lower(F.hex(digest))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to over the given siblings."""
    return F.aggregate(
        steps, leaf, lambda node, step: F.unhex(F.sha2(F.concat(as_text(step.before), as_text(node), as_text(step.after)), 256))
    )


def verify(records: DataFrame, path: str, columns: list[str], key: str) -> DataFrame:
    """Check records, as they are now, against a manifest written before.

    Returns for each record its ``key``, the proof that the manifest has for this key
    (leaf, subroot, root, steps), ``folded_root``, to which the record leads over these
    steps, and ``verified``, whether that is the root.  Records under a key that the
    manifest lacks have nulls and are not verified.  If records of a manifest share a
    key, only the first of them can be verified.
    """
    known = proofs(records.sparkSession, path)
    proof = F.struct("leaf", "subroot", "root", "steps")
    known = known.groupBy(F.col("key").alias("_key")).agg(F.min_by(proof, F.struct("tree", "place")).alias("proof"))
    found = records.select(F.col(key).alias("key"), record_digest(columns).alias("_now"))
    found = found.join(known, F.col("key").eqNullSafe(F.col("_key")), "left").select("key", "_now", "proof.*")
    found = found.withColumn("folded_root", folded(F.col("_now"), F.col("steps"))).drop("_now")
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
