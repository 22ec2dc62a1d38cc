"""Exact top-k search by inner product with MaxScore.

Dimensions play the part of query terms.  A query's bound for a dimension is the
most that any vector of a shard can gain there.  Once k results are known, the
dimensions whose bounds together stay below the k-th score are non-essential:
all vectors are summed over the essential dimensions, and the others are read only
for vectors whose sum can still reach the k-th score.
Shards are searched on their own and their results merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Every vector is sent to each block of queries, so blocks are as large as one task holds with ease.
SHARD_VECTORS, QUERY_BLOCK = 4096, 16384


def quantized(vectors: DataFrame, vector: str, scale: float, output: str) -> DataFrame:
    """Keep rows whose vector is whole and finite, each component x as floor(scale * x)."""
    numbers = F.transform(F.col(vector), lambda x: x.cast("double"))
    whole = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & whole).withColumn(
        output, F.transform(numbers, lambda x: F.floor(F.lit(scale) * x))
    )


class Shard:
    """Postings of a block of vectors: per dimension, everyone's value, and where it is positive or negative."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.rows, self.ids = rows[order], ids[order]
        self.values = np.ascontiguousarray(vectors[order].T)
        self.high, self.low = self.values.max(axis=1), self.values.min(axis=1)

    def search(self, row: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the k best vectors, ties to the smaller id; the query's own row is left out."""
        bounds = np.maximum(np.maximum(query * self.high, query * self.low), 0)
        order = np.argsort(-bounds, kind="stable")
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # rest[i]: bound of dimensions i and later
        first = slice(0, min(len(self.ids), 16 * k))
        scores = query @ self.values[:, first]
        scores[self.rows[first] == row] = -np.inf
        least = np.partition(scores, -k)[-k] if scores.size > k else -np.inf
        essential = int(np.searchsorted(-rest, -least, side="right"))  # later ones alone stay below the k-th score
        essential = max(1, min(essential, len(order)))
        # Traverse the essential postings, then probe the others where the sum can still compete.
        partial = query[order[:essential]] @ self.values[order[:essential]]
        alive = np.flatnonzero(partial + rest[essential] >= least)
        partial = partial[alive]
        for begin in range(essential, len(order), 8):
            dims = order[begin : begin + 8]
            partial = partial + query[dims] @ self.values[np.ix_(dims, alive)]
            keep = partial + rest[min(begin + 8, len(order))] >= least
            alive, partial = alive[keep], partial[keep]
        other = self.rows[alive] != row
        alive, partial = alive[other], partial[other]
        best = np.lexsort((self.ids[alive], -partial))[:k]
        return alive[best], partial[best]


def search(
    vectors: DataFrame,
    is_query: str,
    k: int,
    key: str = "vec_id",
    vector: str = "vector",
    shard_vectors: int = SHARD_VECTORS,
) -> DataFrame:
    """The k best other rows for every row flagged by ``is_query``, by integer inner product.

    ``vector`` holds arrays of integers of one length, small enough for exact
    sums in double precision.  Each pair of a shard and a block of queries is one
    group of bounded size, so neither side is ever held whole.  Ties go to the
    smaller key.  Returns ``query_id``, ``rank`` from 1, the key and ``score``.
    Rows without a key take no part; a repeated query row gets a result of its
    own.  An empty table, or one without queries, gives no rows.
    """
    vectors = vectors.where(F.col(key).isNotNull())
    counts = vectors.agg(F.count(F.lit(1)), F.count_if(F.col(is_query))).first()
    shards, blocks = max(1, -(-counts[0] // shard_vectors)), max(1, -(-counts[1] // QUERY_BLOCK))
    numbered = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(is_query).alias("asks")).withColumn(
        "row", F.monotonically_increasing_id()
    )
    place = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    as_candidate = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda b: F.struct(place.alias("shard"), b.alias("block"), F.lit(False).alias("asks")))
    block = F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)).cast("int")
    as_query = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(s.alias("shard"), block.alias("block"), F.lit(True).alias("asks")))
    sent = numbered.select("row", "id", "vector", F.explode(F.when(F.col("asks"), F.concat(as_candidate, as_query)).otherwise(as_candidate)).alias("to"))

    def run(table: pa.Table) -> pa.Table:
        rows, ids = table["row"].to_numpy(), table["id"].to_numpy()
        matrix = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
        asks = table["asks"].to_numpy()
        out: list[tuple] = []
        if not asks.all():
            shard = Shard(rows[~asks], ids[~asks], matrix[~asks])
            for row, name, query in zip(rows[asks], ids[asks], matrix[asks], strict=True):
                found, scores = shard.search(row, query, k)
                out.append((np.full(len(found), row), np.full(len(found), name), shard.ids[found], scores.astype(np.int64)))
        columns = [np.concatenate(c) if out else np.empty(0, np.int64) for c in (zip(*out, strict=True) if out else [()] * 4)]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row", "query_id", key, "score"])

    found = (
        sent.select("row", "id", "vector", "to.*")
        .groupBy("shard", "block")
        .applyInArrow(run, f"row long, query_id long, {key} long, score long")
    )
    best = Window.partitionBy("row").orderBy(F.desc("score"), F.asc(key))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
