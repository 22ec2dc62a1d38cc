"""Connected components over an edge list, in a logarithmic number of rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(members: DataFrame, node: str, value: str) -> DataFrame:
    """Link every node sharing ``value`` to the smallest node with that value.

    A group of n nodes gives n - 1 edges instead of n(n - 1) / 2 pairs, yet
    the same connectivity, so a huge group (a shared household e-mail) costs
    linear work.
    """
    present = members.where(F.col(value).isNotNull()).select(node, value)
    hub = present.groupBy(value).agg(F.min(node).alias("_hub"))
    return (
        present.join(hub, value)
        .where(F.col(node) != F.col("_hub"))
        .select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame, work_dir: str, node: str = "id") -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has column ``node``; ``edges`` has ``src`` and ``dst``
    (undirected).  Each round makes every node point its larger neighbours, and
    then itself and its smaller ones, to the smallest node they know.  Distances
    shrink by a constant factor, so the rounds grow with the logarithm of the
    longest chain; they go on until no edge changes.  A round's edges are written
    once under ``work_dir`` (shared storage), which cuts the lineage.  Nodes
    without edges take no part in the rounds.  Returns (node, component).
    """
    spark = nodes.sparkSession
    smaller, larger = F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
    links = edges.where(F.col("src") != F.col("dst")).select(smaller, larger).distinct()
    before, turn = None, 0
    while True:
        path = f"{work_dir.rstrip('/')}/round={turn}"
        links.write.parquet(path)
        links = spark.read.parquet(path)
        # Equal sums of hashes mean equal sets of edges.
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, turn = state, turn + 1
        links = _to_smallest_of_lower(_to_smallest_of_all(links))
    labels = links.select(F.col("high").alias(node), F.col("low").alias("component"))
    return nodes.select(node).distinct().join(labels, node, "left").select(node, F.coalesce("component", node).alias("component"))


def _to_smallest_of_all(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours to the smallest node among it and all its neighbours."""
    both = links.select(F.col("low").alias("at"), F.col("high").alias("other")).unionByName(
        links.select(F.col("high").alias("at"), F.col("low").alias("other"))
    )
    least = both.groupBy("at").agg(F.min(F.least("at", "other")).alias("least"))
    return links.join(least, F.col("low") == F.col("at")).select(F.col("least").alias("low"), "high").distinct()


def _to_smallest_of_lower(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(F.col("high").alias("at")).agg(F.min("low").alias("least"))
    moved = links.join(least, F.col("high") == F.col("at")).select(F.col("least").alias("low"), F.col("low").alias("high"))
    own = least.select(F.col("least").alias("low"), F.col("at").alias("high"))
    return moved.where(F.col("low") != F.col("high")).unionByName(own).distinct()
