"""Connected components of large graphs, by edges or through shared keys."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstar.session import checkpointed, in_few_files, stored

log = logging.getLogger(__name__)

# Links are written in one file for so many, as a small graph would else be dealt over many tiny files each round.
LINKS_PER_FILE = 50_000


def _hook(edges: DataFrame) -> DataFrame:
    """Points the neighbours of every node that are above it at its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _shorten(edges: DataFrame) -> DataFrame:
    """Points every node and its smaller neighbours at the smallest of these."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.withColumnRenamed("m", "v")).where("u != v")


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) for every node with an edge to another; component is its smallest node.

    Each round points neighbours at ever smaller nodes, which also shortens paths, so the
    number of rounds grows with the logarithm of the longest path. It ends when every
    node points at the smallest of its component; there is no limit on rounds. Edges with
    a null end, loops and repeated edges change nothing.
    """
    pairs = edges.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
    links = in_few_files(pairs.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("u") != F.col("v"))).distinct(), stored)
    seen = None
    while True:
        state = links.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("u", "v").cast("decimal(20,0)")), F.lit(0))).first()
        log.info("components: %s links", state[0])
        if state == seen or not state[0]:
            break
        seen = state
        files = state[0] // LINKS_PER_FILE + 1
        links = stored(_shorten(stored(_hook(links).coalesce(files))).distinct().coalesce(files))
    roots = links.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def components_by_shared_keys(links: DataFrame, node: str, key: str) -> DataFrame:
    """Connected components of nodes that share a key, transitively.

    `links` holds (node, key) pairs. Every node is linked to the smallest node of each of
    its keys, so a key held by very many nodes gives one link a node, not one a pair.
    Returns (node, component) for every node of `links`.
    """
    pairs = checkpointed(links.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct())
    least = checkpointed(pairs.where(F.col("k").isNotNull()).groupBy("k").agg(F.min("n").alias("m"), F.count("*").alias("holders")).where("holders > 1"))
    found = connected_components(pairs.join(least, "k"), "n", "m").withColumnRenamed("node", "n")
    return pairs.select("n").distinct().join(found, "n", "left").select(F.col("n").alias(node), F.coalesce("component", "n").alias("component"))
