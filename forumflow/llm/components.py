"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from forumflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, root) per node of `links`; `root` is the smallest node that it reaches.

    `links` has two columns of one orderable type; nulls, loops and repeated links are allowed
    and ignored. Each step ties every node's larger neighbours, then its smaller ones, to the
    smallest node it knows; the number of steps grows with the logarithm of the longest path.
    Minima are taken before rows are shuffled, and the joins are plain equi-joins that adaptive
    execution splits, so a node with very many links does not land in one task.
    """
    a, b = links.columns
    edges = materialize(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != before:
        before = now
        edges = materialize(_to_smallest(_to_smallest(edges, larger=True), larger=False), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie the larger neighbours of each node (or else its smaller ones and itself) to the smallest one."""
    if larger:
        edges = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = edges.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    tied = edges.join(smallest, "u")
    if larger:
        tied = tied.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        tied = tied.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v")).union(smallest.select("u", "low"))
    return tied.distinct()
