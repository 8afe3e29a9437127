"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.lake import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node it reaches, for every node of links (`a`, `b`).

    Alternates the large-star and small-star steps: each node's larger neighbours are hung on
    its smallest neighbour, then its smaller ones, until nothing changes.  Links never gather in
    one place; only their count and checksum reach the driver.  Every round is stored in shared
    storage, so a lost executor costs one round.  Nodes without links are not returned; loops,
    repeated links and links with a null end are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = materialize(edges, "links"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        large = large.distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = materialize(small.union(smallest.select("a", F.col("low").alias("b"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
