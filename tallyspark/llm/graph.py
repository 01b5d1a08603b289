"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.session import materialize


def components(links: DataFrame) -> DataFrame:
    """One row ``(node, root)`` per linked node; root is the smallest node reachable.

    ``links`` has two columns of one type; direction, repeats, loops and nulls
    do not matter.  Nodes without a link to another node are left out.

    Every round hangs the larger neighbours of each node on its smallest one
    (first over all neighbours, then over smaller ones), which halves long
    paths.  Rounds are joins and grouped minima, so a node with very many
    links is summed map-side and its join partition can be split.
    """
    a, b = links.columns
    edges = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where((F.col(a).isNotNull()) & (F.col(b).isNotNull()) & (F.col("u") != F.col("v")))
        .distinct()
    )
    edges, before = materialize(edges), None
    while (now := _digest(edges)) != before:
        before = now
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        outer = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = outer.groupBy("u").agg(F.min("v").alias("low"))
        inner = outer.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = materialize(inner.union(lowest).distinct())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select("v", "v").distinct()
    )


def roots(parents: DataFrame) -> DataFrame:
    """One row ``(node, root)`` per node of a forest given as ``(node, parent)`` rows.

    Each node has one parent at most, and no node is its own ancestor.  Every
    round looks twice as far up, and only for nodes whose root is not yet
    found, so that one deep tree does not cost rounds over all of them.
    """
    node, parent = parents.columns
    known = materialize(parents.select(F.col(node).alias("node"), F.col(parent).alias("root"), F.lit(False).alias("done")))
    while not known.where("not done").isEmpty():
        above = known.select(F.col("node").alias("root"), F.struct("root", "done").alias("above"))
        further = known.where("not done").join(above, "root", "left").select(
            "node", F.coalesce("above.root", "root").alias("root"), F.coalesce("above.done", F.lit(True)).alias("done")
        )
        known = materialize(known.where("done").union(further))
    return known.select("node", "root")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
