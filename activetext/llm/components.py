"""Connected components of a link table, by alternating star contraction.

Every round replaces links by links to the smallest neighbour, first among the
larger neighbours of a node, then among the smaller ones.  Chains shorten by
halves, hubs are met by aggregates that combine before the shuffle, and the
result is one link from every node to the smallest node it can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from activetext.llm.stored import StoredTables


def connected_components(links: DataFrame, tables: StoredTables) -> DataFrame:
    """(node, component) for every node of ``links`` that is not its component's smallest.

    ``links`` has the columns ``a`` and ``b`` of one orderable type.  Links of a
    node to itself and links with a null end count as none; repeats are harmless.
    The smallest node of a component, like a node without links, has no row.
    """
    edges = tables.put(_larger_to_smaller(links.select("a", "b").where("a <> b")))
    before = None
    while True:
        now = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, last = now, edges
        edges = tables.put(_small_star(_large_star(last)))
        tables.drop(last)


def _larger_to_smaller(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour or itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
