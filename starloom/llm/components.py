"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import discard, stored


def _least_neighbours(links: DataFrame) -> DataFrame:
    """The smallest ``other`` of each ``node``.

    It is stored, because Spark can split a frequent node in a join with a
    stored table, but not in a join with an aggregate.
    """
    return stored(links.groupBy("node").agg(F.min("other").alias("least")), "least")


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("b", "a")).toDF("node", "other")
    least = _least_neighbours(both)
    moved = stored(_tidy(both.join(least, "node").where(F.col("other") > F.col("node"))
                         .select(F.col("other").alias("a"), F.least("node", "least").alias("b"))), "edges")
    discard(least)
    return moved


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    least = _least_neighbours(down)
    moved = stored(_tidy(down.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b"))
                         .union(least.select("node", "least"))), "edges")
    discard(least)
    return moved


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node of ``edges(a, b)``; the root is the smallest node reachable.

    Alternates the two star operations until every edge points at its root,
    which takes about the logarithm of the longest chain. Minimums are built
    before the shuffle and joins can be split, so a node with very many
    neighbours is no bottleneck. Self-loops and repeated edges are harmless;
    edges with a null end are ignored.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = stored(_tidy(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "edges")
    before = None
    while (now := state(current)) != before and now[0]:
        previous, before = current, now
        larger = _large_star(previous)
        discard(previous)
        current = _small_star(larger)
        discard(larger)
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        current.select("b", "b").distinct())
