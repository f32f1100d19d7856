"""Connected components of a large graph, by repeatedly linking every node to its smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostar.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _rehang(edges: DataFrame) -> DataFrame:
    """Link each ``b`` and its ``a`` to the smallest node known from ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the (a, b) links; the root is the component's smallest node.

    Rounds alternate between moving larger neighbours and moving smaller ones to the
    smallest, which halves distances; each round's links are written to the shared
    folder.  It ends when a round changes nothing.  Links of a node to itself are ignored.
    """
    def ends(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    state = ends(edges)
    while state[0]:
        large = (_rehang(_both_ways(edges)).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        small = _rehang(large.distinct())
        small = small.select("a", F.col("m").alias("b")).unionAll(
            small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = cut_lineage(small.distinct())
        before, state = state, ends(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
