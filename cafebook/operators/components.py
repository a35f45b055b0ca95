"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b; both bigint): the
    smallest node it can reach. Nodes without an edge to another one are left
    out.

    Alternates two steps on the edge list until it stops changing. In the first,
    every node links its larger neighbours to its smallest one; in the second,
    it links its smaller neighbours and itself to the smallest of them. Paths
    shorten geometrically, so even long chains take few rounds, and every
    round's edges are saved in the checkpoint folder. Minima are pre-aggregated
    and joined back, so a node with very many neighbours is no single task."""
    current = saved(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = _state(current)
    while True:
        current = saved(_link_smaller(_link_larger(current)), "links")
        before, state = state, _state(current)
        if before == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
