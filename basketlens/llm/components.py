"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.common import stored


def _to_minimum(neighbours: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours ``v`` of each node ``u`` to the smallest node around ``u``."""
    smallest = neighbours.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = neighbours.join(smallest, "u")
    if larger_only:
        return linked.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return (
        linked.filter("v != m")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b")))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``; ``root`` is the smallest
    node that can be reached.

    Alternates the large-star and small-star steps, which keep components whole and
    bring every node next to its root in a number of turns that grows with the
    logarithm of the component's size. Edges never outnumber the input's, each turn
    is written to the shared folder, and only a count and a checksum reach the
    driver. Edges from a node to itself give a node of its own.
    """
    now = stored(edges.select("a", "b").distinct(), "components")
    mark = None
    while True:
        both = now.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            now.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        large = _to_minimum(both, larger_only=True)
        down = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        # A root keeps the edge to itself, so that lone nodes are not lost.
        loops = now.filter("a = b").select(F.col("a").alias("u"), F.col("b").alias("v"))
        now = stored(_to_minimum(down.unionByName(loops), larger_only=False).distinct(), "components")
        last, mark = mark, now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == last:
            roots = now.select(F.col("b").alias("node"), F.col("b").alias("root"))
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots).distinct()
