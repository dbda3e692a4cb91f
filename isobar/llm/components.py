"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest reachable node of every linked node: rows ``node, component``.

    ``links`` has the long columns ``a`` and ``b``.  Alternates two steps that hang
    nodes below smaller neighbours until every node hangs directly below the
    smallest of its component, which takes about log(longest path) passes.  Each
    pass groups with map-side minimums and joins on the node, so a node with very
    many neighbours is never gathered in one task.  Links from a node to itself
    and links with a null end are ignored; no link at all gives an empty table.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    edges = scratch.write(edges.distinct(), "edges-0")
    turn, before = 0, None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges
        before, turn = state, turn + 1
        edges = scratch.write(_hang_smaller(_hang_larger(edges)), f"edges-{turn}")
        scratch.drop(f"edges-{turn - 1}")


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves below the node's smallest neighbour."""
    both = edges.select("node", F.col("component").alias("other")).union(
        edges.select(F.col("component").alias("node"), F.col("node").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.join(least, "node")
        .where("other > node")
        .select(F.col("other").alias("node"), F.least("node", "least").alias("component"))
        .distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """A node and all its smaller neighbours move below the smallest of them."""
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = edges.join(least, "node").where("component > least").select(F.col("component").alias("node"), "least")
    return moved.union(least).distinct().withColumnRenamed("least", "component")
