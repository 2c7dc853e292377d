"""Connected components of a graph given as edges, by alternating large-star and small-star.

Large-star links every larger neighbour of a node to the smallest node around it, small-star
the smaller ones. Each step keeps components as they are and brings their nodes closer to
the smallest, until every edge leads there. A step is a minimum per node, joined back to the
edges, so no task needs all neighbours of a node at once.

The edges get as many tasks as their number asks for. A graph that fits one task is joined
there, without a shuffle; larger ones are shuffled by node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.corpus import pinned

#: Edges for each task, two short ids each.
EDGES_PER_TASK = 50_000


def _star(edges: DataFrame) -> DataFrame:
    """Link the ``node`` of each edge's ``other`` end to the smallest node around ``node``."""
    smallest = edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("smallest"))
    return edges.join(smallest, "node")


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for all nodes with an
    edge. ``edges`` is a saved table with the columns ``a`` and ``b``; loops and repeated edges do no harm,
    edges with a null end are left out."""
    def fitting(df: DataFrame, n: int) -> DataFrame:
        return df.coalesce(1 + n // EDGES_PER_TASK)

    def settled(df: DataFrame) -> tuple[DataFrame, tuple]:
        df = pinned(df.where("a > b").distinct())
        state = tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        return fitting(df, state[0]), state

    edges, state = settled(fitting(edges, edges.count()).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while state[0]:
        both = edges.selectExpr("a node", "b other").union(edges.selectExpr("b node", "a other"))
        large = _star(both).where("other > node").selectExpr("other a", "smallest b").distinct()
        down = large.selectExpr("a node", "b other")
        small = _star(down)
        edges, after = settled(small.selectExpr("other a", "smallest b").union(small.selectExpr("node a", "smallest b")))
        if after == state:
            break
        state = after
    roots = edges.selectExpr("b node", "b component").distinct()
    return edges.selectExpr("a node", "b component").union(roots)
