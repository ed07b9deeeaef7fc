"""Connected components of a graph given by its edges, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: ``node``, ``component``.

    Every step points all neighbours of a node at the smallest of them, so paths shrink by
    about half and an edge list never grows; it ends when each node points at the smallest
    node of its component. Nodes without edges and null ends are left out.
    """
    # An edge runs from a node to a smaller one.
    edges = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "edges")
    total = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = saved(both.groupBy("node").agg(F.least(F.col("node"), F.min("to")).alias("least")), "least-neighbours")
        # Larger neighbours of each node, and the node itself, go to its least neighbour.
        outward = edges.select(F.col("to").alias("node"), F.col("node").alias("other")).join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("to"))
        own = least.where("least < node").select("node", F.col("least").alias("to"))
        # Smaller neighbours of a node are joined through the least of them.
        inward = edges.select("node", F.col("to").alias("other")).join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("to"))
        edges = saved(outward.unionByName(own).unionByName(inward).where("to < node").distinct(), "edges")
        count, low, high = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)")), F.countDistinct("node")).first()
        if (count, low) == total or count == 0:
            return edges.groupBy("node").agg(F.min("to").alias("component")).unionByName(edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
        total = (count, low)
