"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: (node, root), root the smallest node in it.

    `links` has two columns of one orderable type. Each round hangs the larger
    neighbours of every node on the smallest node in its neighbourhood, then the
    smaller ones likewise. Links only ever move towards smaller nodes and
    equal ones merge, so the set stays as small as it was; when a round changes nothing,
    every node hangs on its root. The number of rounds grows with the logarithm
    of the longest path. Each round is written to the checkpoint folder. No links
    give no rows.
    """
    a, b = links.columns
    edges = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .filter("node <> to")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        edges = _rehang(both, both.filter("to > node"))
        edges = _rehang(edges, edges, itself=True).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("node", F.col("to").alias("root")).unionByName(
                edges.select(F.col("to").alias("node"), F.col("to").alias("root")).distinct()
            )
        before = state


def _rehang(neighbours: DataFrame, moved: DataFrame, itself: bool = False) -> DataFrame:
    """Link the `to` side of `moved` (and the node itself) to the smallest neighbour of its node."""
    lowest = neighbours.groupBy("node").agg(F.min("to").alias("lowest")).withColumn("lowest", F.least("lowest", "node"))
    hung = moved.join(lowest, "node").select(F.col("to").alias("node"), F.col("lowest").alias("to"))
    if itself:
        hung = hung.unionByName(lowest.select("node", F.col("lowest").alias("to")))
    return hung.filter("node <> to").distinct()
