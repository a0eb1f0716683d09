"""Connected components of a link table by randomised contraction, entirely as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: columns ``node`` and ``component`` (an arbitrary label).

    ``links`` has long columns ``a`` and ``b``; direction and repeats don't matter. Each round every node
    joins its neighbour of least random rank, and the graph is rewritten over the chosen nodes. A round
    removes a constant share of the nodes in expectation, so the rounds grow with the logarithm of the
    component size. Only the emptiness of the rest reaches the driver.
    """
    both = links.where("a <> b").select("a", "b")
    graph = cut_lineage(both.union(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    result = None
    rounds = 0
    while not graph.isEmpty():
        rank = lambda c, r=rounds: F.struct(F.xxhash64(F.lit(r), c).alias("rank"), F.col(c).alias("node"))
        nearest = graph.groupBy("a").agg(F.min(rank("b")).alias("best"))
        chosen = cut_lineage(nearest.select("a", F.least(rank("a"), "best")["node"].alias("to")))
        step = chosen.select(F.col("a").alias("component"), "to")
        result = (chosen.select(F.col("a").alias("node"), F.col("to").alias("component")) if result is None else
                  result.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component")))
        moved = graph.join(chosen, "a").select(F.col("to").alias("from"), F.col("b").alias("a"))
        moved = moved.join(chosen, "a").select(F.col("from").alias("a"), F.col("to").alias("b"))
        graph = cut_lineage(moved.where("a <> b").distinct())
        rounds += 1
    return result if result is not None else graph.select(F.col("a").alias("node"), F.col("b").alias("component"))
