"""Connected components of a graph that is far too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewfleet.llm.common import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _towards_least(edges: DataFrame) -> DataFrame:
    """One round: link larger neighbours, then all smaller ones, to the least node in reach."""
    around = _both_ways(edges)
    least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    larger = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    down = larger.where("a != b").distinct()
    lowest = down.groupBy("a").agg(F.min("b").alias("m"))
    smaller = down.join(lowest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = lowest.select("a", F.col("m").alias("b"))
    return smaller.unionByName(own).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge list with long columns ``a`` and ``b``.

    A component is named by its least node.  Every round draws the edges closer to a star
    around that node, in a number of rounds that grows with the logarithm of the longest
    path; each is stored, so lineage stays short.  Nodes with thousands of neighbours are
    summed before any shuffle.  Self-links are ignored, and no edges give no rows.
    """
    now = stored(edges.select("a", "b").where("a != b").distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before, now = state, stored(_towards_least(now), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
