"""Connected components of links between documents, without collecting them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxtrail.llm.shared import cut


def _only_stars(links: DataFrame) -> bool:
    """Whether every node points to one smallest node, which points to none."""
    ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionAll(
        links.select("smallest", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up = 1 and down = 1").isEmpty()


def smallest_linked(links: DataFrame) -> DataFrame:
    """For each end of the pairs (a, b), ``node`` and the ``smallest`` node it can reach.

    Each round points every node's larger neighbours, then its smaller ones, to
    the smallest node near it, until all links are stars. Rounds grow with the
    logarithm of the longest chain.
    """
    now = cut(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("smallest")).where("node > smallest").distinct())
    while not _only_stars(now):
        both = now.unionAll(now.select(F.col("smallest").alias("node"), F.col("node").alias("smallest")))
        least = both.groupBy("node").agg(F.min("smallest").alias("to")).select("node", F.least("node", "to").alias("to"))
        large = cut(both.where("smallest > node").join(cut(least), "node").select(F.col("smallest").alias("node"), F.col("to").alias("smallest")).distinct())
        lowest = cut(large.groupBy("node").agg(F.min("smallest").alias("to")))
        near = large.join(lowest, "node")
        small = near.select("node", F.col("to").alias("smallest")).unionAll(
            near.select(F.col("smallest").alias("node"), F.col("to").alias("smallest")))
        now = cut(small.where("node > smallest").distinct())
    return now
