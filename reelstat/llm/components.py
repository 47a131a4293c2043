"""Connected components of a large link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import saved

HEAVY = 1000
"""No more nodes than this can each have over 1 in ``HEAVY`` of all link ends."""


def _settled(links: DataFrame) -> bool:
    """Whether every node links to one smaller node at most, which itself links to none."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("below"), F.lit(0).alias("above")).union(links.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("below").alias("below"), F.max("above").alias("above")).where("below + above > 1 AND below > 0").count() == 0


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two BIGINT columns, in either direction and with repeats or
    loops allowed. Returns ``node`` and ``root``, one row per node that has a
    link to another node; others are absent. Each step replaces links by links
    to the smallest neighbour, so the table never grows beyond the links given,
    and the number of steps grows with the logarithm of the longest chain.
    """
    a, b = (F.col(name) for name in links.columns[:2])
    links = saved(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct(), "links")
    while not _settled(links):
        most = max(1000, 2 * links.count() // HEAVY)
        links = saved(_to_smaller(_to_larger(links, most), most), "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("root"))


def with_smallest(rows: DataFrame, smallest: DataFrame, most: int) -> DataFrame:
    """Join ``rows`` to the ``smallest`` of their node without gathering any node's rows in one task.

    Nodes with more than ``most`` links are so few that their smallest
    neighbours are sent to wherever the rows are; only the rest is shuffled.
    """
    heavy = F.broadcast(smallest.where(F.col("links") > most))
    return (rows.join(heavy, "node")
            .union(rows.join(heavy.select("node"), "node", "left_anti").join(smallest.where(F.col("links") <= most), "node")).drop("links"))


def _to_larger(links: DataFrame, most: int) -> DataFrame:
    """Every node links its larger neighbours to the smallest node around it."""
    both = links.select("high", "low").union(links.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"), F.count("*").alias("links"))
    return with_smallest(both.where("other > node"), smallest, most).select(F.col("other").alias("high"), "low").distinct()


def _to_smaller(links: DataFrame, most: int) -> DataFrame:
    """Every node links itself and its smaller neighbours to the smallest of these."""
    links = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    smallest = links.groupBy("node").agg(F.min("other").alias("low"), F.count("*").alias("links"))
    moved = with_smallest(links, smallest, most).where("other > low").select(F.col("other").alias("high"), "low")
    return moved.union(smallest.select("node", "low")).distinct()
