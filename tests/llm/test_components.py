"""Components of link tables with hot nodes, against a union of sets."""

import numpy as np
from pyspark.sql import functions as F

from reelstat.llm import components


def roots_of(pairs):
    root = {}

    def top(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {x: top(x) for x in root}


def test_stars_chains_and_loops(spark):
    rng = np.random.default_rng(2)
    star = [(5000, i) for i in range(2000, 4500)] + [(6000, i) for i in range(6001, 8500)]
    chain = [(i, i + 1) for i in range(10_000, 10_060)]
    loose = [tuple(map(int, rng.integers(20_000, 20_600, 2))) for _ in range(300)]
    pairs = star + chain + loose + [(4400, 6100), (1, 1), (2, 3), (3, 2), (2, 3)]
    found = components.components(spark.createDataFrame(pairs, "a long, b long"))
    expected = {x: r for x, r in roots_of(pairs).items() if x != r}
    got = {r["node"]: r["root"] for r in found.collect()}
    assert {x: r for x, r in got.items() if x != r} == expected
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_hot_node_spreads_over_all_tasks(spark):
    """One node has four fifths of all rows."""
    rows = spark.range(0, 100_000, 1, 8).select(F.when(F.col("id") % 5 > 0, -1).otherwise(F.col("id")).alias("node"), F.col("id").alias("other"))
    smallest = rows.groupBy("node").agg(F.min("other").alias("low"), F.count("*").alias("links"))
    joined = components.with_smallest(rows, smallest, 1000)
    sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 100_000 and max(sizes) <= 20_000
    assert joined.where("node = -1 AND low <> 1").count() == 0
