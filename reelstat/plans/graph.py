"""Runnable jobs for the co-star graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstat.operators import graph
from reelstat.sources.tables import Tables


def actor_costar_components(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return graph.costar_components(t["actor"], t["film_actor"])


def actor_separation_degrees(spark: SparkSession, root: str, source=None) -> DataFrame:
    t = Tables(spark, root)
    return graph.separation_degrees(t["actor"], t["film_actor"], source)
