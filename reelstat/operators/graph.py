"""Co-star graph questions answered on the actor-film bipartite graph.

Two actors are linked when they share a film. Listing those pairs would be
quadratic in a film's cast, so both jobs walk actor -> film -> actor instead:
connected components by min-label propagation, separation degrees by a
breadth-first frontier. Each round is a pair of joins and aggregations; the
label or visited table is checkpointed every round so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstat.session import cut_lineage


def cast_links(actor: DataFrame, film_actor: DataFrame) -> DataFrame:
    """Distinct (actor_id, film_id) links of actors present in ``actor``."""
    return (film_actor.select("actor_id", "film_id").distinct()
            .join(actor.select("actor_id"), "actor_id", "left_semi"))


def costar_components(actor: DataFrame, film_actor: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Per actor, the smallest actor_id of its connected co-star group."""
    return connected_groups(actor.select("actor_id"), cast_links(actor, film_actor), "actor_id", "film_id", max_rounds)


def connected_groups(members: DataFrame, links: DataFrame, member: str, shared: str, max_rounds: int = 10_000) -> DataFrame:
    """Per distinct member, the smallest member (``component_id``) that it is connected to through what they share.

    ``links`` holds distinct pairs of a member and something that it shares with others.
    """
    links = cut_lineage(links)
    labels = cut_lineage(members.select(member).distinct().withColumn("component_id", F.col(member)))
    for _ in range(max_rounds):
        least = links.join(labels, member).groupBy(shared).agg(F.min("component_id").alias("least"))
        offered = links.join(least, shared).groupBy(member).agg(F.min("least").alias("offered"))
        updated = cut_lineage(
            labels.join(offered, member, "left")
            .select(member, "component_id",
                    F.least("component_id", F.coalesce("offered", "component_id")).alias("new")))
        if updated.where(F.col("new") < F.col("component_id")).isEmpty():
            return labels
        labels = cut_lineage(updated.select(member, F.col("new").alias("component_id")))
    raise RuntimeError("components did not settle")


def most_linked_actor(actor: DataFrame, film_actor: DataFrame):
    """The actor with most film_actor rows, ties to the smallest id."""
    row = (film_actor.join(actor.select("actor_id"), "actor_id", "left_semi").groupBy("actor_id")
           .agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "actor_id").first())
    return row["actor_id"] if row else None


def separation_degrees(actor: DataFrame, film_actor: DataFrame, source=None) -> DataFrame:
    """Shortest co-star distance from ``source`` to every reachable actor (0 for the source)."""
    spark = actor.sparkSession
    if source is None:
        source = most_linked_actor(actor, film_actor)
    if source is None:
        return spark.createDataFrame([], "actor_id bigint, degree int")
    links = cut_lineage(cast_links(actor, film_actor))
    visited = cut_lineage(actor.select("actor_id").where(F.col("actor_id") == F.lit(source)).distinct()
                          .withColumn("degree", F.lit(0)))
    films_seen = spark.createDataFrame([], "film_id bigint")
    frontier = visited.select("actor_id")
    degree = 0
    while not frontier.isEmpty():
        degree += 1
        films = (links.join(frontier, "actor_id", "left_semi").select("film_id").distinct()
                 .join(films_seen, "film_id", "left_anti"))
        films = cut_lineage(films)
        films_seen = cut_lineage(films_seen.unionByName(films))
        frontier = cut_lineage(links.join(films, "film_id", "left_semi").select("actor_id").distinct()
                               .join(visited.select("actor_id"), "actor_id", "left_anti"))
        visited = cut_lineage(visited.unionByName(frontier.withColumn("degree", F.lit(degree))))
    return visited.select("actor_id", F.col("degree").cast("int"))


_LINKS_SQL = """
links AS (SELECT DISTINCT actor_id, film_id FROM film_actor WHERE actor_id IN (SELECT actor_id FROM actor)),
edges AS (SELECT DISTINCT a.actor_id AS src, b.actor_id AS dst FROM links a JOIN links b ON a.film_id = b.film_id)"""

COSTAR_COMPONENTS_SQL = f"""
WITH RECURSIVE {_LINKS_SQL},
reach(src, dst) AS (
  SELECT actor_id, actor_id FROM actor
  UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT src AS actor_id, min(dst) AS component_id FROM reach GROUP BY src
"""

SEPARATION_DEGREES_SQL = f"""
WITH RECURSIVE {_LINKS_SQL},
source AS (SELECT actor_id FROM links GROUP BY actor_id ORDER BY count(*) DESC, actor_id LIMIT 1),
bfs(actor_id, d) AS (
  SELECT actor_id, 0 FROM source
  UNION SELECT e.dst, b.d + 1 FROM bfs b JOIN edges e ON b.actor_id = e.src
  WHERE b.d < (SELECT count(*) FROM actor))
SELECT actor_id, min(d)::INTEGER AS degree FROM bfs GROUP BY actor_id
"""
