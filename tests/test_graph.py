"""Co-star graph jobs against a brute-force walk over the same small tables."""

from collections import defaultdict, deque

import pytest

from reelstat.plans import graph as jobs
from reelstat.sources.tables import Tables
from tests.conftest import data_root


def brute_force(spark, root):
    t = Tables(spark, root)
    actors = {r.actor_id for r in t["actor"].collect()}
    cast = defaultdict(set)
    for r in t["film_actor"].collect():
        if r.actor_id in actors:
            cast[r.film_id].add(r.actor_id)
    adj = defaultdict(set)
    for members in cast.values():
        for a in members:
            adj[a] |= members - {a}
    return actors, adj


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_brute_force(spark, scale):
    root = data_root(scale)
    actors, adj = brute_force(spark, root)
    expected = {}
    for a in sorted(actors):
        if a in expected:
            continue
        seen, todo = {a}, [a]
        while todo:
            for b in adj[todo.pop()]:
                if b not in seen:
                    seen.add(b)
                    todo.append(b)
        for b in seen:
            expected[b] = min(seen)
    got = {r.actor_id: r.component_id for r in jobs.actor_costar_components(spark, root).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_degrees_match_brute_force(spark, scale):
    root = data_root(scale)
    actors, adj = brute_force(spark, root)
    source = min(actors)
    dist, todo = {source: 0}, deque([source])
    while todo:
        a = todo.popleft()
        for b in adj[a]:
            if b not in dist:
                dist[b] = dist[a] + 1
                todo.append(b)
    got = {r.actor_id: r.degree for r in jobs.actor_separation_degrees(spark, root, source).collect()}
    assert got == dist


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_graph_jobs_match_sql(spark, scale):
    from reelstat.operators import graph
    from tests.compare import assert_same, duck
    root = data_root(scale)
    assert_same(jobs.actor_costar_components(spark, root), duck(root), graph.COSTAR_COMPONENTS_SQL)
    assert_same(jobs.actor_separation_degrees(spark, root), duck(root), graph.SEPARATION_DEGREES_SQL)
