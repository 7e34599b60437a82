"""Separation, communities and core numbers against plain Python."""

import random

import pytest
from pyspark.sql import functions as F
from edgewise.operators.communities import _move, communities, modularity
from edgewise.operators.cores import core_numbers
from tests.conftest import GRAPHS, parse_graph


def neighbours(rows, directed=False):
    near = {v: set() for row in rows for v in row}
    for a, b in rows:
        if a != b:
            near[a].add(b)
            if not directed:
                near[b].add(a)
    return near


def side_by_side(shapes):
    return [(a + 10_000 * k, b + 10_000 * k) for k, rows in enumerate(shapes) for a, b in rows]


def random_graph(seed, n, m):
    draw = random.Random(seed)
    return [(draw.randrange(n), draw.randrange(n)) for _ in range(m)]


def exact_pairs(rows):
    near = neighbours(rows, directed=True)
    reach, out = {v: {v} for v in near}, []
    while True:
        further = {v: set().union(reach[v], *(reach[w] for w in near[v])) for v in near}
        if further == reach:
            return out
        reach = further
        out.append(sum(map(len, reach.values())) - len(near))


def peeled(rows):
    near = neighbours(rows)
    core, k = {}, 0
    while near:
        low = min(near, key=lambda v: len(near[v]))
        k = max(k, len(near[low]))
        core[low] = k
        for other in near.pop(low):
            near[other].discard(low)
    return core


def test_core_numbers_equal_peeling(spark):
    rows = side_by_side([
        *map(parse_graph, GRAPHS.values()), [(k, k + 1) for k in range(30)],
        [(0, k) for k in range(1, 400)] + [(1, 2), (2, 3), (3, 1)],
        [(a, b) for a in range(12) for b in range(a)] + [(11, 20), (20, 21)],
        random_graph(1, 100, 500), random_graph(2, 200, 300)])
    found = core_numbers(spark.createDataFrame(rows, "src bigint, dst bigint"))
    assert {tuple(r) for r in found.collect()} == set(peeled(rows).items())


def test_no_core_numbers_without_edges(graph):
    assert core_numbers(graph("empty")).count() == 0


def exact_modularity(rows, community):
    rows = [(a, b) for a, b in rows if a != b]
    ends = {}
    for v in (v for row in rows for v in row):
        ends[community[v]] = ends.get(community[v], 0) + 1
    inside = sum(community[a] == community[b] for a, b in rows)
    return inside / len(rows) - sum((k / 2 / len(rows)) ** 2 for k in ends.values())


def test_communities_find_planted_groups(spark):
    """Thirty groups of twenty members, most of whose links stay inside."""
    draw = random.Random(9)
    rows = [(a, 20 * (a // 20 if draw.random() < 0.85 else draw.randrange(30)) + draw.randrange(20))
            for a in range(600) for _ in range(8)] + [(9000, 9000), (9001, 9002)]
    edges = spark.createDataFrame(rows, "src bigint, dst bigint")
    found = communities(edges)
    community = dict(map(tuple, found.collect()))
    assert set(community) == {v for row in rows for v in row}
    for name in set(community.values()):
        assert name == min(v for v in community if community[v] == name)
    assert community[9000] == 9000 and community[9001] == community[9002] == 9001
    planted = {v: v // 20 if v < 9000 else v // 2 for v in community}
    quality = exact_modularity(rows, community)
    assert quality >= 0.98 * exact_modularity(rows, planted)
    assert modularity(edges, found) == (len(set(community.values())), pytest.approx(quality))


def test_only_links_of_vertices_that_may_move_are_used(spark):
    """A ring of vertices, in which reading a link of one that waits in this round fails."""
    waits = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)) != 0
    ring = spark.range(40).select("id", F.explode(F.array((F.col("id") + 1) % 40, (F.col("id") + 39) % 40)).alias("other"))
    near = ring.select("id", "other", F.when(waits, F.raise_error(F.lit("not needed")).cast("bigint"))
                       .otherwise(F.lit(1).cast("bigint")).alias("w"), F.lit(2).cast("bigint").alias("k"))
    nodes = spark.range(40).select("id", F.col("id").alias("community"), F.lit(2).cast("bigint").alias("k"))
    after = {r.id: r for r in _move(near, nodes, 80, 1).collect()}
    assert sorted(after) == list(range(40)) and any(r.moved for r in after.values())
    waiting = {r.id for r in nodes.where(waits).collect()}
    for v, r in after.items():
        assert r.community == v and not r.moved if v in waiting else r.community in (v, (v - 1) % 40, (v + 1) % 40)


@pytest.mark.parametrize("name", ["empty", "loop2"])
def test_communities_without_links(graph, name):
    found = communities(graph(name))
    assert [tuple(r) for r in found.collect()] == ([(1, 1)] if name == "loop2" else [])
    assert modularity(graph(name), found)[1] is None
