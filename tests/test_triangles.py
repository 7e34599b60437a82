"""Triangles against worked values and the path-and-close definition."""

import itertools
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewise.operators import approx as ap
from edgewise.operators import triangles as tri
from edgewise.sources.follow_feed import follow_edges
from tests.conftest import as_set


def test_weights_and_patterns(graph):
    assert as_set(tri.triangles(graph("basic"))) == {(1, 2, 3, 2), (3, 4, 5, 1)}
    assert as_set(tri.triangle_patterns(graph("friends"))) == {
        (1, 2, 3, 6, 2), (1, 2, 4, 3, 1), (1, 3, 4, 3, 1), (2, 3, 4, 6, 2)}
    assert as_set(tri.triangles(graph("multi"))) == {(1, 2, 3, 12)}
    assert as_set(tri.triangle_patterns(graph("ring"))) == {(1, 2, 3, 0, 1)}
    assert as_set(tri.triangles(graph("k3"))) == {(1, 2, 3, 8)}
    assert tri.triangles(graph("loop")).collect() == []
    assert tri.triangle_count(graph("empty")).collect()[0] == (0, 0)


def test_two_hop_paths_count(graph):
    for name, n in [("basic", 12), ("friends", 47), ("multi", 13), ("ring", 3), ("k3", 12),
                    ("loop", 5), ("loop2", 4)]:
        assert tri.two_hop_paths(graph(name)).count() == n, name


def test_vertex_counts_and_neighbor_triangles(graph):
    basic = graph("basic")
    assert as_set(tri.vertex_triangle_counts(basic)) == {
        (1, 1), (2, 1), (3, 2), (4, 1), (5, 1), (6, 0), (7, 0)}
    assert as_set(tri.neighbor_triangles(basic, "in")) == {
        (1, 0), (2, 0), (3, 1), (4, 0), (5, 0), (6, 0), (7, 0)}
    assert as_set(tri.neighbor_triangles(basic, "out")) == {
        (1, 1), (2, 1), (3, 0), (4, 0), (5, 0), (6, 0), (7, 0)}
    assert as_set(tri.neighbor_triangles(basic, "both")) == as_set(
        tri.vertex_triangle_counts(basic))


def test_directed_cycles(graph):
    assert as_set(tri.directed_cycles(graph("basic"))) == {(3, 4, 5)}
    assert as_set(tri.directed_cycles(graph("k3"))) == {(1, 2, 3), (1, 3, 2)}


def test_prefix_count(spark):
    rows = [(i, a, b) for i, (a, b) in enumerate(
        [(1, 2), (2, 3), (3, 1), (4, 5), (5, 6), (6, 4), (1, 4), (2, 5), (3, 6), (7, 8)], 1)]
    df = spark.createDataFrame(rows * 1, "event_id bigint, src bigint, dst bigint")
    got = tri.prefix_triangle_count(df, fraction=0.3).collect()[0]
    assert tuple(got) == (3, 1, 1)
    approx = tri.prefix_triangle_count(df, fraction=0.3, exact=False).collect()[0]
    assert tuple(approx) == (3, 1, 1)


def brute_force(edges):
    """Path-and-close: every path a->m->b closed by an edge between a and b."""
    rows = Counter(edges)
    linked = {frozenset(e) for e in edges if e[0] != e[1]}
    verts = sorted({x for e in edges for x in e})
    out = {}
    for a, b, c in itertools.combinations(verts, 3):
        if {frozenset((a, b)), frozenset((b, c)), frozenset((a, c))} <= linked:
            def m(x, y):
                return rows[(x, y)] + rows[(y, x)]
            out[(a, b, c)] = m(a, b) * m(b, c) * m(a, c)
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 7), st.integers(0, 7)), min_size=0, max_size=30))
def test_matches_definition(spark, edges):
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    want = brute_force(edges)
    got = {(r.a, r.b, r.c): r.weight for r in tri.triangles(df).collect()}
    assert got == want
    n, w = tri.triangle_count(df).collect()[0]
    assert (n, w) == (len(want), sum(want.values()))
    assert tuple(ap.approx_triangle_count(df).collect()[0]) == (n, w)
    per_vertex = Counter(v for t in want for v in t)
    counts = {r.id: r.n_triangles for r in tri.vertex_triangle_counts(df).collect()}
    assert all(counts[v] == per_vertex.get(v, 0) for v in counts)
    pats = tri.triangle_patterns(df).collect()
    assert all(p.n_transitive + p.n_cyclic == want[(p.a, p.b, p.c)] for p in pats)


def test_kth_smallest_with_narrowing_and_ties(spark):
    from edgewise.functions.selection import discrete_quantile, kth_smallest
    values = [(i // 3,) for i in range(3000)] + [(None,)]
    df = spark.createDataFrame(values, "v bigint")
    ordered = sorted(v for (v,) in values if v is not None)
    for k in (1, 2, 1500, 2999, 3000):
        assert kth_smallest(df, "v", k) == ordered[k - 1]
    ties = spark.createDataFrame([(7,)] * 500, "v bigint")
    assert kth_smallest(ties, "v", 250) == 7
    assert discrete_quantile(df, "v", 0.1) == ordered[299]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_sampled_triangle_count_is_near_the_exact_one(spark, data_root, seed):
    """About a quarter of the neighbour pairs; a few triangles carry much of the weight."""
    edges = follow_edges(spark.read.parquet(f"{data_root}/sf0.1/follow_events.parquet"))
    exact = tri.triangle_count(edges).first()
    found = ap.approx_triangle_count(edges, samples=150_000, seed=seed).first()
    assert found.n_triangles == pytest.approx(exact[0], rel=0.05)
    assert found.total_weight == pytest.approx(exact[1], rel=0.25)
