"""Vertices, degrees, neighbourhoods, adjacency and orientation on tiny graphs."""
from edgewise.operators import graph as g
from tests.conftest import as_set

BASIC_LISTS = {  # id: (in, out) on the basic graph
    1: ([2, 6], [2, 3]), 2: ([1], [1, 3]), 3: ([1, 2, 5], [4]), 4: ([3], [5]),
    5: ([4], [3, 7]), 6: ([], [1]), 7: ([5], []),
}


def test_degrees_and_size(graph):
    basic = graph("basic")
    deg = {r.id: (r.in_degree, r.out_degree, r.degree) for r in g.degrees(basic).collect()}
    assert {k: v[2] for k, v in deg.items()} == {1: 4, 2: 3, 3: 4, 4: 2, 5: 3, 6: 1, 7: 1}
    assert sum(v[0] for v in deg.values()) == sum(v[1] for v in deg.values()) == 9
    assert g.graph_size(basic).collect()[0] == (7, 9)
    assert g.graph_size(graph("empty")).collect()[0] == (0, 0)
    assert as_set(g.vertices(basic)) == {(i,) for i in range(1, 8)}


def test_self_loops_and_guard(graph, spark):
    import pytest
    assert as_set(g.self_loops(graph("loop2"))) == {(1, 2)}
    assert g.self_loops(graph("basic"), strict=True).collect() == []
    with pytest.raises(Exception, match="2 self-loop edge rows"):
        g.self_loops(graph("loop2"), strict=True).collect()


def test_neighbors(graph):
    multi = graph("multi")
    assert as_set(g.neighbors(multi, "out")) == {(1, 2), (1, 3), (2, 3), (3, 2), (3, 1)}
    assert as_set(g.neighbors(multi, "in")) == {(2, 1), (3, 1), (3, 2), (2, 3), (1, 3)}
    both = as_set(g.neighbors(graph("loop"), "both"))
    assert both == {(1, 1), (1, 2), (2, 1)}


def test_orientation_and_lower_pairs(graph):
    basic = graph("basic")
    deg = {r.id: r.degree for r in g.degrees(basic).collect()}
    order = sorted(deg, key=lambda v: (deg[v], v))
    assert order == [6, 7, 4, 2, 5, 1, 3]
    for low, high in g.orient_by_degree(basic).collect():
        assert order.index(low) < order.index(high)
    pairs = as_set(g.lower_degree_pairs(basic))
    assert pairs == {(1, 2, 6), (3, 1, 2), (3, 1, 4), (3, 1, 5), (3, 2, 4), (3, 2, 5),
                     (3, 4, 5), (5, 4, 7)}


def test_probe_connections(spark, graph):
    probes = spark.createDataFrame(
        [(1, 1, 2), (2, 2, 1), (3, 6, 1), (4, 1, 6), (5, 1, None), (6, 3, 3), (7, 1, 1),
         (8, 1, 2)],
        "probe_id bigint, id bigint, target bigint")
    got = {r.probe_id: (r.follows, r.followed_by)
           for r in g.probe_connections(graph("loop"), probes).collect()}
    assert got[1] == (True, True) and got[2] == (True, True) and got[8] == (True, True)
    assert got[3] == (False, False) and got[5] == (None, None)
    assert got[6] == (False, False) and got[7] == (True, True)


def test_lower_degree_pairs_by_direction(graph):
    basic = graph("basic")
    assert as_set(g.lower_degree_pairs(basic, "both")) == as_set(g.lower_degree_pairs(basic))
    # followers of 3 are 1, 2, 5; all come before 3 in degree order
    assert as_set(g.lower_degree_pairs(basic, "in")) == {(3, 1, 2), (3, 1, 5), (3, 2, 5),
                                                         (1, 2, 6)}
    # no vertex follows two accounts that both come before it
    assert g.lower_degree_pairs(basic, "out").collect() == []
    # the star's hub follows four leaves, all before it in degree order
    leaves = [1, 2, 3, 4]
    assert as_set(g.lower_degree_pairs(graph("star"), "out")) == {
        (0, a, b) for a in leaves for b in leaves if a < b}


def test_is_connected(spark, graph):
    pairs = spark.createDataFrame([(1, 3), (3, 1), (6, 1), (1, None)], "id bigint, target bigint")
    basic = graph("basic")
    out = {(r.id, r.target): r.connected for r in g.is_connected(basic, pairs, "out").collect()}
    assert out == {(1, 3): True, (3, 1): False, (6, 1): True, (1, None): None}
    both = {(r.id, r.target): r.connected for r in g.is_connected(basic, pairs, "both").collect()}
    assert both[(3, 1)] is True
