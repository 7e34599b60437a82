"""Connected components against searches in plain Python."""

import random

import pytest

from edgewise.operators.components import components
from tests.conftest import GRAPHS, parse_graph


def expected(rows):
    ids = {v for row in rows for v in row}
    out, both = {v: set() for v in ids}, {v: set() for v in ids}
    for a, b in rows:
        out[a].add(b)
        both[a].add(b)
        both[b].add(a)

    def reach(start, near):
        seen, todo = {start}, [start]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        return seen

    reached = {v: reach(v, out) for v in ids}
    return {(v, min(reach(v, both)), min(w for w in reached[v] if v in reached[w])) for v in ids}


def shuffled(rows, seed):
    """The same graph with other, non-consecutive ids."""
    ids = sorted({v for row in rows for v in row})
    names = dict(zip(ids, random.Random(seed).sample(range(-500, 10 * len(ids) + 10), len(ids))))
    return [(names[a], names[b]) for a, b in rows]


def random_graph(seed, n, m):
    draw = random.Random(seed)
    return [(draw.randrange(n), draw.randrange(n)) for _ in range(m)]


SHAPES = {
    **{name: parse_graph(spec) for name, spec in GRAPHS.items()},
    "long chain": [(k, k + 1) for k in range(300)],
    "long chain, shuffled": shuffled([(k, k + 1) for k in range(300)], 1),
    "large cycle": shuffled([(k, (k + 1) % 300) for k in range(300)], 2),
    "chain both ways": shuffled([p for k in range(200) for p in ((k, k + 1), (k + 1, k))], 3),
    "hub": [(0, k) for k in range(1, 200)] + [(k, 0) for k in range(1, 200, 7)] + [(500, 501)],
    "cycles in a row": shuffled([(5 * c + k, 5 * c + (k + 1) % 5) for c in range(40) for k in range(5)]
                                + [(5 * c, 5 * c + 6) for c in range(39)], 4),
    "sparse": random_graph(5, 120, 110), "dense": random_graph(6, 80, 200),
}


def test_components_equal_a_search_from_every_vertex(spark):
    """All shapes side by side in one graph, as its separate parts."""
    rows = [(a + 10_000 * k, b + 10_000 * k) for k, shape in enumerate(SHAPES.values()) for a, b in shape]
    edges = spark.createDataFrame(rows, "src bigint, dst bigint")
    assert {tuple(r) for r in components(edges).collect()} == expected(rows)


@pytest.mark.parametrize("name", ["empty", "loop2"])
def test_components_of_a_graph_without_links(graph, name):
    rows = parse_graph(GRAPHS[name])
    assert {tuple(r) for r in components(graph(name)).collect()} == expected(rows)
