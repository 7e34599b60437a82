"""A hub holding a third of all edge rows: results stay whole and exact."""

import itertools
import random
from collections import Counter
from edgewise.operators import graph as g
from edgewise.operators import triangles as tri


def hub_graph(seed=7, n=60, hub=0):
    """Made-up community graph plus a hub that is the target of a third of the rows."""
    rng = random.Random(seed)
    rows = [(rng.randrange(1, n), rng.randrange(1, n)) for _ in range(240)]
    rows += [(b, a) for a, b in rows[:80]]
    rows += [(rng.randrange(1, n), hub) for _ in range(170)]
    rows += [(hub, v) for v in range(1, 9)]
    return rows


def test_hub_degrees_and_triangles(spark):
    rows = hub_graph()
    df = spark.createDataFrame(rows, "src bigint, dst bigint")
    deg = {r.id: r.in_degree for r in g.degrees(df).collect()}
    assert deg[0] == sum(1 for _, d in rows if d == 0) >= len(rows) // 3
    counts = Counter(rows)
    linked = {frozenset(e) for e in rows if e[0] != e[1]}
    verts = sorted({x for e in rows for x in e})
    want = {}
    for a, b, c in itertools.combinations(verts, 3):
        if {frozenset((a, b)), frozenset((b, c)), frozenset((a, c))} <= linked:
            def m(x, y):
                return counts[(x, y)] + counts[(y, x)]
            want[(a, b, c)] = m(a, b) * m(b, c) * m(a, c)
    got = {(r.a, r.b, r.c): r.weight for r in tri.triangles(df).collect()}
    assert got == want
