"""Weakly and strongly connected components.

Both are named after their smallest vertex, and neither needs a number of rounds
that grows with the longest chain of the graph.

**Weak components** are contracted.  Every vertex points to its smallest
neighbour.  Pointers can only form trees that end in a pair pointing at each
other, of which the smaller one is the root and the smallest vertex of its tree.
Following pointers of pointers finds all roots; trees then become single
vertices, and what links them goes through the same again.  At least half of the
linked vertices vanish each time.

**Strong components** come from reachability both ways.  Vertices that follow
each other are contracted first, and vertices without a way in or a way out are
trimmed: they are components of their own.  Every vertex then gets a random
place in an order and learns the first vertex that reaches it, and, among those
with the same answer, the first one it reaches.  If the two are the same vertex,
both ways exist, and the component is found.  Edges between vertices with
different answers join no component and are dropped.  The rest is drawn anew;
a component, chain or cycle of any size is expected to fall apart or be found in
a number of turns that grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.steps import Steps
from edgewise.operators.graph import vertices

#: Trimming goes on while a pass removes at least this share of the edges.
TRIM_SHARE = 0.1


def _roots(links: DataFrame, steps: Steps) -> DataFrame:
    """``id, root``: the smallest vertex of the tree each vertex points into."""
    both = links.union(links.select("v", "u")).toDF("id", "near")
    parent = steps.save(both.groupBy("id").agg(F.min("near").alias("root")))
    turn = True
    while True:
        above = parent.toDF("root", "next")
        jump = F.col("next")
        if turn:  # of two vertices pointing at each other the smaller one is the root
            jump = F.when((F.col("next") == F.col("id")) & (F.col("id") < F.col("root")),
                          F.col("id")).when(F.col("next") == F.col("id"), F.col("root")).otherwise(jump)
        parent, seen = steps.save_and_measure(
            parent.join(above, "root").select("id", jump.alias("root"), "root").toDF("id", "root", "old"),
            moved=F.count_if(F.col("root") != F.col("old")))
        parent = parent.select("id", "root")
        if not turn and not seen["moved"]:
            return parent
        turn = False


def weak_components(edges: DataFrame) -> DataFrame:
    """``id, weak_component`` for every vertex of ``edges(src, dst)``.

    The component is the smallest id that a chain of edges of any length and
    direction leads to.  A vertex known only from self-loops is on its own.
    """
    steps = Steps(edges.sparkSession, "weak-components")
    links = steps.save(edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct())
    found = None
    while not links.isEmpty():
        roots = _roots(links, steps)
        if found is None:
            found = roots
        else:
            found = steps.save(found.join(roots.toDF("root", "new"), "root", "left")
                               .select("id", F.coalesce("new", "root").alias("root")))
        ends = (links.join(roots.toDF("u", "a"), "u").join(roots.toDF("v", "b"), "v")
                .where(F.col("a") != F.col("b")))
        links = steps.save(ends.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v"))
                           .distinct())
    every = vertices(edges)
    if found is None:
        return every.select("id", F.col("id").alias("weak_component"))
    return every.join(found, "id", "left").select(
        "id", F.coalesce("root", "id").alias("weak_component"))


def _trim(arcs: DataFrame, steps: Steps, n_arcs: int) -> tuple[DataFrame, int]:
    """Drop edges from vertices without a way in and to vertices without a way out."""
    while n_arcs:
        inner = (arcs.join(arcs.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
                 .join(arcs.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi"))
        before = n_arcs
        arcs, seen = steps.save_and_measure(inner.select("src", "dst"), n=F.count(F.lit(1)))
        n_arcs = seen["n"]
        if before - n_arcs < TRIM_SHARE * before:
            break
    return arcs, n_arcs


def _first_reaching(arcs: DataFrame, start: DataFrame, steps: Steps) -> DataFrame:
    """``id, first``: the first vertex, by its place, with a path along ``arcs`` to each vertex.

    ``start`` holds ``id`` and ``first``, a struct of each vertex's own place and
    id.  Besides passing on what changed in the last round, a vertex takes over
    what is known of the vertex it knows, which shortens long ways.
    """
    known = start.withColumn("moved", F.lit(True))
    while True:
        passed = (arcs.join(known.where("moved").select(F.col("id").alias("src"), "first"), "src")
                  .select(F.col("dst").alias("id"), "first", F.lit(None).cast(
                      start.schema["first"].dataType).alias("old")))
        own = known.select("id", "first", F.col("first").alias("old"))
        best = passed.union(own).groupBy("id").agg(F.min("first").alias("first"),
                                                   F.min("old").alias("old"))
        ahead = known.select(F.col("id").alias("via"), F.col("first").alias("ahead"))
        step = (best.join(ahead, F.col("first.id") == F.col("via"))
                .select("id", F.least("first", "ahead").alias("first"), "old")
                .select("id", "first", (F.col("first") < F.col("old")).alias("moved")))
        known, seen = steps.save_and_measure(step, n=F.count_if("moved"))
        if not seen["n"]:
            return known.select("id", "first")


def strong_components(edges: DataFrame) -> DataFrame:
    """``id, strong_component`` for every vertex of ``edges(src, dst)``.

    The component is the smallest id among the vertices that a vertex reaches
    along the edges' direction and that reach it back, itself included.
    """
    steps = Steps(edges.sparkSession, "strong-components")
    arcs = steps.save(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    mutual = arcs.join(arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst")),
                       ["src", "dst"], "left_semi")
    merged = steps.save(weak_components(mutual).toDF("id", "root"))

    def name(side: str) -> DataFrame:
        return merged.toDF(side, f"{side}_root")

    ends = arcs.join(name("src"), "src", "left").join(name("dst"), "dst", "left").select(
        F.coalesce("src_root", "src").alias("src"), F.coalesce("dst_root", "dst").alias("dst"))
    arcs, seen = steps.save_and_measure(ends.where(F.col("src") != F.col("dst")).distinct(),
                                        n=F.count(F.lit(1)))
    n_arcs, turn, found = seen["n"], 0, []
    while True:
        arcs, n_arcs = _trim(arcs, steps, n_arcs)
        if not n_arcs:
            break
        turn += 1
        place = F.struct(F.xxhash64("id", F.lit(turn)).alias("place"), "id")
        start = vertices(arcs).select("id", place.alias("first"))
        before = _first_reaching(arcs, start, steps)
        same = steps.save(
            arcs.join(before.toDF("src", "a"), "src").join(before.toDF("dst", "b"), "dst")
            .where(F.col("a") == F.col("b")).select("src", "dst"))
        after = _first_reaching(same.select(F.col("dst").alias("src"), F.col("src").alias("dst")),
                                vertices(same).select("id", place.alias("first")), steps)
        sides = steps.save(before.join(after.toDF("id", "after"), "id")
                           .select("id", F.col("first.id").alias("root"),
                                   F.col("after.id").alias("after")))
        found.append(sides.where("root = after").select("id", "root"))
        left = sides.where("root <> after").select("id", "after")
        arcs, seen = steps.save_and_measure(
            same.join(left.toDF("src", "a"), "src").join(left.toDF("dst", "b"), "dst")
            .where(F.col("a") == F.col("b")).select("src", "dst"), n=F.count(F.lit(1)))
        n_arcs = seen["n"]
    named = vertices(edges).join(merged, "id", "left").select("id", F.coalesce("root", "id").alias("root"))
    for part in found[1:]:
        found[0] = found[0].union(part)
    if found:
        named = named.join(found[0].toDF("root", "new"), "root", "left").select(
            "id", F.coalesce("new", "root").alias("root"))
    named = steps.save(named)
    smallest = named.groupBy("root").agg(F.min("id").alias("strong_component"))
    return named.join(smallest, "root").select("id", "strong_component")


def components(edges: DataFrame) -> DataFrame:
    """``id, weak_component, strong_component`` for every vertex."""
    return weak_components(edges).join(strong_components(edges), "id")
