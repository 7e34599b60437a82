"""Communities of closely linked vertices, found by modularity.

Vertices start alone.  In each round, every vertex of a random half of them moves
to the neighbouring community that raises the modularity most; the others wait,
which keeps neighbours from swapping places for ever.  When few
still move, each community is contracted to one vertex with the summed links,
and the same begins again on the smaller graph, until nothing merges any more.

Links ignore direction, and each edge row counts, self-loops excepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.steps import Steps
from edgewise.operators.graph import links, vertices

#: A level ends after this many rounds, or once a smaller share of its vertices moves.
MAX_ROUNDS = 12
MOVING_SHARE = 0.01


def _move(near: DataFrame, nodes: DataFrame, total: int, turn: int) -> DataFrame:
    """One round of moves over ``nodes(id, community, k)``; adds ``moved``.

    ``near(id, other, w, k)`` holds every link from both ends and ``k`` the edge
    rows at a vertex ``id``.  Moving vertex v to community c gains, but for a constant
    factor, ``w(v, c) - k(v) * k(c) / total``, with v itself not counted in c.

    Each vertex brings the size of its community along, so that the links, which are
    many more, need not be joined with the communities.  Only links of vertices that
    may move in this round are looked at.
    """
    awake = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0
    sizes = nodes.groupBy("community").agg(F.sum("k").alias("kc"), F.count(F.lit(1)).alias("members"))
    sized = nodes.join(sizes, "community").select(
        "id", F.col("community").alias("c"), "kc", F.when(F.col("members") == 1, F.col("id")).alias("alone"), "k")
    own = sized.where(awake).select("*", F.lit(0).cast("bigint").alias("w"), F.lit(True).alias("stays"))
    options = (near.where(awake).join(sized.drop("k").withColumnRenamed("id", "other"), "other")
               .select("id", "c", "kc", "alone", "k", "w", F.lit(False).alias("stays")).union(own)
               .groupBy("id", "c").agg(F.sum("w").alias("w"), *(F.max(name).alias(name)
                                                                for name in ("kc", "alone", "k", "stays"))))
    stays = F.col("stays")
    gain = F.col("w") - F.col("k") * (F.col("kc") - F.when(stays, F.col("k")).otherwise(0)) / total
    choice = F.struct(gain.alias("gain"), (-F.col("c")).alias("order"))
    # Two vertices on their own would swap places: only the one with the larger id may join.
    swap = F.coalesce(F.col("alone") > F.col("id"), F.lit(False))
    chosen = options.groupBy("id").agg(
        F.max(F.when(stays, F.col("c"))).alias("community"), F.max("k").alias("k"),
        F.max(F.when(stays, gain)).alias("stay"), F.max(F.when(stays, F.col("alone"))).alias("alone"),
        F.max(F.when(~stays, choice)).alias("any"), F.max(F.when(~stays & ~swap, choice)).alias("joined"))
    best = F.when(F.col("alone").isNotNull(), F.col("joined")).otherwise(F.col("any"))
    moved = F.coalesce(best["gain"] > F.col("stay") + 1e-9, F.lit(False))
    return chosen.select("id", F.when(moved, -best["order"]).otherwise(F.col("community")).alias("community"),
                         "k", moved.alias("moved")).union(
        nodes.where(~awake).select("id", "community", "k", F.lit(False)))


def _settle(near: DataFrame, nodes: DataFrame, n_nodes: int, total: int, turn: int,
            steps: Steps) -> tuple[DataFrame, int]:
    """Rounds of moves until few vertices move; also the number of the next round."""
    for done in range(MAX_ROUNDS):
        turn += 1
        nodes, seen = steps.save_and_measure(_move(near, nodes, total, turn), n=F.count_if("moved"))
        nodes = nodes.drop("moved")
        if done and seen["n"] < MOVING_SHARE * n_nodes:
            break
    return nodes, turn


def _contract(near: DataFrame, nodes: DataFrame, steps: Steps) -> tuple[DataFrame, DataFrame, int]:
    """Links and nodes of the graph whose vertices are the communities, and how many there are."""
    to = nodes.select("id", "community")
    between = (near.join(to, "id").join(to.toDF("other", "to"), "other")
               .where(F.col("community") != F.col("to"))
               .groupBy(F.col("community").alias("id"), F.col("to").alias("other"))
               .agg(F.sum("w").alias("w")))
    nodes, seen = steps.save_and_measure(
        nodes.groupBy(F.col("community").alias("id")).agg(F.sum("k").alias("k"))
        .select("id", F.col("id").alias("community"), "k"), n=F.count(F.lit(1)))
    near = steps.save(between.join(nodes.select("id", "k"), "id"))
    return near, nodes, seen["n"]


def communities(edges: DataFrame, passes: int = 4) -> DataFrame:
    """``id, community`` for every vertex; a community is named after its smallest id.

    A vertex without links to others is a community of its own.  Each further
    pass starts from the communities of the last one and lets single vertices
    move between them before they are contracted again.
    """
    steps = Steps(edges.sparkSession, "communities")
    pairs = steps.save(links(edges).select("u", "v", F.col("m").alias("w")))
    both = pairs.union(pairs.select("v", "u", "w")).toDF("id", "other", "w")
    found, seen = steps.save_and_measure(
        both.groupBy("id").agg(F.sum("w").alias("k")).select("id", F.col("id").alias("community"), "k"),
        n=F.count(F.lit(1)), total=F.sum("k"))
    all_near = steps.save(both.join(found.select("id", "k"), "id"))
    n_vertices, total, turn = seen["n"], seen["total"], 0
    for _ in range(passes if n_vertices else 0):
        found, turn = _settle(all_near, found, n_vertices, total, turn, steps)
        near, nodes, n_nodes = _contract(all_near, found, steps)
        before = n_vertices
        while 1 < n_nodes < before:
            nodes, turn = _settle(near, nodes, n_nodes, total, turn, steps)
            found = steps.save(found.join(nodes.select(F.col("id").alias("community"),
                                                       F.col("community").alias("into")), "community")
                               .select("id", F.col("into").alias("community"), "k"))
            before = n_nodes
            near, nodes, n_nodes = _contract(near, nodes, steps)
    names = found.groupBy("community").agg(F.min("id").alias("name"))
    named = found.join(names, "community").select("id", "name")
    return vertices(edges).join(named, "id", "left").select(
        "id", F.coalesce("name", "id").alias("community"))


def modularity(edges: DataFrame, found: DataFrame) -> tuple[int, float | None]:
    """The number of communities in ``found(id, community)`` and their modularity.

    Without an edge between two vertices there is no modularity (None).
    """
    ends = edges.where(F.col("src") != F.col("dst")).join(
        found.toDF("src", "a"), "src").join(found.toDF("dst", "b"), "dst")
    inside = ends.select(F.explode(F.array("a", "b")).alias("community"),
                         (F.col("a") == F.col("b")).cast("int").alias("inner"))
    row = (found.select("community", F.lit(None).alias("inner")).union(inside).groupBy("community")
           .agg(F.count("inner").alias("k"), F.sum("inner").alias("w"))
           .agg(F.count(F.lit(1)).alias("n"), F.sum("k").alias("total"), F.sum("w").alias("w"),
                F.sum(F.col("k").cast("double") * F.col("k")).alias("squares")).first())
    if not row.total:
        return row.n, None
    return row.n, row.w / row.total - row.squares / row.total ** 2
