"""Triangles of the follow graph.

Links ignore direction, multiplicity and self-loops: ``x`` and ``y`` are
linked when some edge row runs between them.  A triangle is a vertex set
``a < b < c`` whose three pairs are linked.  Its *weight* is
``m(a,b) * m(b,c) * m(a,c)`` with ``m`` the edge rows between two vertices in
either direction: picking one edge row per side always yields exactly one
transitive triple or one directed cycle, so the weight is also the number of
such choices.

Listing plan (degree-ordered, Suri and Vassilvitskii 2011): each link is
oriented from its lower to its higher end in (distinct-neighbour count, id)
order; every vertex then has at most O(sqrt(m)) higher neighbours, the
wedges at each vertex pair those higher neighbours, and a two-column
equi-join on the closing side keeps the wedges that close.  Each triangle is
found exactly once, at its lowest vertex, and the work is O(m^1.5) even when
one account has a third of all edges.  Per-direction edge counts travel with
each side, so weights, transitive/cyclic splits and directed cycles need no
extra join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.functions.blocks import join_in_blocks
from edgewise.functions.selection import discrete_quantile
from edgewise.operators.graph import link_degrees, links, vertices
from edgewise.sources.follow_feed import FOLLOW_EDGES_SQL, with_edges_cte


def oriented_links(edges: DataFrame) -> DataFrame:
    """Links as ``lo, hi, k_hi, f, r``: ``lo`` before ``hi`` in (k, id) order.

    ``f`` counts edge rows ``lo -> hi``, ``r`` rows ``hi -> lo``, ``k_hi`` is
    the number of distinct neighbours of ``hi``.
    """
    pairs = links(edges)
    k = link_degrees(pairs)
    ku = k.select(F.col("id").alias("u"), F.col("k").alias("ku"))
    kv = k.select(F.col("id").alias("v"), F.col("k").alias("kv"))
    joined = pairs.join(ku, "u").join(kv, "v")
    u_first = F.struct("ku", "u") < F.struct("kv", "v")

    def pick(a: str, b: str) -> Column:
        return F.when(u_first, F.col(a)).otherwise(F.col(b))

    return joined.select(pick("u", "v").alias("lo"), pick("v", "u").alias("hi"),
                         pick("kv", "ku").alias("k_hi"),
                         pick("n_uv", "n_vu").alias("f"), pick("n_vu", "n_uv").alias("r"))


def triangle_sides(edges: DataFrame) -> DataFrame:
    """Every triangle once, as its lowest vertex ``v`` and higher ``x, y``.

    Columns ``v, x, y, f1, r1, f2, r2, f3, r3``: ``f1``/``r1`` count edge rows
    ``v -> x``/``x -> v``, ``f2``/``r2`` ``v -> y``/``y -> v`` and
    ``f3``/``r3`` ``x -> y``/``y -> x``.
    """
    o = oriented_links(edges)
    first = o.select(F.col("lo").alias("v"), F.col("hi").alias("x"),
                     F.col("k_hi").alias("kx"), F.col("f").alias("f1"),
                     F.col("r").alias("r1"))
    second = o.select(F.col("lo").alias("v"), F.col("hi").alias("y"),
                      F.col("k_hi").alias("ky"), F.col("f").alias("f2"),
                      F.col("r").alias("r2"))
    wedges = (first.join(second, "v")
              .where(F.struct("kx", "x") < F.struct("ky", "y")))
    closing = o.select(F.col("lo").alias("x"), F.col("hi").alias("y"),
                       F.col("f").alias("f3"), F.col("r").alias("r3"))
    return (wedges.join(closing, ["x", "y"])
            .select("v", "x", "y", "f1", "r1", "f2", "r2", "f3", "r3"))


def _weight() -> Column:
    return ((F.col("f1") + F.col("r1")) * (F.col("f2") + F.col("r2"))
            * (F.col("f3") + F.col("r3")))


def _cyclic() -> Column:
    return (F.col("f1") * F.col("f3") * F.col("r2")
            + F.col("r1") * F.col("r3") * F.col("f2"))


def _sorted_corners() -> list[Column]:
    s = F.sort_array(F.array("v", "x", "y"))
    return [s[0].alias("a"), s[1].alias("b"), s[2].alias("c")]


def triangles(edges: DataFrame) -> DataFrame:
    """``a, b, c, weight`` for every triangle, ``a < b < c``."""
    return triangle_sides(edges).select(*_sorted_corners(),
                                        _weight().cast("long").alias("weight"))


def triangle_patterns(edges: DataFrame) -> DataFrame:
    """``a, b, c, n_transitive, n_cyclic``: how the weight splits between
    transitive triples and directed cycles."""
    sides = triangle_sides(edges).withColumn("w", _weight()).withColumn("cyc", _cyclic())
    return sides.select(*_sorted_corners(),
                        (F.col("w") - F.col("cyc")).cast("long").alias("n_transitive"),
                        F.col("cyc").cast("long").alias("n_cyclic"))


def triangle_count(edges: DataFrame) -> DataFrame:
    """One row: ``n_triangles, total_weight``; 0 and 0 without triangles."""
    return triangle_sides(edges).agg(
        F.count(F.lit(1)).cast("long").alias("n_triangles"),
        F.coalesce(F.sum(_weight()), F.lit(0)).cast("long").alias("total_weight"))


def directed_cycles(edges: DataFrame) -> DataFrame:
    """Every directed three-cycle once: ``v1, v2, v3`` with ``v1`` smallest
    and ``v2, v3`` in the cycle's direction.  A triangle with cycles both
    ways gives two rows; parallel edges do not repeat a cycle."""
    sides = triangle_sides(edges)
    cycles = F.filter(
        F.array(F.when(F.col("f1") * F.col("f3") * F.col("r2") > 0,
                       F.array("v", "x", "y")),
                F.when(F.col("r1") * F.col("r3") * F.col("f2") > 0,
                       F.array("v", "y", "x"))),
        lambda c: c.isNotNull())
    ring = sides.select(F.explode(cycles).alias("c"))
    p, q, r = F.col("c")[0], F.col("c")[1], F.col("c")[2]
    start_p = (p < q) & (p < r)
    start_q = (q < p) & (q < r)
    return ring.select(
        F.when(start_p, p).when(start_q, q).otherwise(r).alias("v1"),
        F.when(start_p, q).when(start_q, r).otherwise(p).alias("v2"),
        F.when(start_p, r).when(start_q, p).otherwise(q).alias("v3"))


def _corners(sides: DataFrame) -> DataFrame:
    """Each triangle's three corners: ``id``, and whether both of the
    corner's two sides carry an edge row into it (``closed_in``) or out of
    it (``closed_out``)."""
    f1, r1, f2, r2, f3, r3 = (F.col(c) > 0 for c in ("f1", "r1", "f2", "r2", "f3", "r3"))
    corners = F.array(
        F.struct(F.col("v").alias("id"), (r1 & r2).alias("closed_in"),
                 (f1 & f2).alias("closed_out")),
        F.struct(F.col("x").alias("id"), (f1 & r3).alias("closed_in"),
                 (r1 & f3).alias("closed_out")),
        F.struct(F.col("y").alias("id"), (f2 & f3).alias("closed_in"),
                 (r2 & r3).alias("closed_out")))
    return sides.select(F.explode(corners).alias("t")).select("t.*")


def _per_vertex(edges: DataFrame, counted: DataFrame, name: str) -> DataFrame:
    """Zero-fill a per-vertex count over every vertex of the graph."""
    return (vertices(edges).join(counted, "id", "left")
            .select("id", F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)))


def vertex_triangle_counts(edges: DataFrame) -> DataFrame:
    """``id, n_triangles`` for every vertex, zero included."""
    counted = (_corners(triangle_sides(edges)).groupBy("id")
               .agg(F.count(F.lit(1)).alias("n_triangles")))
    return _per_vertex(edges, counted, "n_triangles")


def neighbor_triangles(edges: DataFrame, direction: str = "both") -> DataFrame:
    """``id, n_closed``: pairs of a vertex's followers (``in``), followees
    (``out``) or neighbours (``both``) that are linked to each other.  With
    ``both`` this is the number of triangles through the vertex."""
    corners = _corners(triangle_sides(edges))
    if direction == "in":
        corners = corners.where("closed_in")
    elif direction == "out":
        corners = corners.where("closed_out")
    elif direction != "both":
        raise ValueError("direction must be 'in', 'out' or 'both'")
    counted = corners.groupBy("id").agg(F.count(F.lit(1)).alias("n_closed"))
    return _per_vertex(edges, counted, "n_closed")


def two_hop_paths(edges: DataFrame) -> DataFrame:
    """Every path of two edge rows: ``src, via, dst``, returning paths kept.

    There are sum(in_degree * out_degree) rows.
    """
    first = edges.select(F.col("src"), F.col("dst").alias("via"))
    second = edges.select(F.col("src").alias("via"), F.col("dst"))
    return join_in_blocks(first, second, "via").select("src", "via", "dst")


def prefix_triangle_count(edges: DataFrame, order_col: str = "event_id",
                          fraction: float = 0.1, exact: bool = True) -> DataFrame:
    """Triangle count of the earliest ``fraction`` of edge rows by ``order_col``.

    The cut-off is the discrete ``fraction`` quantile of ``order_col``: the
    smallest value with at least that share of rows at or below it, found
    exactly by :func:`edgewise.functions.selection.discrete_quantile`.  With
    ``exact=False`` it comes from one ``percentile_approx`` pass (rank error
    0.1%).  Returns ``n_edges, n_triangles, total_weight``.
    """
    if exact:
        cut = discrete_quantile(edges, order_col, fraction)
    else:
        cut = edges.agg(F.percentile_approx(order_col, fraction, 1000)).first()[0]
    prefix = edges.where(F.col(order_col) <= F.lit(cut)) if cut is not None \
        else edges.limit(0)
    prefix = prefix.select("src", "dst")
    size = prefix.agg(F.count(F.lit(1)).cast("long").alias("n_edges"))
    return size.crossJoin(triangle_count(prefix))


# Definitional SQL (DuckDB) from the path-and-close definition, independent of
# the oriented listing plan.
LINKED_CTE = """
, pair_rows AS (
  SELECT least(src, dst) AS x, greatest(src, dst) AS y, count(*) AS m,
         count(*) FILTER (WHERE src < dst) AS fwd, count(*) FILTER (WHERE src > dst) AS bwd
  FROM edges WHERE src <> dst GROUP BY 1, 2),
tri AS (
  SELECT p.x AS a, p.y AS b, q.y AS c, p.m * q.m * r.m AS weight,
         p.fwd * r.fwd * q.bwd + p.bwd * r.bwd * q.fwd AS n_cyclic
  FROM pair_rows p JOIN pair_rows q ON q.x = p.x AND q.y > p.y
  JOIN pair_rows r ON r.x = p.y AND r.y = q.y)
"""
TRIANGLES_BODY = LINKED_CTE + "SELECT a, b, c, weight::BIGINT AS weight FROM tri"
TRIANGLES_SQL = with_edges_cte(TRIANGLES_BODY)
TRIANGLE_PATTERNS_SQL = with_edges_cte(LINKED_CTE + """
SELECT a, b, c, (weight - n_cyclic)::BIGINT AS n_transitive, n_cyclic::BIGINT AS n_cyclic
FROM tri
""")
TRIANGLE_COUNT_SQL = with_edges_cte(LINKED_CTE + """
SELECT count(*)::BIGINT AS n_triangles, coalesce(sum(weight), 0)::BIGINT AS total_weight FROM tri
""")
_IDS_CTE = ", ids AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)\n"
VERTEX_TRIANGLE_COUNTS_SQL = with_edges_cte(LINKED_CTE + _IDS_CTE + """
SELECT ids.id, (SELECT count(*) FROM tri WHERE ids.id IN (tri.a, tri.b, tri.c))::BIGINT
         AS n_triangles
FROM ids
""")
DIRECTED_CYCLES_SQL = with_edges_cte("""
, d AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst)
SELECT e1.src AS v1, e1.dst AS v2, e2.dst AS v3
FROM d e1 JOIN d e2 ON e2.src = e1.dst JOIN d e3 ON e3.src = e2.dst AND e3.dst = e1.src
WHERE e1.src < e1.dst AND e1.src < e2.dst
""")


def _neighbor_triangles_sql(neighbor_of: str) -> str:
    return with_edges_cte(_IDS_CTE + f"""
, lk AS (SELECT DISTINCT least(src, dst) AS x, greatest(src, dst) AS y
         FROM edges WHERE src <> dst),
nb AS (SELECT DISTINCT {neighbor_of} FROM edges WHERE src <> dst)
SELECT ids.id, (SELECT count(*) FROM nb n1 JOIN nb n2 ON n1.id = n2.id AND n1.n < n2.n
                JOIN lk ON lk.x = n1.n AND lk.y = n2.n
                WHERE n1.id = ids.id)::BIGINT AS n_closed
FROM ids
""")


NEIGHBOR_TRIANGLES_IN_SQL = _neighbor_triangles_sql("dst AS id, src AS n")
NEIGHBOR_TRIANGLES_OUT_SQL = _neighbor_triangles_sql("src AS id, dst AS n")
NEIGHBOR_TRIANGLES_BOTH_SQL = with_edges_cte(_IDS_CTE + """
, lk AS (SELECT DISTINCT least(src, dst) AS x, greatest(src, dst) AS y
         FROM edges WHERE src <> dst),
nb AS (SELECT x AS id, y AS n FROM lk UNION ALL SELECT y, x FROM lk)
SELECT ids.id, (SELECT count(*) FROM nb n1 JOIN nb n2 ON n1.id = n2.id AND n1.n < n2.n
                JOIN lk ON lk.x = n1.n AND lk.y = n2.n
                WHERE n1.id = ids.id)::BIGINT AS n_closed
FROM ids
""")
TWO_HOP_PATHS_SQL = with_edges_cte("""
SELECT e1.src, e1.dst AS via, e2.dst FROM edges e1 JOIN edges e2 ON e2.src = e1.dst
""")
PREFIX_TRIANGLE_COUNT_SQL = f"""
WITH follow_edge_rows AS ({FOLLOW_EDGES_SQL}),
ranked AS (SELECT event_id, row_number() OVER (ORDER BY event_id) AS rn,
                  count(*) OVER () AS n FROM follow_edge_rows),
cut AS (SELECT min(event_id) AS c FROM ranked WHERE rn * 10 >= n),
edges AS (SELECT src, dst FROM follow_edge_rows WHERE event_id <= (SELECT c FROM cut))
{LINKED_CTE}
SELECT (SELECT count(*) FROM edges)::BIGINT AS n_edges, count(*)::BIGINT AS n_triangles,
       coalesce(sum(weight), 0)::BIGINT AS total_weight
FROM tri
"""
