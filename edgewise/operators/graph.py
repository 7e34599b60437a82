"""Vertices, degrees, neighbourhoods and the undirected pair table.

Most other operators start from two tables defined here:

* :func:`pair_counts` -- one row per unordered pair ``u <= v`` with the number
  of edge rows each way.  It is the only place the multigraph is collapsed,
  and it is one aggregation with a map-side partial step.
* :func:`degrees` -- edge rows at each end of every vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.blocks import join_in_blocks
from edgewise.sources.follow_feed import with_edges_cte

DIRECTIONS = ("in", "out", "both")


def _check_direction(direction: str) -> None:
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be one of {DIRECTIONS}")


def edge_ends(edges: DataFrame) -> DataFrame:
    """Both ends of every edge row: ``id, other, outgoing`` (two rows per edge).

    ``outgoing`` is true on the source's row.  One narrow ``explode``, so
    grouping by ``id`` afterwards costs a single shuffle.
    """
    ends = F.explode(F.array(
        F.struct(F.col("src").alias("id"), F.col("dst").alias("other"),
                 F.lit(True).alias("outgoing")),
        F.struct(F.col("dst").alias("id"), F.col("src").alias("other"),
                 F.lit(False).alias("outgoing"))))
    return edges.select(ends.alias("e")).select("e.*")


def vertices(edges: DataFrame) -> DataFrame:
    """Every id at either end of an edge row: ``id``."""
    return (edges.select(F.explode(F.array("src", "dst")).alias("id"))
            .distinct())


def graph_size(edges: DataFrame) -> DataFrame:
    """One row: ``n_vertices, n_edges``; an empty graph gives 0 and 0."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ids.agg(F.count_distinct("id").cast("long").alias("n_vertices"),
                   F.expr("count(1) div 2").cast("long").alias("n_edges"))


def self_loops(edges: DataFrame, strict: bool = False) -> DataFrame:
    """Vertices that link to themselves: ``id, n_loops``.

    With ``strict=True`` the result instead fails the consuming job when any
    self-loop exists, with the number of self-loop rows in the message, and
    is otherwise empty (columns ``n_loops``).
    """
    loops = edges.where(F.col("src") == F.col("dst"))
    if not strict:
        return (loops.groupBy(F.col("src").alias("id"))
                .agg(F.count(F.lit(1)).alias("n_loops")))
    total = loops.agg(F.count(F.lit(1)).alias("n_loops"))
    fail = F.raise_error(F.concat(
        F.lit("graph has "), F.col("n_loops").cast("string"),
        F.lit(" self-loop edge rows")))
    return total.where(F.when(F.col("n_loops") > 0, fail).otherwise(F.lit(False)))


def neighbors(edges: DataFrame, direction: str = "both") -> DataFrame:
    """Distinct ``id, neighbor`` pairs: followers (``in``), followees
    (``out``) or either (``both``).  Self-loops make a vertex its own
    neighbour."""
    _check_direction(direction)
    if direction == "out":
        pairs = edges.select(F.col("src").alias("id"), F.col("dst").alias("neighbor"))
    elif direction == "in":
        pairs = edges.select(F.col("dst").alias("id"), F.col("src").alias("neighbor"))
    else:
        pairs = edge_ends(edges).select("id", F.col("other").alias("neighbor"))
    return pairs.distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """``id, in_degree, out_degree, degree`` counting edge rows.

    Parallel edges each count and a self-loop adds one to each side.  The
    aggregation is partial per map task, so a vertex followed by a third of
    all rows still sends one row per task through the shuffle.
    """
    return (edge_ends(edges).groupBy("id")
            .agg(F.count_if(~F.col("outgoing")).alias("in_degree"),
                 F.count_if(F.col("outgoing")).alias("out_degree"))
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def pair_counts(edges: DataFrame) -> DataFrame:
    """One row per unordered pair ``u <= v`` with edge rows in each direction.

    Columns ``u, v, n_uv, n_vu``: rows ``u -> v`` and ``v -> u``.  On a
    self-loop row (``u == v``) both count the loops.
    """
    u, v = F.least("src", "dst"), F.greatest("src", "dst")
    return (edges.groupBy(u.alias("u"), v.alias("v"))
            .agg(F.count_if(F.col("src") == F.least("src", "dst")).alias("n_uv"),
                 F.count_if(F.col("dst") == F.least("src", "dst")).alias("n_vu")))


def links(edges: DataFrame) -> DataFrame:
    """The undirected simple graph: pairs ``u < v`` joined by some edge row.

    Keeps ``n_uv, n_vu`` and adds ``m = n_uv + n_vu``, the pair's edge rows
    in either direction.  Self-loops are dropped.
    """
    return (pair_counts(edges).where(F.col("u") < F.col("v"))
            .withColumn("m", F.col("n_uv") + F.col("n_vu")))


def link_degrees(link_table: DataFrame) -> DataFrame:
    """``id, k``: the number of distinct vertices linked to each vertex."""
    ends = F.explode(F.array("u", "v")).alias("id")
    return link_table.select(ends).groupBy("id").agg(F.count(F.lit(1)).alias("k"))


def orient_by_degree(edges: DataFrame) -> DataFrame:
    """Each linked pair as ``low, high``: low comes first in (degree, id).

    Degree counts edge rows at either end, a self-loop counting twice, as
    :func:`degrees` does.  This is the order that bounds triangle listing.
    """
    deg = degrees(edges).select("id", "degree")
    pairs = links(edges).select("u", "v")
    du = deg.select(F.col("id").alias("u"), F.col("degree").alias("du"))
    dv = deg.select(F.col("id").alias("v"), F.col("degree").alias("dv"))
    joined = pairs.join(du, "u").join(dv, "v")
    u_first = F.struct("du", "u") < F.struct("dv", "v")
    return joined.select(F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("low"),
                         F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("high"))


def lower_degree_pairs(edges: DataFrame, direction: str = "both") -> DataFrame:
    """For each vertex, the pairs ``a < b`` of its neighbours that both come
    before it in (degree, id) order: ``id, a, b``.

    Neighbours are followers (``in``), followees (``out``) or either
    (``both``), self excluded; degree counts edge rows at either end as in
    :func:`degrees`.  The output holds d(d-1)/2 rows for a vertex with d
    earlier neighbours, so a popular vertex yields many rows by definition.
    """
    _check_direction(direction)
    deg = degrees(edges).select("id", "degree")
    near = neighbors(edges, direction).where(F.col("id") != F.col("neighbor"))
    own = deg.select("id", F.col("degree").alias("d_id"))
    other = deg.select(F.col("id").alias("neighbor"), F.col("degree").alias("d_n"))
    earlier = (near.join(own, "id").join(other, "neighbor")
               .where(F.struct("d_n", "neighbor") < F.struct("d_id", "id"))
               .select("id", "neighbor"))
    left = earlier.select("id", F.col("neighbor").alias("a"))
    right = earlier.select("id", F.col("neighbor").alias("b"))
    return join_in_blocks(left, right, "id").where(F.col("a") < F.col("b"))


def probe_connections(edges: DataFrame, probes: DataFrame) -> DataFrame:
    """Direct links asked about in ``probes(probe_id, id, target)``.

    Returns ``probe_id, id, target, follows, followed_by``: whether an edge
    row ``id -> target`` (and ``target -> id``) exists.  Both flags are null
    when ``target`` is null.  Repeated probes are answered separately; the
    probe side streams through the join, so a pair asked many times costs
    no more memory than one asked once.
    """
    asked = probes.select(
        "probe_id", "id", "target",
        F.least("id", "target").alias("u"), F.greatest("id", "target").alias("v"))
    wanted = asked.select("u", "v").distinct()
    between = edges.withColumn("u", F.least("src", "dst")).withColumn("v", F.greatest("src", "dst"))
    pairs = pair_counts(between.join(wanted, ["u", "v"], "left_semi").select("src", "dst"))
    joined = asked.join(pairs, ["u", "v"], "left")
    id_is_u = F.col("id") == F.col("u")
    forward = F.when(id_is_u, F.col("n_uv")).otherwise(F.col("n_vu"))
    backward = F.when(id_is_u, F.col("n_vu")).otherwise(F.col("n_uv"))
    known = F.col("target").isNotNull()
    return joined.select(
        "probe_id", "id", "target",
        F.when(known, F.coalesce(forward, F.lit(0)) > 0).alias("follows"),
        F.when(known, F.coalesce(backward, F.lit(0)) > 0).alias("followed_by"))


def is_connected(edges: DataFrame, pairs: DataFrame, direction: str = "out") -> DataFrame:
    """``id, target, connected`` for each row of ``pairs(id, target)``: a
    direct edge row ``id -> target`` (``out``), ``target -> id`` (``in``) or
    either (``both``).  Direct adjacency, not reachability; null when
    ``target`` is null."""
    _check_direction(direction)
    numbered = pairs.select("id", "target").withColumn(
        "probe_id", F.monotonically_increasing_id())
    answers = probe_connections(edges, numbered)
    connected = {"out": F.col("follows"), "in": F.col("followed_by"),
                 "both": F.col("follows") | F.col("followed_by")}[direction]
    return answers.select("id", "target", connected.alias("connected"))


# Definitional SQL (DuckDB) over the follow feed, written from the definitions.
VERTICES_SQL = with_edges_cte("""
SELECT src AS id FROM edges UNION SELECT dst AS id FROM edges
""")

GRAPH_SIZE_SQL = with_edges_cte("""
SELECT (SELECT count(*) FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges))::BIGINT
         AS n_vertices,
       (SELECT count(*) FROM edges)::BIGINT AS n_edges
""")

SELF_LOOPS_SQL = with_edges_cte("""
SELECT src AS id, count(*)::BIGINT AS n_loops FROM edges WHERE src = dst GROUP BY src
""")

NEIGHBORS_IN_SQL = with_edges_cte("SELECT DISTINCT dst AS id, src AS neighbor FROM edges")
NEIGHBORS_OUT_SQL = with_edges_cte("SELECT DISTINCT src AS id, dst AS neighbor FROM edges")
NEIGHBORS_BOTH_SQL = with_edges_cte("""
SELECT src AS id, dst AS neighbor FROM edges
UNION SELECT dst AS id, src AS neighbor FROM edges
""")

DEGREES_SQL = with_edges_cte("""
, ids AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
SELECT id,
       (SELECT count(*) FROM edges e WHERE e.dst = ids.id)::BIGINT AS in_degree,
       (SELECT count(*) FROM edges e WHERE e.src = ids.id)::BIGINT AS out_degree,
       ((SELECT count(*) FROM edges e WHERE e.dst = ids.id)
        + (SELECT count(*) FROM edges e WHERE e.src = ids.id))::BIGINT AS degree
FROM ids
""")

_DEGREE_ORDER_SQL = """
, deg AS (
  SELECT id, count(*) AS degree
  FROM (SELECT src AS id FROM edges UNION ALL SELECT dst AS id FROM edges) t GROUP BY id),
linked AS (
  SELECT DISTINCT least(src, dst) AS x, greatest(src, dst) AS y FROM edges WHERE src <> dst),
oriented AS (
  SELECT CASE WHEN (dx.degree, l.x) < (dy.degree, l.y) THEN l.x ELSE l.y END AS low,
         CASE WHEN (dx.degree, l.x) < (dy.degree, l.y) THEN l.y ELSE l.x END AS high
  FROM linked l JOIN deg dx ON dx.id = l.x JOIN deg dy ON dy.id = l.y)
"""

ORIENT_BY_DEGREE_SQL = with_edges_cte(_DEGREE_ORDER_SQL + "SELECT low, high FROM oriented")

LOWER_DEGREE_PAIRS_SQL = with_edges_cte(_DEGREE_ORDER_SQL + """
SELECT o1.high AS id, o1.low AS a, o2.low AS b
FROM oriented o1 JOIN oriented o2 ON o1.high = o2.high AND o1.low < o2.low
""")

PROBE_CONNECTIONS_SQL = with_edges_cte("""
SELECT p.probe_id, p.id, p.target,
       CASE WHEN p.target IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM edges e WHERE e.src = p.id AND e.dst = p.target) END
         AS follows,
       CASE WHEN p.target IS NULL THEN NULL
            ELSE EXISTS (SELECT 1 FROM edges e WHERE e.src = p.target AND e.dst = p.id) END
         AS followed_by
FROM pair_probes p
""")
