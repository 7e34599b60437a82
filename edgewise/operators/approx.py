"""Approximate statistics of the follow graph, for when exact ones cost too much.

Sizes and quantiles use Spark's mergeable sketches (HyperLogLog++ for distinct
counts, Greenwald-Khanna summaries for quantiles), so every task condenses its
rows to a small fixed-size summary before anything is shuffled.  Triangles are
estimated from a sample of neighbour pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewise.functions.steps import Steps
from edgewise.operators.graph import degrees
from edgewise.operators.triangles import oriented_links, prefix_triangle_count

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_graph_size(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: ``n_vertices`` estimated by HyperLogLog++ (relative standard
    deviation ``rsd``) and the exact ``n_edges``."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ids.agg(F.approx_count_distinct("id", rsd).cast("long").alias("n_vertices"),
                   F.expr("count(1) div 2").cast("long").alias("n_edges"))


def approx_degree_quantiles(edges: DataFrame, quantiles=QUANTILES,
                            accuracy: int = 10_000) -> DataFrame:
    """``quantile, degree`` for each requested quantile of total degree.

    ``percentile_approx`` with ``accuracy`` A has rank error at most 1/A.
    """
    qs = [float(q) for q in quantiles]
    values = degrees(edges).agg(
        F.percentile_approx("degree", qs, accuracy).alias("d"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                         F.col("d").alias("degree"))
    return (values.select(F.explode(pairs).alias("p"))
            .select(F.col("p.quantile").alias("quantile"),
                    F.col("p.degree").cast("long").alias("degree")))


def heavy_followed(edges: DataFrame, fraction: float = 0.01) -> DataFrame:
    """``id, n_follows`` for every account that is the target of at least
    ``fraction`` of all edge rows.

    The per-target counts are partial per task (a target with a third of all
    rows sends one row per task), the threshold compares each count with
    the total of all counts, and the counts reported are exact.
    """
    counts = edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("n_follows"))
    total = counts.agg(F.sum("n_follows").alias("n"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("n_follows") >= F.lit(fraction) * F.col("n"))
            .select("id", "n_follows"))


def approx_triangle_count(edges: DataFrame, samples: int = 4_000_000, seed: int = 17) -> DataFrame:
    """``n_triangles, total_weight``, estimated from about ``samples`` pairs of neighbours.

    Every triangle has one lowest corner in the order of
    :func:`edgewise.operators.triangles.oriented_links`, and is a linked pair of
    that corner's higher neighbours.  Each vertex numbers its pairs and looks at
    evenly spaced ones from a random start on, at least one; those that turn out
    to be linked stand for the pairs skipped.  The relative error shrinks with the
    root of the number of linked pairs seen; that of the weight is larger where a
    few triangles carry most of it.  A graph with no more than ``samples`` pairs is
    counted exactly.
    """
    if samples < 1:
        raise ValueError("samples must be >= 1")
    sides = Steps(edges.sparkSession, "triangle-estimate").save(
        oriented_links(edges).select("lo", "hi", (F.col("f") + F.col("r")).alias("m")))
    fans = (sides.groupBy("lo").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
            .select("lo", F.expr("n * (n - 1) div 2").alias("pairs")))
    total = fans.agg(F.sum(F.col("pairs").cast("double"))).first()[0] or 0.0
    share = min(1.0, samples / max(total, 1.0))
    start = F.pmod(F.xxhash64("lo", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    seen = fans.withColumn("seen", F.ceil(F.col("pairs") * share)).select(
        "lo", (F.col("pairs") / F.col("seen")).alias("scale"), start.alias("start"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("seen") - 1)).alias("k"))
    # Pair number t = j * (j - 1) / 2 + i is that of neighbours i < j.
    numbered = seen.select("lo", "scale", F.floor((F.col("k") + F.col("start")) * F.col("scale")).alias("t"))
    near = numbered.withColumn("g", F.floor((1 + F.sqrt(1 + 8 * F.col("t"))) / 2))
    exact = near.withColumn("j", F.expr(  # the root may be rounded to the next whole number
        "CASE WHEN g * (g - 1) div 2 > t THEN g - 1 WHEN g * (g + 1) div 2 <= t THEN g + 1 ELSE g END"))
    drawn = exact.select("lo", "scale", "j", F.expr("t - j * (j - 1) div 2").alias("i"))
    shuffled = Window.partitionBy("lo").orderBy(F.xxhash64("hi", F.lit(seed)), "hi")
    place = sides.withColumn("place", (F.row_number().over(shuffled) - 1).cast("long"))
    wedges = (drawn.join(place.select("lo", F.col("place").alias("i"), F.col("hi").alias("x"),
                                      F.col("m").alias("m1")), ["lo", "i"])
              .join(place.select("lo", F.col("place").alias("j"), F.col("hi").alias("y"),
                                 F.col("m").alias("m2")), ["lo", "j"])
              .select("scale", "m1", "m2", F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v")))
    closing = sides.select(F.least("lo", "hi").alias("u"), F.greatest("lo", "hi").alias("v"),
                           F.col("m").alias("m3"))

    def estimate(value: Column) -> Column:
        return F.coalesce(F.round(F.sum(value)), F.lit(0)).cast("long")

    return wedges.join(closing, ["u", "v"]).agg(
        estimate(F.col("scale")).alias("n_triangles"),
        estimate(F.col("scale") * F.col("m1") * F.col("m2") * F.col("m3")).alias("total_weight"))


def approx_prefix_triangle_count(edges: DataFrame, order_col: str = "event_id",
                                 fraction: float = 0.1) -> DataFrame:
    """Triangle count of about the earliest ``fraction`` of edge rows, with the
    cut-off from one ``percentile_approx`` pass; the count itself is exact."""
    return prefix_triangle_count(edges, order_col, fraction, exact=False)
