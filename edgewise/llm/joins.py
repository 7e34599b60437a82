"""Joins and connected components over tables that grow with the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.session import new_work_dir

#: A table of at most this many narrow rows (some tens of MB) is sent to every executor.
BROADCAST_ROWS = 500_000


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back, so that lost executors cost no recomputation."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def sized(df: DataFrame) -> DataFrame:
    """Mark a saved table of narrow rows to be sent to every executor if it is small.

    The other side of the join then stays where it is; of a larger table both
    sides are shuffled.
    """
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def match_ids(docs: DataFrame, id_col: str, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Documents whose id is in ``ids`` (one column ``id``), or is not (``left_anti``)."""
    ids = sized(ids)
    return docs.join(ids, docs[id_col] == ids["id"], how)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node it is linked with, also indirectly.

    ``links`` has columns ``a`` and ``b``.  Nodes without a link to another
    node do not appear.  Each round connects every node to the smallest of its
    neighbourhood, first seen from larger, then from smaller neighbours, until
    only such links are left; the number of rounds grows with the logarithm of
    the longest chain.
    """
    work = new_work_dir(links.sparkSession, "components")
    edges = saved(links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), f"{work}/0")
    state, turn = None, 0
    while True:
        turn += 1
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        far = (both.join(lowest, "u").where("v > u")
               .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        lowest = far.groupBy("u").agg(F.min("v").alias("m"))
        near = far.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), "m")
        edges = saved(near.union(lowest).distinct().toDF("u", "v"), f"{work}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = now
