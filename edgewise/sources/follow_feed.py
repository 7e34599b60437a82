"""Cleaning the follow-event feed into the edge table the graph jobs read.

The feed redelivers some events (an exact copy of an earlier row with the same
``event_id``) and carries a few rows with an unknown end.  One edge row is kept
per event id whose two ends are known; re-follows of the same pair under a new
event id and self-follows stay, so the graph is a directed multigraph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from edgewise.session import log

# DuckDB/ANSI SQL for the cleaned edge table, used as the first CTE of the
# definitional SQL of every follow-graph query.
FOLLOW_EDGES_SQL = """
SELECT DISTINCT event_id, src, dst, followed_at
FROM follow_events
WHERE src IS NOT NULL AND dst IS NOT NULL
"""


def with_edges_cte(body: str) -> str:
    """Prefix a query over ``edges(src, dst)`` with the cleaned follow feed."""
    return (f"WITH follow_edge_rows AS ({FOLLOW_EDGES_SQL}),\n"
            f"edges AS (SELECT src, dst FROM follow_edge_rows)\n{body}")


def known_ends(events: DataFrame) -> DataFrame:
    """Rows whose follower and followed account are both known."""
    return events.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def clean_follow_events(events: DataFrame) -> DataFrame:
    """One row per distinct event id with both ends known.

    Returns ``event_id, src, dst, followed_at``.  Redelivered copies repeat
    the whole row, so keeping any one row per event id is exact; the
    de-duplication is a single shuffle on ``event_id``.
    """
    return (known_ends(events)
            .select("event_id", "src", "dst", "followed_at")
            .dropDuplicates(["event_id"]))


def follow_edges(events: DataFrame) -> DataFrame:
    """The follow graph as edge rows ``src, dst``."""
    return (known_ends(events)
            .select("event_id", "src", "dst")
            .dropDuplicates(["event_id"])
            .select("src", "dst"))


def write_clean_edges(events: DataFrame, path: str) -> dict:
    """Write the cleaned edge table to ``path`` as Parquet, replacing it.

    Counts the rows read and those dropped for an unknown end in the same
    pass as the write, and returns the counts.
    """
    seen = Observation()
    observed = events.observe(
        seen,
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("src").isNull() | F.col("dst").isNull())
        .alias("n_null_end"))
    clean_follow_events(observed).write.mode("overwrite").parquet(path)
    counts = dict(seen.get)
    log.info("follow feed: %d rows read, %d dropped for an unknown end",
             counts["n_rows"], counts["n_null_end"])
    return counts
