"""The four graph jobs end to end: load an edge list, compute, save, report.

Each job takes an edge DataFrame (usually from
:func:`edgewise.sources.edge_list.parse_edge_lines`), saves its result as text
under ``output_dir`` -- replacing earlier output -- and logs the row count,
which is observed during the write rather than by a second pass.  The saved
result is also written as Parquet next to the text and returned from there,
so callers get the typed rows without recomputing the job.

:func:`run_jobs` runs several jobs over one loaded edge list, persisting the
edges once, as a run with no job chosen does.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators import adjacency as adj
from edgewise.operators import friends as fr
from edgewise.operators import pagerank as pr
from edgewise.operators import triangles as tri
from edgewise.session import log
from edgewise.sources.edge_list import with_trust_edges_cte
from edgewise.sources.sinks import write_result

# Folder names under the output base, one per job.
OUTPUT_FOLDERS = {
    "adjacency": "trasformed",
    "pagerank": "dynamicPageRank",
    "recommendations": "friendsRecommendations",
    "triangles": "triangles",
}


def save_job(result: DataFrame, output_dir: str | None, job: str,
          sort_by: list | None = None) -> tuple[DataFrame, int]:
    """Save ``result`` as text (and typed Parquet) and return it with its count."""
    if output_dir is None:
        n = result.count()
        log.info("%s job: %d rows", job, n)
        return result, n
    text_dir = output_dir.rstrip("/")
    typed_dir = f"{text_dir}_typed"
    n = write_result(result, typed_dir, format="parquet")
    typed = result.sparkSession.read.parquet(typed_dir)
    write_result(typed, text_dir, format="text", sort_by=sort_by)
    log.info("%s job: %d rows saved to %s", job, n, text_dir)
    return typed, n


def adjacency_job(edges: DataFrame, direction: str = "both",
                  output_dir: str | None = None) -> tuple[DataFrame, int]:
    """The transform job: adjacency lists in ``in``, ``out`` or ``both`` mode."""
    return save_job(adj.adjacency(edges, direction), output_dir, f"adjacency {direction}")


def pagerank_job(edges: DataFrame, tol_digits: int = 8, output_dir: str | None = None,
                 max_iter: int = 200) -> tuple[DataFrame, int]:
    """Converged PageRank, saved sorted by rank descending."""
    ranks = pr.pagerank(edges, tol_digits=tol_digits, max_iter=max_iter, extrapolate=True)
    return save_job(ranks, output_dir, "pagerank", sort_by=[F.desc("rank"), F.asc("id")])


def pagerank_report_job(edges: DataFrame, tol_digits: int = 20, output_dir: str | None = None,
                        max_iter: int = 200) -> tuple[DataFrame, int]:
    """PageRank that may end at the round limit: each rank with ``rounds`` and ``converged``.

    For tolerances near or below double precision, where rounding decides
    whether the last change ever falls below them.
    """
    run = pr.pagerank_iterate(edges, tol_digits=tol_digits, max_iter=max_iter)
    ranks = run.ranks.select("id", "rank", F.lit(len(run.trace)).alias("rounds"),
                             F.lit(run.converged).alias("converged"))
    return save_job(ranks, output_dir, "pagerank", sort_by=[F.desc("rank"), F.asc("id")])


def pagerank_one_round_job(edges: DataFrame,
                           output_dir: str | None = None) -> tuple[DataFrame, int]:
    """One round from all-ones ranks, saved sorted by rank descending."""
    return save_job(pr.pagerank_step(edges), output_dir, "pagerank (one round)",
                 sort_by=[F.desc("rank"), F.asc("id")])


def recommendations_job(edges: DataFrame, n: int = 0, rule: str = "exactly_two",
                        output_dir: str | None = None) -> tuple[DataFrame, int]:
    """Per user, friend suggestions ranked by mutual friends (all if ``n == 0``).

    Uses the exactly-two-rows friendship rule by default; the count is of users.
    """
    if not 0 <= n <= 50:
        raise ValueError("n must be in 0..50")
    recs = fr.recommend_friends(edges, n=n, rule=rule, nested=True)
    return save_job(recs, output_dir, "recommendations")


def triangle_job(edges: DataFrame, output_dir: str | None = None) -> tuple[DataFrame, int]:
    """Every triangle with its weight; the count is of triangles."""
    return save_job(tri.triangles(edges), output_dir, "triangles")


def run_jobs(edges: DataFrame, jobs: list[str] | None = None,
             output_base: str | None = None, direction: str = "both",
             tol_digits: int = 8, n_recommendations: int = 0) -> DataFrame:
    """Run several jobs over one persisted edge list; ``job, n_rows`` per job.

    ``jobs`` defaults to all four: adjacency, pagerank, recommendations and
    triangles.  With ``output_base`` each job saves under its own folder.
    """
    jobs = list(jobs or OUTPUT_FOLDERS)
    unknown = set(jobs) - set(OUTPUT_FOLDERS)
    if unknown:
        raise ValueError(f"unknown jobs: {sorted(unknown)}")
    spark = edges.sparkSession
    cached = edges.persist(StorageLevel.MEMORY_AND_DISK)

    def out(job: str) -> str | None:
        return f"{output_base.rstrip('/')}/{OUTPUT_FOLDERS[job]}" if output_base else None

    counts = []
    try:
        for job in jobs:
            if job == "adjacency":
                _, n = adjacency_job(cached, direction, out(job))
            elif job == "pagerank":
                _, n = pagerank_job(cached, tol_digits, out(job))
            elif job == "recommendations":
                _, n = recommendations_job(cached, n_recommendations, output_dir=out(job))
            else:
                _, n = triangle_job(cached, out(job))
            counts.append((job, int(n)))
    finally:
        cached.unpersist()
    return spark.createDataFrame(counts, "job string, n_rows bigint")


def _trust_sql(body: str) -> str:
    return with_trust_edges_cte(body)


# Definitional SQL (DuckDB) of each job's result over the ``trust_lines`` view.
ADJACENCY_IN_JOB_SQL = _trust_sql(adj.ADJACENCY_IN_BODY)
ADJACENCY_OUT_JOB_SQL = _trust_sql(adj.ADJACENCY_OUT_BODY)
ADJACENCY_BOTH_JOB_SQL = _trust_sql(adj.ADJACENCY_BOTH_BODY)
PAGERANK_ONE_ROUND_JOB_SQL = _trust_sql("""
, outdeg AS (SELECT src, count(*) AS d FROM edges GROUP BY src)
SELECT e.dst AS id, 0.15 + 0.85 * sum(1.0 / o.d) AS rank
FROM edges e JOIN outdeg o ON o.src = e.src GROUP BY e.dst
""")
_RECOMMENDATIONS_BODY = (fr.EXACTLY_TWO_FRIENDS_CTE + fr.CANDIDATES_CTE)
FRIEND_RECOMMENDATIONS_JOB_SQL = _trust_sql(_RECOMMENDATIONS_BODY + fr.NESTED_RECOMMENDATIONS_BODY)
TRIANGLE_JOB_SQL = _trust_sql(tri.TRIANGLES_BODY)
ALL_JOBS_RUN_SQL = _trust_sql(
    _RECOMMENDATIONS_BODY + tri.LINKED_CTE + """
, ins AS (SELECT DISTINCT dst AS id FROM edges),
outs AS (SELECT DISTINCT src AS id FROM edges)
SELECT 'adjacency' AS job, (SELECT count(*) FROM ins JOIN outs USING (id))::BIGINT AS n_rows
UNION ALL SELECT 'pagerank', (SELECT count(*) FROM (SELECT id FROM ins UNION SELECT id FROM outs))
UNION ALL SELECT 'recommendations', (SELECT count(DISTINCT id) FROM cands)
UNION ALL SELECT 'triangles', (SELECT count(*) FROM tri)
""")
RECOMMENDATIONS_JOB_TOP5_SQL = _trust_sql(_RECOMMENDATIONS_BODY + """
SELECT id, list(struct_pack(candidate := candidate, n_mutual := n_mutual, mutual := mutual)
                ORDER BY n_mutual DESC, candidate)[1:5] AS recommendations
FROM cands GROUP BY id
""")
