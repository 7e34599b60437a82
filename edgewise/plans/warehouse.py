"""Entry points over a folder of Parquet tables, one function per report.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``{data_dir}/{table}.parquet`` and returns a lazy DataFrame.  Reports over the
follow graph read ``follow_events``; whole jobs over edge-list text read
``trust_lines`` (the raw lines of the edge-list files).  Jobs that also save
results take an optional ``output_base`` (their folders below it are replaced
on each run) and otherwise write to a fresh folder below the session's shared
work folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.steps import Steps
from edgewise.operators import adjacency as adj
from edgewise.operators import approx as ap
from edgewise.operators import friends as fr
from edgewise.operators import graph as g
from edgewise.operators import history as hs
from edgewise.operators import pagerank as pr
from edgewise.operators import paths
from edgewise.operators import personal_pagerank as pp
from edgewise.operators import prediction
from edgewise.operators import summaries as sm
from edgewise.operators import triangles as tri
from edgewise.session import log, new_work_dir
from edgewise.sources import edge_list as el
from edgewise.sources import follow_feed as ff
from edgewise.streaming import feed as st
from edgewise.streaming import triangle_feed as tf
from edgewise.sources.sinks import write_edge_list
from edgewise.plans import jobs
from edgewise.plans import requests as rq
from edgewise.plans import structure_jobs as sj


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``{data_dir}/{name}.parquet`` as a DataFrame."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def follow_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge rows ``src, dst`` of the cleaned follow feed."""
    return ff.follow_edges(read_table(spark, data_dir, "follow_events"))


def follow_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow rows with both ends known, redelivered copies included.

    For reports that depend only on which pairs are linked: a copy cannot
    change that, so they skip the event-id de-duplication shuffle and let
    their own pair aggregation absorb the copies.
    """
    return ff.known_ends(read_table(spark, data_dir, "follow_events")).select("src", "dst")


def _output_dir(spark: SparkSession, output_base: str | None, name: str) -> str:
    """``output_base/name`` (replaced on each run), or a fresh folder for this
    run under the shared work folder when no base is given."""
    if output_base:
        return f"{output_base.rstrip('/')}/{name}"
    return f"{new_work_dir(spark, 'outputs')}/{name}"


# --- the follow feed ---------------------------------------------------------

def follow_edges(spark: SparkSession, data_dir: str,
                 output_base: str | None = None) -> DataFrame:
    """Write the cleaned follow-edge table and return it, read back.

    Rows dropped for an unknown end are counted during the write.
    """
    path = _output_dir(spark, output_base, "follow_edges")
    ff.write_clean_edges(read_table(spark, data_dir, "follow_events"), path)
    return spark.read.parquet(path)


def vertices(spark, data_dir):
    """Every account at either end of a follow edge."""
    return g.vertices(follow_graph(spark, data_dir))


def graph_size(spark, data_dir):
    """Vertex and edge-row counts of the follow graph."""
    return g.graph_size(follow_graph(spark, data_dir))


def self_loops(spark, data_dir):
    """Accounts that follow themselves, with their number of such rows."""
    return g.self_loops(follow_graph(spark, data_dir))


def self_loop_guard(spark, data_dir):
    """Fails when the follow graph holds any self-follow; otherwise empty."""
    return g.self_loops(follow_graph(spark, data_dir), strict=True)


def neighbors_in(spark, data_dir):
    """Each account's distinct followers."""
    return g.neighbors(follow_links(spark, data_dir), "in")


def neighbors_out(spark, data_dir):
    """The distinct accounts each account follows."""
    return g.neighbors(follow_links(spark, data_dir), "out")


def neighbors_both(spark, data_dir):
    """Each account's distinct neighbours in either direction."""
    return g.neighbors(follow_links(spark, data_dir), "both")


def degrees(spark, data_dir):
    """In-, out- and total degree of every account, counting edge rows."""
    return g.degrees(follow_graph(spark, data_dir))


def orient_by_degree(spark, data_dir):
    """Every linked pair oriented from its lower- to its higher-degree end."""
    return g.orient_by_degree(follow_graph(spark, data_dir))


def lower_degree_pairs(spark, data_dir):
    """Per account, pairs of linked neighbours that come before it in degree order."""
    return g.lower_degree_pairs(follow_graph(spark, data_dir))


def probe_connections(spark, data_dir):
    """Whether each probed account follows, and is followed by, its target."""
    return g.probe_connections(follow_links(spark, data_dir),
                               read_table(spark, data_dir, "pair_probes"))


def probe_paths(spark, data_dir):
    """How each probed account is connected to its target: one shortest path of follows."""
    return paths.probe_paths(follow_links(spark, data_dir),
                             read_table(spark, data_dir, "pair_probes"))


# --- adjacency -----------------------------------------------------------------

def adjacency_in(spark, data_dir):
    """Each account's followers as one sorted list, duplicates kept."""
    return adj.adjacency_in(follow_graph(spark, data_dir))


def adjacency_out(spark, data_dir):
    """Each account's followees as one sorted list, duplicates kept."""
    return adj.adjacency_out(follow_graph(spark, data_dir))


def adjacency_both(spark, data_dir):
    """In- and out-lists of accounts that both follow and are followed."""
    return adj.adjacency_both(follow_graph(spark, data_dir))


def adjacency_full(spark, data_dir):
    """Every account with its in- and out-lists, empty lists included."""
    return adj.adjacency_full(follow_graph(spark, data_dir))


# --- friends -----------------------------------------------------------------

def friend_pairs(spark, data_dir):
    """Pairs of accounts that follow each other."""
    return fr.friend_pairs(follow_links(spark, data_dir))


def friend_pairs_exactly_two(spark, data_dir):
    """Pairs joined by exactly two edge rows, in any direction."""
    return fr.friend_pairs(follow_graph(spark, data_dir), rule="exactly_two")


def friend_lists(spark, data_dir):
    """Each account's friends as one sorted list."""
    return fr.friend_lists(follow_links(spark, data_dir))


def friend_candidates(spark, data_dir):
    """Every not-yet-friend pair sharing friends, with the shared friends, both ways."""
    return fr.friend_candidates(follow_links(spark, data_dir))


def recommend_friends(spark, data_dir):
    """The top five friend suggestions per account, by mutual friends."""
    return fr.recommend_friends(follow_links(spark, data_dir), n=5)


def recommend_friends_nested(spark, data_dir):
    """All friend suggestions per account as one ordered list."""
    return fr.recommend_friends(follow_links(spark, data_dir), n=0, nested=True)


def probe_mutual_friends(spark, data_dir):
    """For each probed pair: are they friends, and how many friends they share."""
    return fr.probe_mutual_friends(follow_links(spark, data_dir),
                                   read_table(spark, data_dir, "pair_probes"))


# --- edge-list text ------------------------------------------------------------

def trust_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw edge-list lines: ``file_name, line_no, line``."""
    return read_table(spark, data_dir, "trust_lines")


def trust_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge rows parsed from the edge-list lines, bad lines dropped."""
    return el.parse_edge_lines(trust_lines(spark, data_dir))


def load_edge_list(spark, data_dir, output_base=None):
    """Parse every edge-list line, diverting bad lines to a quarantine table."""
    quarantine = _output_dir(spark, output_base, "edge_list_quarantine")
    edges, _ = el.load_with_quarantine(trust_lines(spark, data_dir), quarantine)
    return edges


def quarantine_edge_lines(spark, data_dir):
    """The edge-list lines that are neither comments, blank nor valid edges."""
    return el.quarantine_lines(trust_lines(spark, data_dir))


def load_edge_list_strict(spark, data_dir):
    """The edge rows, or no row at all but an error if any line is bad."""
    lines = trust_lines(spark, data_dir)
    el.fail_on_bad_line(lines)
    return el.parse_edge_lines(lines, on_error="fail")


def edge_file_report(spark, data_dir):
    """Per file: comment, blank, good and bad lines, and self-loop edges."""
    return el.edge_file_report(trust_lines(spark, data_dir))


# --- triangles -----------------------------------------------------------------

def triangles(spark, data_dir):
    """Every triangle of the follow graph with its weight."""
    return tri.triangles(follow_graph(spark, data_dir))


def triangle_patterns(spark, data_dir):
    """Every triangle with its transitive and cyclic edge-choice counts."""
    return tri.triangle_patterns(follow_graph(spark, data_dir))


def triangle_count(spark, data_dir):
    """Number of triangles and their total weight."""
    return tri.triangle_count(follow_graph(spark, data_dir))


def vertex_triangle_counts(spark, data_dir):
    """Triangles through each account, zero included."""
    return tri.vertex_triangle_counts(follow_graph(spark, data_dir))


def directed_cycles(spark, data_dir):
    """Every directed three-cycle of follows, once, smallest id first."""
    return tri.directed_cycles(follow_links(spark, data_dir))


def neighbor_triangles_in(spark, data_dir):
    """Per account, linked pairs among its followers."""
    return tri.neighbor_triangles(follow_links(spark, data_dir), "in")


def neighbor_triangles_out(spark, data_dir):
    """Per account, linked pairs among the accounts it follows."""
    return tri.neighbor_triangles(follow_links(spark, data_dir), "out")


def neighbor_triangles_both(spark, data_dir):
    """Per account, linked pairs among its neighbours."""
    return tri.neighbor_triangles(follow_links(spark, data_dir), "both")


def two_hop_paths(spark, data_dir):
    """Every path of two follow edges, returning paths included."""
    return tri.two_hop_paths(follow_graph(spark, data_dir))


def prefix_triangle_count(spark, data_dir):
    """Triangle count of the earliest tenth of edge rows by event id."""
    events = ff.clean_follow_events(read_table(spark, data_dir, "follow_events"))
    return tri.prefix_triangle_count(events.select("event_id", "src", "dst"))


# --- the graph over time ---------------------------------------------------------

#: Suggestions are tested against the friendships formed from this moment on.
BACKTEST_CUT = datetime(2026, 4, 1, tzinfo=timezone.utc)


def prefix_triangle_count_by_received(spark, data_dir):
    """Edges and triangles at the end of each day, by the server's and the client's clock."""
    return hs.triangle_growth(read_table(spark, data_dir, "follow_events"))


def recommendation_backtest(spark, data_dir):
    """Suggestions from the first months, counted against later friendships."""
    return hs.recommendation_backtest(read_table(spark, data_dir, "follow_events"), BACKTEST_CUT)


def friendship_prediction(spark, data_dir):
    """How likely each open suggestion is to come true, learnt from earlier ones.

    The quality reached on the friendships formed since is logged.
    """
    events = read_table(spark, data_dir, "follow_events")
    scored = Steps(spark, "scores").save(prediction.predict_friendships(events, BACKTEST_CUT))
    log.info("quality of friendship scores (area under the ROC curve): %s",
             prediction.ranking_quality(scored, events, BACKTEST_CUT))
    return scored


# --- PageRank ------------------------------------------------------------------

def rank_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved rank vector ``id, rank`` of an earlier run."""
    return read_table(spark, data_dir, "rank_seeds").select("id", "rank")


def pagerank(spark, data_dir):
    """Converged PageRank (8 digits, at most 200 rounds) of every account."""
    return pr.pagerank(follow_graph(spark, data_dir), tol_digits=8, max_iter=200, extrapolate=True)


def pagerank_step(spark, data_dir):
    """One PageRank round from all-ones ranks."""
    return pr.pagerank_step(follow_graph(spark, data_dir))


def pagerank_step_from_seeds(spark, data_dir):
    """One PageRank round from the saved rank vector."""
    return pr.pagerank_step(follow_graph(spark, data_dir), rank_seeds(spark, data_dir))


def pagerank_no_sources(spark, data_dir):
    """PageRank where a vertex that receives nothing drops out."""
    return pr.pagerank(follow_graph(spark, data_dir), keep_sources=False, extrapolate=True)


def pagerank_top_k(spark, data_dir):
    """The 100 highest-ranked accounts, ranks rounded to 6 places."""
    return pr.pagerank_ranking(
        pr.pagerank(follow_graph(spark, data_dir), extrapolate=True), k=100)


def pagerank_convergence_trace(spark, data_dir):
    """Per PageRank round: vertices ranked and the largest change."""
    return pr.pagerank_iterate(follow_graph(spark, data_dir)).trace_frame(spark)


def pagerank_resume(spark, data_dir, state_dir=None):
    """PageRank warm-started from the saved seeds, saving every round.

    Calling it again with the same ``state_dir`` after a stop resumes from
    the last finished round.
    """
    state_dir = state_dir or new_work_dir(spark, "pagerank_state")
    return pr.pagerank(follow_graph(spark, data_dir), initial=rank_seeds(spark, data_dir),
                       state_dir=state_dir, extrapolate=True)


def personal_pagerank(spark, data_dir):
    """Who matters most to each account that link probes ask about."""
    return pp.personal_pagerank(follow_graph(spark, data_dir),
                                read_table(spark, data_dir, "pair_probes").select("id"))


# --- summaries -----------------------------------------------------------------

def degree_histogram(spark, data_dir):
    """How many accounts have each total degree."""
    return sm.degree_histogram(follow_graph(spark, data_dir))


def top_followed(spark, data_dir):
    """The 20 accounts with the most distinct followers."""
    return sm.top_followed(follow_links(spark, data_dir), k=20)


def reciprocity_summary(spark, data_dir):
    """Linked pairs, mutual pairs and their ratio."""
    return sm.reciprocity_summary(follow_links(spark, data_dir))


def local_clustering(spark, data_dir):
    """Local clustering coefficient of every account."""
    return sm.local_clustering(follow_links(spark, data_dir))


def graph_transitivity(spark, data_dir):
    """Closed over connected triples of the undirected follow graph."""
    return sm.graph_transitivity(follow_links(spark, data_dir))


def two_hop_reach(spark, data_dir):
    """Per account, distinct accounts reached in exactly two follow steps."""
    return sm.two_hop_reach(follow_links(spark, data_dir))


def vertex_profile(spark, data_dir):
    """Per account: degrees, friends, triangles and converged PageRank."""
    return sm.vertex_profile(follow_graph(spark, data_dir))


# --- whole jobs over edge-list text ------------------------------------------------

def adjacency_in_job(spark, data_dir, output_base=None):
    """Transform job, incoming mode: parse, list each vertex's sources, save."""
    return jobs.adjacency_job(trust_graph(spark, data_dir), "in",
                              _output_dir(spark, output_base, "trasformed_in"))[0]


def adjacency_out_job(spark, data_dir, output_base=None):
    """Transform job, outgoing mode: parse, list each vertex's targets, save."""
    return jobs.adjacency_job(trust_graph(spark, data_dir), "out",
                              _output_dir(spark, output_base, "trasformed_out"))[0]


def adjacency_both_job(spark, data_dir, output_base=None):
    """Transform job, both mode: parse, list in- and out-lists, save."""
    return jobs.adjacency_job(trust_graph(spark, data_dir), "both",
                              _output_dir(spark, output_base, "trasformed"))[0]


def pagerank_job(spark, data_dir, output_base=None):
    """PageRank job: parse, iterate to 8 digits, save sorted by rank."""
    return jobs.pagerank_job(trust_graph(spark, data_dir), 8,
                             _output_dir(spark, output_base, "dynamicPageRank"))[0]


def pagerank_one_round_job(spark, data_dir, output_base=None):
    """PageRank job stopped after one round from all-ones, saved by rank."""
    return jobs.pagerank_one_round_job(
        trust_graph(spark, data_dir), _output_dir(spark, output_base, "dynamicPageRank_one"))[0]


def friend_recommendations_job(spark, data_dir, output_base=None):
    """Recommendations job: parse, rank every suggestion per user, save."""
    return jobs.recommendations_job(
        trust_graph(spark, data_dir), 0,
        output_dir=_output_dir(spark, output_base, "friendsRecommendations"))[0]


def recommendations_job_top5(spark, data_dir, output_base=None):
    """The recommendations job with at most five suggestions per user."""
    return jobs.recommendations_job(
        trust_graph(spark, data_dir), 5,
        output_dir=_output_dir(spark, output_base, "friendsRecommendations_top5"))[0]


def pagerank_job_4_digits(spark, data_dir, output_base=None):
    """The PageRank job at a 4-digit tolerance."""
    return jobs.pagerank_job(trust_graph(spark, data_dir), 4,
                             _output_dir(spark, output_base, "dynamicPageRank_4"))[0]


def pagerank_job_20_digits(spark, data_dir, output_base=None):
    """The PageRank job at its finest tolerance, saying whether it converged."""
    return jobs.pagerank_report_job(trust_graph(spark, data_dir), 20,
                                    _output_dir(spark, output_base, "dynamicPageRank_20"))[0]


def triangle_job(spark, data_dir, output_base=None):
    """Triangle job: parse, list every triangle with its weight, save."""
    return jobs.triangle_job(trust_graph(spark, data_dir),
                             _output_dir(spark, output_base, "triangles"))[0]


def components_job(spark, data_dir, output_base=None):
    """Connectivity job: parse, find weak and strong components, save."""
    return sj.components_job(trust_graph(spark, data_dir),
                             _output_dir(spark, output_base, "components"))[0]


def separation_job(spark, data_dir, output_base=None):
    """Separation job: parse, estimate the pairs within each number of steps, save."""
    return sj.separation_job(trust_graph(spark, data_dir),
                             _output_dir(spark, output_base, "separation"))[0]


def communities_job(spark, data_dir, output_base=None):
    """Community job: parse, group closely linked accounts, save."""
    return sj.communities_job(trust_graph(spark, data_dir),
                              _output_dir(spark, output_base, "communities"))[0]


def core_numbers_job(spark, data_dir, output_base=None):
    """Core-number job: parse, find how deep each account lies, save."""
    return sj.core_numbers_job(trust_graph(spark, data_dir),
                               _output_dir(spark, output_base, "core_numbers"))[0]


def all_jobs_run(spark, data_dir, output_base=None):
    """All four jobs over one loaded edge list; saves only with ``output_base``."""
    return jobs.run_jobs(trust_graph(spark, data_dir), output_base=output_base)


def export_edge_list(spark, data_dir, output_base=None):
    """Write the follow graph as edge-list text and return the written lines."""
    path = _output_dir(spark, output_base, "follow_edge_list")
    write_edge_list(follow_graph(spark, data_dir), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


# --- submitted command lines -------------------------------------------------------

def run_request_validation(spark, data_dir):
    """Each submitted command line checked, with its first error."""
    return rq.validate_requests(read_table(spark, data_dir, "run_requests"))


def run_request_plan(spark, data_dir):
    """The jobs each valid command line launches, with their parameters."""
    return rq.plan_requests(read_table(spark, data_dir, "run_requests"))


# --- approximate statistics ----------------------------------------------------------

def approx_graph_size(spark, data_dir):
    """Estimated distinct accounts (HyperLogLog++) and exact edge rows."""
    return ap.approx_graph_size(follow_graph(spark, data_dir))


def approx_degree_quantiles(spark, data_dir):
    """Approximate median and tail quantiles of account degree."""
    return ap.approx_degree_quantiles(follow_graph(spark, data_dir))


def approx_top_followed(spark, data_dir):
    """Accounts receiving at least 1% of all follow edges."""
    return ap.heavy_followed(follow_graph(spark, data_dir), fraction=0.01)


def approx_triangle_count(spark, data_dir):
    """Triangle count and total weight without listing the triangles."""
    return ap.approx_triangle_count(follow_graph(spark, data_dir))


def approx_prefix_triangle_count(spark, data_dir):
    """Triangle count of about the earliest tenth of edge rows."""
    events = ff.clean_follow_events(read_table(spark, data_dir, "follow_events"))
    return ap.approx_prefix_triangle_count(events.select("event_id", "src", "dst"))


# --- streaming ---------------------------------------------------------------------

def _feed_files(data_dir: str) -> str:
    """A glob naming the follow feed's files (a stream source needs a folder
    or a glob, not one file)."""
    return f"{data_dir.rstrip('/')}/follow_events*.parquet"


def _stream_ingest(spark, data_dir, work):
    events = st.read_follow_stream(spark, _feed_files(data_dir))
    st.run_to_end(st.ingest_edges(events, f"{work}/edges", f"{work}/rejects",
                                  f"{work}/checkpoints/ingest"))
    return spark.readStream.schema(st.EDGE_SCHEMA).parquet(f"{work}/edges")


def stream_edge_ingest(spark, data_dir, work_dir=None):
    """Stream the feed into the edge table and return the table's rows."""
    work = work_dir or new_work_dir(spark, "stream_edge_ingest")
    _stream_ingest(spark, data_dir, work)
    return spark.read.schema(st.EDGE_SCHEMA).parquet(f"{work}/edges")


def stream_degree_counts(spark, data_dir, work_dir=None):
    """Stream the feed and keep every account's degrees current."""
    work = work_dir or new_work_dir(spark, "stream_degree_counts")
    edge_rows = _stream_ingest(spark, data_dir, work)
    st.run_to_end([st.degree_counts_stream(edge_rows, f"{work}/degrees",
                                           f"{work}/checkpoints/degrees")])
    return st.latest_rows(spark, f"{work}/degrees", ["id"],
                          "id bigint, in_degree bigint, out_degree bigint, degree bigint")


def stream_hourly_follows(spark, data_dir, work_dir=None):
    """Stream the feed and count follows per hour of follow time."""
    work = work_dir or new_work_dir(spark, "stream_hourly_follows")
    edge_rows = _stream_ingest(spark, data_dir, work)
    st.run_to_end([st.hourly_follows_stream(edge_rows, f"{work}/hourly",
                                            f"{work}/checkpoints/hourly")])
    return st.hourly_follows_table(spark, f"{work}/hourly", f"{work}/checkpoints/hourly")


def stream_new_friendships(spark, data_dir, work_dir=None):
    """Stream the feed and record each friendship when it forms."""
    work = work_dir or new_work_dir(spark, "stream_new_friendships")
    events = st.read_follow_stream(spark, _feed_files(data_dir))
    st.run_to_end([st.new_friendships_stream(events, f"{work}/friendships",
                                             f"{work}/checkpoints/friendships")])
    return spark.read.schema(st.FRIENDSHIP_SCHEMA).parquet(f"{work}/friendships/batch_id=*")


def stream_triangle_counts(spark, data_dir, work_dir=None):
    """Stream the feed and keep the triangles through every account counted."""
    work = work_dir or new_work_dir(spark, "stream_triangle_counts")
    events = st.read_follow_stream(spark, _feed_files(data_dir))
    st.run_to_end([tf.triangle_counts_stream(events, f"{work}/triangles",
                                             f"{work}/checkpoints/triangles")])
    return tf.triangle_counts_table(spark, f"{work}/triangles")
