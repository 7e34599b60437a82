"""Whole jobs: counts, saved text and the run over one loaded edge list."""

import os

import pytest

from edgewise.plans import jobs


def test_run_jobs_counts_and_saves(spark, graph, scratch):
    friends = graph("friends")
    counts = dict(jobs.run_jobs(friends, output_base=scratch, tol_digits=4).collect())
    assert counts == {"adjacency": 6, "pagerank": 6, "recommendations": 6, "triangles": 4}
    for folder in jobs.OUTPUT_FOLDERS.values():
        assert os.path.exists(os.path.join(scratch, folder, "_SUCCESS"))
    lines = spark.read.text(os.path.join(scratch, "triangles")).collect()
    assert sorted(r.value for r in lines) == ["1\t2\t3\t8", "1\t2\t4\t4", "1\t3\t4\t4",
                                              "2\t3\t4\t8"]


def test_empty_graph_gives_zero_counts(graph):
    counts = dict(jobs.run_jobs(graph("empty")).collect())
    assert counts == {"adjacency": 0, "pagerank": 0, "recommendations": 0, "triangles": 0}


def test_pagerank_job_saves_sorted_by_rank(spark, graph, scratch):
    ranks, n = jobs.pagerank_one_round_job(graph("basic"), f"{scratch}/pr")
    assert n == 6
    values = []
    for part in sorted(f for f in os.listdir(f"{scratch}/pr") if f.startswith("part-")):
        with open(os.path.join(scratch, "pr", part)) as fh:
            values += [float(line.split("\t")[1]) for line in fh if line.strip()]
    assert len(values) == 6 and values == sorted(values, reverse=True)


def test_pagerank_report_says_whether_it_converged(graph):
    report, n = jobs.pagerank_report_job(graph("chain"))
    assert n == 3 and {(r.rounds, r.converged) for r in report.collect()} == {(4, True)}
    with pytest.warns(RuntimeWarning, match="last change was"):
        report, _ = jobs.pagerank_report_job(graph("multi"), max_iter=3)
    assert {(r.rounds, r.converged) for r in report.collect()} == {(3, False)}


def test_a_second_run_replaces_the_output(spark, graph, scratch):
    jobs.triangle_job(graph("friends"), f"{scratch}/t")
    jobs.triangle_job(graph("k3"), f"{scratch}/t")
    assert [r.value for r in spark.read.text(f"{scratch}/t").collect()] == ["1\t2\t3\t8"]
