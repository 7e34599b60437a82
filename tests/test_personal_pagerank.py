"""Personal ranks against the exact solution of their equations."""

import random

import numpy as np
import pytest
from edgewise.plans import warehouse


def exact(rows):
    """``ids`` and the matrix of ranks, one row for each start."""
    ids = sorted({v for row in rows for v in row})
    at = {v: k for k, v in enumerate(ids)}
    steps = np.zeros((len(ids), len(ids)))
    for src, dst in rows:
        steps[at[src], at[dst]] += 1
    steps /= np.maximum(steps.sum(axis=1, keepdims=True), 1)
    return at, 0.15 * np.linalg.inv(np.eye(len(ids)) - 0.85 * steps)


def check(found, rows, starts, tolerance):
    at, want = exact(rows)
    got = np.zeros_like(want)
    for r in found:
        assert got[at[r.start], at[r.id]] == 0
        got[at[r.start], at[r.id]] = r.rank
    asked = [at[s] for s in set(starts) if s in at]
    missing = want[asked] - got[asked]
    assert missing.min() > -1e-9 and missing.max() <= tolerance
    assert {r.start for r in found} == {s for s in starts if s in at}


HUB = " ".join(f"{k}>100" for k in range(60)) + " 100>1 100>2"


def test_follow_feed(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in warehouse.follow_graph(spark, folder).collect()]
    starts = [r.id for r in spark.read.parquet(f"{folder}/pair_probes.parquet").collect()]
    check(warehouse.personal_pagerank(spark, folder).collect(), rows, starts, 0.0019)
