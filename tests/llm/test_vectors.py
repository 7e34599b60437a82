"""Whitening and search of embeddings against numpy on whole tables."""

import random

import numpy as np
import pytest

from edgewise.llm import top_products, whitening

NAN, INF = float("nan"), float("inf")
ODD = [None, [0.5, None, 1.0], [NAN, 0.0, 0.0], [0.0, INF, 0.0]]


@pytest.fixture(scope="module")
def make_vectors(spark):
    def make(rows):
        """Ids from 0; the extra columns share names with those used inside."""
        return spark.createDataFrame(
            [(k, v, 1, 2, 3) for k, v in enumerate(rows)],
            "vec_id bigint, embedding array<double>, id int, x int, rank int")
    return make


def drawn(n, dims, seed=5):
    mixing = np.random.default_rng(seed).normal(size=(dims, dims))
    return (np.random.default_rng(seed + 1).normal(size=(n, dims)) @ mixing / 4).tolist()


@pytest.mark.parametrize("scale", [1, 1e6])
def test_whitened_components_equal_numpy(make_vectors, scale):
    vectors = (np.array(drawn(200, 6)) * scale).tolist()
    vectors += [vectors[0]] * 50  # repeated rows count each time
    rows = whitening.whiten(make_vectors(vectors + ODD), components=4).collect()
    x = np.floor(1024 * np.array(vectors)).astype(int) + 100_000
    assert {r.vec_id for r in rows} == set(range(250)) and len(rows) == 1000
    n, sums = len(x), [sum(column) for column in x.T.tolist()]
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    whitened = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    for r in rows:
        far = sum((n * int(c) - s) ** 2 for c, s in zip(x[r.vec_id], sums))
        assert r.n == n and r.deviation == (far if far < 1 << 63 else None)
        assert abs(r.whitened) == pytest.approx(abs(whitened[r.vec_id, r.component - 1]), abs=1e-6)
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert 0 <= r.identity_error < 1e-9


def test_whitening_of_few_or_equal_vectors(make_vectors):
    assert whitening.whiten(make_vectors([])).count() == 0
    assert whitening.whiten(make_vectors(ODD)).count() == 0
    same = whitening.whiten(make_vectors([[1.0, 2.0], [1.0, 2.0], [], [9.0]])).collect()
    assert {(r.vec_id, r.component, r.n, r.deviation, r.whitened) for r in same} == {
        (v, c, 2, 0, 0.0) for v in (0, 1) for c in (1, 2)}


def expected_top(vectors, asked, k):
    x = {i: np.floor(256 * np.array(v)).astype(int) for i, v in enumerate(vectors)}
    out = []
    for q in asked:
        scores = sorted((-int(x[i] @ x[q]), i) for i in x if i != q and len(x[i]) == len(x[q]))
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("case", ["drawn", "ties", "few", "zero", "large"])
def test_top_products_equal_all_scores(make_vectors, monkeypatch, case):
    monkeypatch.setattr(top_products, "BLOCK_ROWS", 64)
    monkeypatch.setattr(top_products, "QUERY_ROWS", 8)
    draw = random.Random(2)
    vectors = {
        "drawn": drawn(700, 16) + [[1.0, 2.0], [3.0, -1.0]],
        "ties": [[draw.choice([0.0, 0.25]) for _ in range(5)] for _ in range(400)],
        "few": drawn(4, 3), "zero": [[0.0] * 4] * 90,
        "large": (np.array(drawn(300, 8)) * 1e4).tolist()}[case]
    table = make_vectors(vectors + ODD)
    found = top_products.top_products(table, table.where("vec_id % 3 = 0"), k=5).collect()
    assert sorted(map(tuple, found)) == expected_top(vectors, range(0, len(vectors), 3), 5)


def test_top_products_without_rows_or_queries(make_vectors):
    table = make_vectors(drawn(9, 3))
    assert top_products.top_products(table, table.limit(0)).count() == 0
    assert top_products.top_products(table.limit(0), table).count() == 0
