"""Periodic runs against a search of every period in plain Python."""

import random

import numpy as np
import pytest

from edgewise.llm import periodic
from tests.llm.conftest import invented_text


def expected_runs(w):
    found = []
    for q in range(1, len(w) // 4 + 1):
        start = 0
        while start < len(w) - q:
            end = start
            while end < len(w) - q and w[end] == w[end + q]:
                end += 1
            stretch = w[start:end + q]
            smallest = all(any(stretch[i] != stretch[i + d] for i in range(len(stretch) - d))
                           for d in range(1, q))
            if end > start and len(stretch) >= max(6, 4 * q) and smallest:
                found.append((start, len(stretch), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def expected(text):
    w = [b.decode() for b in (text or "").encode().split()] if text else []
    runs = expected_runs(w)
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return runs, " ".join(x for i, x in enumerate(w) if i not in dropped)


def repetitive_texts():
    """Few different words, so that runs of many periods nest, touch and overlap."""
    draw = random.Random(11)
    texts = []
    for k in range(120):
        words = []
        while len(words) < draw.randint(0, 150):
            period = draw.choices("abc", k=draw.randint(1, 12))
            words += (period * draw.randint(1, 7))[:draw.randint(1, 90)]
        texts.append(" ".join(words))
    return texts


def test_runs_equal_a_search_of_every_period(make_docs, odd_texts):
    odd = [t for t in odd_texts if t is None or "\x1c" not in t and len(t) < 10_000]
    texts = [*odd, *repetitive_texts(), "A a " * 9]
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.collapsed)
             for r in periodic.periodic_runs(make_docs(texts)).collect()}
    assert [found[k] for k in range(len(texts))] == [expected(t) for t in texts]


def test_a_long_text_is_read_in_pieces_with_the_same_result(monkeypatch):
    text = (invented_text(3, 700) + " loop of four words" * 40 + " " + "x" * 900).encode()
    flat, offsets = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    whole = periodic._words(flat, offsets)
    monkeypatch.setattr(periodic, "PIECE_BYTES", 100)
    pieces = periodic._words(flat, offsets)
    for name in ("starts", "ends", "hashes", "first"):
        assert np.array_equal(getattr(whole, name), getattr(pieces, name))


def test_summary_of_runs(make_docs):
    docs = make_docs(["go " * 8 + "a b " * 4 + "end", "no run at all", None])
    many, none, null = periodic.summarise_runs(docs).orderBy("doc_id").collect()
    assert (many.n_runs, many.start, many.length, many.period, many.exponent_milli) == (2, 0, 8, 1, 8000)
    assert (none.n_runs, none.start, none.length, none.period, none.exponent_milli) == (0, *[None] * 4)
    assert null.n_runs == 0 and null.runs_sha256 == none.runs_sha256 and null.collapsed_sha256


def test_no_documents(make_docs):
    assert periodic.summarise_runs(make_docs([])).count() == 0


@pytest.mark.parametrize("n_periods", [3, 4, 1000])
def test_long_periods_need_four_repetitions(make_docs, n_periods):
    words = invented_text(8, 40)
    row = periodic.periodic_runs(make_docs([" ".join([words] * n_periods)])).first()
    assert [tuple(r) for r in row.runs] == ([(0, 40 * n_periods, 40)] if n_periods >= 4 else [])
