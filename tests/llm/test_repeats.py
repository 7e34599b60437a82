import random
from collections import Counter

import pytest

from edgewise.llm.repeats import front_code, merge_runs, remove_repeats
from tests.llm.conftest import invented_text

LENGTH = 220


def expected(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + LENGTH] for b in raw for i in range(len(b) - LENGTH + 1))
    out = []
    for b in raw:
        gone = [False] * len(b)
        for i in range(len(b) - LENGTH + 1):
            if seen[b[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = [True] * LENGTH
        out.append((len(b), bytes(c for c, g in zip(b, gone) if not g),
                    sum(g and not h for g, h in zip(gone, [False, *gone]))))
    return out


def test_removed_bytes_equal_counting_all_strings(make_docs, odd_texts):
    """Passages of many lengths in changing company, at the edges of texts and overlapping."""
    draw = random.Random(4)
    passages = [invented_text(50 + k, 20 + 9 * k) for k in range(6)]
    texts = [t for t in odd_texts if t is None or len(t) < 10_000]
    for k in range(30):
        parts = [invented_text(100 + k, draw.randint(0, 40)), draw.choice(passages),
                 draw.choice(["", "é", f"end {k}"]), draw.choice(passages)[draw.randint(0, 60):]]
        texts.append(" ".join(parts))
    found = {r.doc_id: (r.n_bytes, bytes(r.kept), len(r.spans))
             for r in remove_repeats(make_docs(texts), length=LENGTH).collect()}
    assert [found[k] for k in range(len(texts))] == expected(texts)


def test_no_documents_and_too_short_a_length(make_docs):
    assert remove_repeats(make_docs([])).count() == 0
    with pytest.raises(ValueError):
        remove_repeats(make_docs(["a"]), length=50)


@pytest.mark.parametrize("n_runs", [0, 1, 2, 5, 8])
def test_merged_runs_are_sorted_and_share_what_they_say(n_runs):
    draw = random.Random(n_runs)
    runs = [sorted("".join(draw.choices("ab", k=draw.randint(0, 7))).encode() for _ in range(40))
            for _ in range(n_runs)]
    out = list(merge_runs([(*front_code(run), run) for run in runs]))
    suffixes = [suffix for _, suffix, _ in out]
    assert suffixes == sorted(s for run in runs for s in run) == [value for _, _, value in out]
    for before, (shared, suffix, _) in zip([b"", *suffixes], out):
        assert before[:shared] == suffix[:shared]
        assert before[shared:shared + 1] != suffix[shared:shared + 1] or before == suffix
