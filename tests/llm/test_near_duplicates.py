import re
from itertools import combinations

import pytest

from edgewise.llm.jaccard_join import near_duplicates
from edgewise.llm.joins import connected_components
from tests.llm.conftest import invented_text


def expected(rows, size, percent):
    """Components and set sizes from all pairs."""
    sets = {}
    for doc_id, text, _ in rows:
        fold = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", fold)
        whole = [tuple(words)] if words else []
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or {*whole}
    group = {d: d for d in sets}
    for a, b in combinations(sets, 2):
        shared, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if union and 100 * shared >= percent * union:
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return {(d, len(sets[d]), group[d]) for d in sets}


def edited(text, step, word):
    words = text.split()
    words[step::97] = [word] * len(words[step::97])
    return " ".join(words)


@pytest.mark.parametrize("size,percent", [(5, 80), (4, 85)])
def test_components_equal_all_pairs(make_docs, odd_texts, size, percent):
    """A family of copies of copies, some too far from each other to link directly."""
    texts = [t for t in odd_texts if t is None or len(t) < 10_000]
    family = [invented_text(9, 200)]
    for k in range(25):
        family.append(edited(family[k // 3], 3 * k + 1, f"new{k}"))
    rows = [(1000 - k, t, "web") for k, t in enumerate([*texts, *family, *family[:5]])]
    found = near_duplicates(make_docs(rows), size=size, percent=percent)
    assert {tuple(r) for r in found.collect()} == expected(rows, size, percent)


def test_no_documents(make_docs):
    assert near_duplicates(make_docs([])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(k, 0) for k in range(41)} | {
        (k, 100) for k in range(100, 140)}
