import re
from collections import Counter

from edgewise.llm import licenses, line_quality
from tests.llm.conftest import invented_text


def counts(text):
    """Word, symbol and repetition counts, worked out word by word."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often, repeated = Counter(runs), set()
    for k, run in enumerate(runs):
        if often[run] > 1:
            repeated.update(range(k, k + 5))
    lines = Counter(x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(n - 1 for n in lines.values()), len(repeated), failed)


def test_counts_of_each_text(make_docs, odd_texts):
    texts = [*odd_texts, "one line\nONE line\none line\n\n one line\n" + invented_text(3, 20),
             "a # b $ c\n" * 4 + invented_text(4, 60), " a b c d e a b c d e a b"]
    found = line_quality.judge_documents(make_docs(texts)).collect()
    assert {tuple(r)[:7] for r in found} == {(k, *counts(t)) for k, t in enumerate(texts)}
    assert line_quality.judge_documents(make_docs([])).count() == 0


def test_documents_made_of_shared_lines_are_rejected(make_docs):
    """The line is above the limit on one host and below it on the other."""
    shared = invented_text(5, 40)
    rows = [(k, f"{shared}\n{invented_text(100 + k, 15)}", "busy") for k in range(6)]
    rows += [(10 + k, f"{shared}\n{invented_text(200 + k, 15)}", None) for k in range(3)]
    rows += [(20 + k, f"{shared.upper()}\n{invented_text(300 + k, 90)}", "busy") for k in range(2)]
    rows += [(30 + k, invented_text(6, 50), "copies") for k in range(9)]  # one text, nine times
    found = {r.doc_id: (r.kept, r.removed_words)
             for r in line_quality.judge_documents(make_docs(rows), max_documents=5).collect()}
    assert all(found[k] == (False, 40) for k in range(6))
    assert all(found[k] == (True, 0) for k in (10, 11, 12, *range(30, 39)))
    assert found[20] == found[21] == (True, 40)


def test_verdicts_do_not_depend_on_the_size_of_the_corpus(make_docs):
    """A line in a fifth of the documents goes, one in a fiftieth stays, at either size."""
    often, seldom = invented_text(7, 40), invented_text(8, 40)

    def verdicts(n):
        lines = [often if k % 5 == 0 else seldom if k % 50 == 1 else invented_text(5000 + k, 40)
                 for k in range(n)]
        docs = make_docs([(k, f"{line}\n{invented_text(1000 + k, 15)}", "host")
                          for k, line in enumerate(lines)])
        return {r.doc_id: (r.kept, r.removed_words)
                for r in line_quality.judge_documents(docs).collect()}

    small, large = verdicts(100), verdicts(1000)
    assert small == {k: (k % 5 > 0, 0 if k % 5 else 40) for k in range(100)}
    assert large == {k: small[k % 100] for k in range(1000)}


def test_license_phrases_and_statements(make_docs, odd_texts):
    texts = ["Under the MIT License. See CC-BY 4.0, or the mit\nlicense; MIT licenses differ.",
             "GNU General Public License, not the gnu public license",
             "GNU Lesser General Public License", "Apache, License",
             "Permission is hereby granted, free of all charge, to any person obtaining a copy of "
             "this software and its associated documentation files", *odd_texts]
    found = {r.doc_id: r for r in licenses.scan_licenses(make_docs(texts)).collect()}
    assert len(found) == len(texts)
    assert tuple(found[0])[1:6] == (16, 3, 2, 11, "cc-by,mit")
    assert tuple(found[1])[1:6] == (9, 1, 0, 0, "gpl")
    assert (found[2].n_base, found[2].first_word, found[2].labels) == (0, None, "lgpl")
    assert (found[3].base_labels, found[3].score) == ("apache", 1.0)
    assert (found[4].base_labels, found[4].labels) == ("", "mit") and 0.8 <= found[4].score < 1
    for k, text in enumerate(odd_texts, 5):
        n_words = len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()))
        assert tuple(found[k])[1:8] == (n_words, 0, None, None, "", "", 0.0)
    assert licenses.scan_licenses(make_docs([])).count() == 0


def test_license_statements_and_identifier_lines(make_docs):
    labelled = {
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Creative Commons Attribution 4.0 International": "cc-by",
        "Creative Commons Attribution-ShareAlike 4.0": "cc-by,cc-by-sa",
        "CC0 1.0 Universal": "cc0",
        "# SPDX-License-Identifier: Apache-2.0": "apache",
        "SPDX-License-Identifier: GPL-3.0-or-later": "gpl",
        "// SPDX-License-Identifier: MIT": "mit",
        "The Eclipse Public License - v 2.0": "epl",
        "An identifier of the license, a public domain and creative attribution": "",
    }
    found = {r.doc_id: r for r in licenses.scan_licenses(make_docs(list(labelled))).collect()}
    assert [found[k].labels for k in range(len(labelled))] == list(labelled.values())
    assert all(r.n_base == 0 and r.base_labels == "" for r in found.values())
