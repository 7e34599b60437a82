"""Edge-list text: line rules, strict loading, reports and the text round trip."""

import pytest
from pyspark.sql import functions as F
from edgewise.sources import edge_list as el
from edgewise.sources.sinks import write_result

# Made-up lines for the test, malformed on purpose: (line, kind, (src, dst)).
CASES = [
    ("# comment", "comment", None),
    ("1\t2", "edge", (1, 2)),
    ("1\t2\r", "edge", (1, 2)),
    ("1\t2\textra", "edge", (1, 2)),
    ("-1\t+2", "edge", (-1, 2)),
    ("", "blank", None),
    ("   \r", "blank", None),
    (" 1\t2", "edge", (1, 2)),
    ("2147483648\t1", "edge", (2147483648, 1)),
    ("9223372036854775807\t-9223372036854775808", "edge",
     (9223372036854775807, -9223372036854775808)),
    ("9223372036854775808\t1", "bad", None),
    ("1 2", "bad", None),
    ("1", "bad", None),
    ("a\t2", "bad", None),
    ("1.0\t2", "bad", None),
    (" # comment", "bad", None),
    ("1\t", "bad", None),
    ("\t2", "bad", None),
]


@pytest.fixture
def lines(spark):
    rows = [("f.txt", i, line) for i, (line, _, _) in enumerate(CASES, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_line_rules(lines):
    got = {r.line_no: (r.kind, None if r.src is None else (r.src, r.dst))
           for r in el.classify_edge_lines(lines).collect()}
    assert got == {i: (kind, ids) for i, (_, kind, ids) in enumerate(CASES, 1)}


def test_quarantine_and_report(lines):
    bad = {r.line_no for r in el.quarantine_lines(lines).collect()}
    assert bad == {i for i, (_, kind, _) in enumerate(CASES, 1) if kind == "bad"}
    report = el.edge_file_report(lines).collect()[0]
    assert report.n_lines == report.n_comment + report.n_blank + report.n_edges + report.n_bad
    assert (report.n_comment, report.n_blank, report.n_edges) == (1, 2, 7)


def test_strict_load_fails_naming_the_line(lines):
    good = lines.where(F.col("line_no") <= 10)
    assert len(el.parse_edge_lines(good, on_error="fail").collect()) == 7
    with pytest.raises(Exception, match=r"f\.txt at line 1[1-8]"):
        el.parse_edge_lines(lines, on_error="fail").count()


def test_load_with_quarantine(lines, scratch):
    edges, counts = el.load_with_quarantine(lines, f"{scratch}/bad")
    assert counts["n_edges"] == 7 and counts["n_lines"] == len(CASES)
    assert edges.count() == 7


def test_write_result_counts_and_sorts(spark, scratch):
    df = spark.createDataFrame([(1, [3, 1]), (2, [])], "id bigint, l array<bigint>")
    assert write_result(df, f"{scratch}/out", sort_by=[F.desc("id")]) == 2
    assert [r.value for r in spark.read.text(f"{scratch}/out").collect()] == ["2\t[]", "1\t[3,1]"]


def test_strict_check_fails_before_any_row_is_read(lines):
    el.fail_on_bad_line(lines.where(F.col("line_no") <= 10))
    with pytest.raises(Exception, match=r"bad edge-list line in .*f\.txt at line 1[1-8]"):
        el.fail_on_bad_line(lines)
