"""Command-line request validation and job plans (the command lines are made up)."""

from edgewise.plans import requests as rq

REQUESTS = [
    (1, "--input g.txt"),
    (2, "--dpr 5 --input g.txt --dpr 21"),
    (3, "  --local 1   --outputs --input  hdfs:///g/  "),
    (4, "--input g.txt --bogus"),
    (5, "--input g.txt --dpr"),
    (6, "--debug --outputs"),
    (7, "--local 0 --input g.txt"),
    (8, "--partitions 2147483647 --input g.txt"),
    (9, "--trasform 3 --input g.txt"),
    (10, "--friends-rec 51 --input g.txt"),
    (11, "--input --dpr 4"),
    (12, "--trasform 1 --triangles --friends-rec +3 --input g.txt --outputs"),
    (13, "--local x --partitions -1 --input g.txt"),
    (14, "--input g.txt --dpr 2.5"),
]
ERRORS = {1: None, 2: "bad_dpr", 3: None, 4: "unknown_option", 5: "unknown_option",
          6: "missing_input", 7: "bad_local", 8: "bad_partitions", 9: "bad_trasform",
          10: "bad_friends_rec", 11: "unknown_option", 12: None, 13: "bad_local", 14: "bad_dpr"}


def frame(spark):
    return spark.createDataFrame(REQUESTS, "request_id bigint, args string")


def test_validation(spark):
    got = {r.request_id: (r.valid, r.error) for r in rq.validate_requests(frame(spark)).collect()}
    assert got == {k: (v is None, v) for k, v in ERRORS.items()}


def test_plans(spark):
    rows = rq.plan_requests(frame(spark)).collect()
    plan = {}
    for r in rows:
        plan.setdefault(r.request_id, set()).add((r.job, r.param, r.input_path, r.save_outputs))
    assert plan[1] == {("adjacency_both", None, "g.txt", False), ("pagerank", 8, "g.txt", False),
                       ("recommendations", 0, "g.txt", False), ("triangles", None, "g.txt", False)}
    assert {j for j, *_ in plan[3]} == {"adjacency_both", "pagerank", "recommendations",
                                        "triangles"}
    assert all(p[2] == "hdfs:///g/" and p[3] for p in plan[3])
    assert plan[12] == {("adjacency_out", None, "g.txt", True),
                        ("recommendations", 3, "g.txt", True), ("triangles", None, "g.txt", True)}
    assert set(plan) == {k for k, v in ERRORS.items() if v is None}
