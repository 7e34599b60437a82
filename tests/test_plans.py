"""Plan shape: no Python in the hot path, no cartesian products, pushed filters."""

import pytest
from edgewise.operators import graph as g
from edgewise.operators import triangles as tri
from edgewise.plans import warehouse


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda e: tri.triangles(e), lambda e: tri.neighbor_triangles(e, "in"),
    lambda e: g.lower_degree_pairs(e),
    lambda e: g.degrees(e),
])
def test_no_python_or_cartesian(spark, data_root, build):
    plan = plan_of(build(warehouse.follow_graph(spark, f"{data_root}/sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    edges = warehouse.follow_graph(spark, f"{data_root}/sf0.001")
    plan = plan_of(g.degrees(edges))
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan
    assert "ReadSchema: struct<event_id:bigint,src:bigint,dst:bigint>" in plan
