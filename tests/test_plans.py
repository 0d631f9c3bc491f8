"""Every report runs as JVM-side built-ins: no Python evaluation, no Cartesian product."""

from __future__ import annotations

import inspect

import pytest

from marketframe import jobs

REPORTS = sorted(n for n, f in vars(jobs).items()
                 if inspect.isfunction(f) and f.__module__ == jobs.__name__
                 and not n.startswith("_") and n != "check_constraints"
                 and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"])
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
             "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", REPORTS)
def test_plan_is_jvm_side(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]
