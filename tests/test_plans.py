"""Physical plans: no row-at-a-time Python, no Cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from skein.plans import activity, approx, comment_rows, communities, forecasts, matrices, vocabulary

# Jobs whose plans are built without running anything first.
PLAN_JOBS = [
    (mod, name)
    for mod in (communities, activity, comment_rows, vocabulary, forecasts, matrices, approx)
    for name in dir(mod)
    if name.upper() + "_SQL" in dir(mod) or name.startswith("approx_")
]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("mod,name", PLAN_JOBS, ids=[n for _, n in PLAN_JOBS])
def test_plan_shape(spark, sf_small, mod, name):
    plan = executed_plan(getattr(mod, name)(spark, sf_small))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_comment_scan_reads_only_needed_columns(spark, sf_small):
    df = communities.community_month_counts(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    schema = scan[scan.index("ReadSchema:"):]
    assert "body" not in schema and "author" not in schema
    assert "subreddit" in schema and "created_utc" in schema
