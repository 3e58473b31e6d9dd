"""Plan shape: no cartesian products, Python only to read JSON members, filters reach the scan."""

from __future__ import annotations

import pytest

from transcripta.plans import reports
from transcripta.plans.registry import QUERIES

SKIP = {"write_clustered_enrollments", "write_enrollments_for_lookups"}
PYTHON_ALLOWED = {"extract_event_fields"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(n for n in QUERIES if n not in SKIP and not n.startswith("stream_")))
def test_no_cartesian_product_or_python(spark, root_tiny, name):
    plan = _plan(QUERIES[name](spark, root_tiny))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, plan


def test_row_policy_filter_reaches_parquet(spark, root_tiny):
    plan = _plan(reports.active_student_summary(spark, root_tiny))
    assert "PushedFilters" in plan and "active" in plan.split("PushedFilters")[1][:200]
