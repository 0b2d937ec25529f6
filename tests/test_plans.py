"""Plan shape: built-in expressions only, and no pairwise joins in the heavy jobs."""

from __future__ import annotations

import pytest

from clickflow.plans import model, monitoring, quality, revenue

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIRWISE = ("BroadcastNestedLoopJoin", "CartesianProduct")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        model.events_enriched, model.sessions, model.attribution, model.session_assign,
        model.delivery_profile, model.timestamp_order_issues, model.daily_active_clients_approx,
        revenue.revenue_by_dimension, revenue.revenue_outliers, revenue.hourly_revenue_alerts,
        quality.dq_issue_rows, quality.dq_event_sequence, monitoring.monitor_alerts,
    ],
)
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [model.attribution, model.sessions, model.session_assign, quality.dq_event_sequence])
def test_no_pairwise_joins(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PAIRWISE)


def test_enrichment_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(model.device_category(spark, small_dir))
    assert "ReadSchema: struct<row_id:bigint,user_agent:string>" in plan
