"""Physical plans: no Python in the hot path, no nested loops, partition pruning."""

from __future__ import annotations

import pytest

from logweave.operators.filters import lookback
from logweave.plans import history_jobs, line_jobs, range_jobs, request_jobs
from logweave.sources.store import append_log_store, read_log_store
from logweave.sources.tables import read_log_records, table_path
from tests.conftest import tables_dir

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    range_jobs.dashboard_kpis, range_jobs.statistics, range_jobs.anomalies, range_jobs.slow_requests,
    range_jobs.per_service_latency_anomalies, range_jobs.response_time_histogram, range_jobs.log_volume,
    range_jobs.recent_logs, range_jobs.frequent_errors, range_jobs.level_share,
    history_jobs.hourly_anomaly_backfill, history_jobs.hourly_statistics,
    request_jobs.kpis_per_request, request_jobs.recent_logs_per_request, request_jobs.log_volume_per_request,
    line_jobs.parse_log_lines, line_jobs.frequent_errors_from_lines, line_jobs.ingest_line_accounting,
]


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_nested_loops(spark, job):
    plan = plan_of(job(spark, tables_dir("sf0.001")))
    assert not [name for name in FORBIDDEN if name in plan]


def test_lookback_prunes_store_partitions(spark, tmp_path):
    logs = read_log_records(spark, table_path(tables_dir("sf0.001"), "log_records"))
    append_log_store(logs, str(tmp_path / "store"), "b1")
    store = read_log_store(spark, str(tmp_path / "store"))
    plan = plan_of(lookback(store, "2026-03-08T00:00:00", 24))
    assert "PartitionFilters: [isnotnull(log_date" in plan and "log_date#" in plan
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark):
    plan = plan_of(request_jobs.top_services_per_request(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_line_regex_runs_once_per_line(spark):
    # Filters on the outcome must stay above the classification, not copy it.
    plan = line_jobs.frequent_errors_from_lines(spark, tables_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ResponseTime: ") == 2  # one match test, one field split
    assert "Generate inline" in plan
