"""Dashboard panels from one range aggregate equal the direct operators."""

from __future__ import annotations

import pytest

from logweave.operators import metrics, topk
from logweave.operators.filters import lookback
from logweave.plans.dashboard import PANEL_NAMES, dashboard
from logweave.sources.tables import read_log_records, table_path
from tests.compare import same_rows
from tests.conftest import tables_dir

DIRECT = {
    "kpis": metrics.dashboard_kpis,
    "level_share": metrics.level_share,
    "log_volume": metrics.log_volume,
    "top_services": topk.top_services,
    "response_time_histogram": metrics.response_time_histogram,
    "frequent_errors": topk.frequent_errors,
    "errors_by_service": metrics.errors_by_service,
    "recent_logs": topk.recent_logs,
}


@pytest.mark.parametrize("folder,hours", [("sf0.01", 1), ("sf0.01", 24), ("odd", 6), ("sf0.001", 1)])
def test_panels_equal_direct_operators(spark, folder, hours):
    logs = read_log_records(spark, table_path(tables_dir(folder), "log_records"))
    as_of = "2026-03-08T00:00:00"
    got = dashboard(logs, as_of, hours)
    assert tuple(got) == PANEL_NAMES
    rows = lookback(logs, as_of, hours)
    for name, op in DIRECT.items():
        ok, diff = same_rows(got[name].collect(), op(rows).collect())
        assert ok, f"{name}: {diff}"


def test_empty_range_has_no_panel_rows(spark):
    logs = read_log_records(spark, table_path(tables_dir("sf0.001"), "log_records"))
    got = dashboard(logs, "2030-01-01T00:00:00", 1)
    assert all(frame.count() == 0 for frame in got.values())


@pytest.mark.parametrize("hours", [1, 24])
def test_volume_counts_sum_to_the_rows(spark, hours):
    from logweave.plans import range_jobs, request_jobs

    path = tables_dir("odd")
    volume = range_jobs.log_volume(spark, path, hours=hours).groupBy().sum("count").first()[0]
    assert volume == range_jobs.total_logs(spark, path, hours=hours).first().total_logs
    per_request = {r.request_id: r["sum(count)"] for r in request_jobs.log_volume_per_request(spark, path).groupBy("request_id").sum("count").collect()}
    totals = {r.request_id: r.total_logs for r in request_jobs.kpis_per_request(spark, path).collect()}
    assert per_request == totals
