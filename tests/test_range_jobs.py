"""Range jobs over log_records against equivalent DuckDB SQL."""

from __future__ import annotations

import pytest

from logweave.plans import range_jobs as jobs
from tests.compare import same_rows
from tests.conftest import duck, tables_dir

CASES = [
    ("total_logs", jobs.TOTAL_LOGS_SQL),
    ("level_counts", jobs.LEVEL_COUNTS_SQL),
    ("level_share", jobs.LEVEL_SHARE_SQL),
    ("service_counts", jobs.SERVICE_COUNTS_SQL),
    ("response_time_stats", jobs.RESPONSE_TIME_STATS_SQL),
    ("error_count", jobs.ERROR_COUNT_SQL),
    ("active_services", jobs.ACTIVE_SERVICES_SQL),
    ("errors_by_service", jobs.ERRORS_BY_SERVICE_SQL),
    ("error_rate", jobs.ERROR_RATE_SQL),
    ("peak_hours", jobs.PEAK_HOURS_SQL),
    ("dashboard_kpis", jobs.DASHBOARD_KPIS_SQL),
    ("service_health", jobs.SERVICE_HEALTH_SQL),
    ("log_volume", jobs.LOG_VOLUME_SQL),
    ("response_time_histogram", jobs.RESPONSE_TIME_HISTOGRAM_SQL),
    ("frequent_errors", jobs.FREQUENT_ERRORS_SQL),
    ("top_services", jobs.TOP_SERVICES_SQL),
    ("recent_logs", jobs.RECENT_LOGS_SQL),
    ("error_logs", jobs.ERROR_LOGS_SQL),
    ("logs_newest_first", jobs.LOGS_NEWEST_FIRST_SQL),
    ("scan_lookback", jobs.SCAN_LOOKBACK_SQL),
    ("latency_threshold", jobs.LATENCY_THRESHOLD_SQL),
    ("slow_requests", jobs.SLOW_REQUESTS_SQL),
    ("latency_anomaly", jobs.LATENCY_ANOMALY_SQL),
    ("error_rate_anomaly", jobs.ERROR_RATE_ANOMALY_SQL),
    ("anomalies", jobs.ANOMALIES_SQL),
    ("per_service_latency_anomalies", jobs.PER_SERVICE_LATENCY_ANOMALIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_range_job_matches_equivalent_sql(spark, folder, name, sql):
    path = tables_dir(folder)
    got = getattr(jobs, name)(spark, path).collect()
    expected = duck(path).execute(sql).fetchall()
    ok, diff = same_rows(got, expected)
    assert ok, diff


@pytest.mark.parametrize("name", ["statistics", "anomalies", "dashboard_kpis", "log_volume"])
def test_empty_range_gives_no_rows(spark, name):
    # A range after all data: every one of these answers with no row.
    got = getattr(jobs, name)(spark, tables_dir("sf0.001"), as_of="2030-01-01T00:00:00", hours=1)
    assert got.collect() == []


def test_newest_first_is_in_descending_time_order(spark):
    rows = jobs.logs_newest_first(spark, tables_dir("odd")).collect()
    times = [r.timestamp for r in rows]
    assert times == sorted(times, reverse=True) and len(rows) > 100
