"""Per-request jobs against equivalent DuckDB SQL."""

from __future__ import annotations

import pytest

from logweave.plans import request_jobs as jobs
from tests.compare import same_rows
from tests.conftest import duck, tables_dir

CASES = [
    ("kpis_per_request", jobs.KPIS_PER_REQUEST_SQL),
    ("level_share_per_request", jobs.LEVEL_SHARE_PER_REQUEST_SQL),
    ("errors_by_service_per_request", jobs.ERRORS_BY_SERVICE_PER_REQUEST_SQL),
    ("top_services_per_request", jobs.TOP_SERVICES_PER_REQUEST_SQL),
    ("frequent_errors_per_request", jobs.FREQUENT_ERRORS_PER_REQUEST_SQL),
    ("log_volume_per_request", jobs.LOG_VOLUME_PER_REQUEST_SQL),
    ("response_time_histogram_per_request", jobs.RESPONSE_TIME_HISTOGRAM_PER_REQUEST_SQL),
    ("recent_logs_per_request", jobs.RECENT_LOGS_PER_REQUEST_SQL),
    ("dashboard_per_request", jobs.DASHBOARD_PER_REQUEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_request_job_matches_equivalent_sql(spark, folder, name, sql):
    path = tables_dir(folder)
    got = getattr(jobs, name)(spark, path).collect()
    expected = duck(path).execute(sql).fetchall()
    assert expected, "expected answer should not be empty"
    ok, diff = same_rows(got, expected)
    assert ok, diff


def test_request_rows_match_range_join(spark):
    path = tables_dir("odd")
    got = jobs.request_rows(spark, path).collect()
    expected = duck(path).execute(jobs.REQUEST_ROWS_SQL).fetchall()
    ok, diff = same_rows(got, expected)
    assert ok, diff


def test_request_join_is_an_equi_join(spark):
    plan = jobs.request_rows(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_request_rows_edges_and_future_dated_rows(spark):
    import datetime as dt

    from logweave.operators.per_request import rows_per_request
    from logweave.schema import LOG_RECORD_SCHEMA, RANGE_REQUEST_SCHEMA

    utc = dt.timezone.utc
    at = dt.datetime(2026, 3, 7, 12, 30, tzinfo=utc)
    since = at - dt.timedelta(hours=1)

    def row(tag, ts, stored):
        return (ts, "INFO", "svc", "USER_1", "10.0.0.1", tag, "m", stored, ts.date())

    # Made-up rows for the test, tagged by response_time.
    rows = [
        row(1, since, since),                                          # at the start: in
        row(2, since - dt.timedelta(microseconds=1), since),           # just before: out
        row(3, at, at),                                                # stored exactly at request time: in
        row(4, at - dt.timedelta(minutes=5), at + dt.timedelta(seconds=1)),  # stored after: out
        row(5, at + dt.timedelta(days=3), since),                      # dated in the future, stored before: in
        row(6, at + dt.timedelta(days=3), at + dt.timedelta(days=3)),  # future and stored later: out
    ]
    logs = spark.createDataFrame(rows, LOG_RECORD_SCHEMA)
    requests = spark.createDataFrame([(7, at, 1), (8, at, 1)], RANGE_REQUEST_SCHEMA)
    got = sorted((r.request_id, r.response_time) for r in rows_per_request(logs, requests).collect())
    assert got == [(7, 1), (7, 3), (7, 5), (8, 1), (8, 3), (8, 5)]


def test_every_dashboard_panel_equals_its_own_job(spark):
    path = tables_dir("odd")
    board = jobs.dashboard_per_request(spark, path).cache()
    for name in [c[0] for c in CASES if c[0] != "dashboard_per_request"]:
        own = getattr(jobs, name)(spark, path)
        panel = board.where(board["panel"] == name.removesuffix("_per_request")).select(*own.columns)
        ok, diff = same_rows(panel.collect(), own.collect())
        assert ok, (name, diff)
    board.unpersist()
