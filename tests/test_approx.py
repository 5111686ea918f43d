"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

import pytest

from logweave.plans import range_jobs as jobs
from tests.conftest import duck, tables_dir

DAY = jobs.DAY_RANGE_SQL


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_approx_active_services_within_five_percent(spark, folder):
    path = tables_dir(folder)
    [row] = jobs.approx_active_services(spark, path).collect()
    exact = duck(path).execute(f"SELECT count(DISTINCT service) FROM ({DAY})").fetchone()[0]
    assert abs(row.active_services - exact) <= 0.05 * exact


def test_approx_active_services_is_zero_when_empty(spark):
    [row] = jobs.approx_active_services(spark, tables_dir("sf0.001"), as_of="2030-01-01T00:00:00").collect()
    assert row.active_services == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_approx_quantiles_rank_bounds(spark, folder):
    path = tables_dir(folder)
    [row] = jobs.approx_response_time_quantiles(spark, path).collect()
    values = sorted(v for (v,) in duck(path).execute(f"SELECT response_time FROM ({DAY}) WHERE response_time IS NOT NULL").fetchall())
    n = len(values)
    for q, v in ((0.5, row.p50), (0.9, row.p90), (0.95, row.p95), (0.99, row.p99)):
        assert v in set(values)
        below = sum(1 for x in values if x < v)
        at_most = sum(1 for x in values if x <= v)
        assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_approx_quantiles_null_when_empty(spark):
    [row] = jobs.approx_response_time_quantiles(spark, tables_dir("sf0.001"), as_of="2030-01-01T00:00:00").collect()
    assert tuple(row) == (None, None, None, None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_approx_frequent_errors_bounds(spark, folder):
    path = tables_dir(folder)
    got = {r.message: r["count"] for r in jobs.approx_frequent_errors(spark, path).collect()}
    exact = dict(duck(path).execute(
        f"SELECT message, count(*) FROM ({DAY}) WHERE level IN ('ERROR','CRITICAL') AND message IS NOT NULL GROUP BY message"
    ).fetchall())
    total = sum(exact.values())
    c5 = sorted(exact.values(), reverse=True)[4]
    assert len(got) <= 5
    for message, count in got.items():
        assert abs(count - exact[message]) <= 0.01 * total
        assert exact[message] >= c5 - 0.02 * total
    for message, count in exact.items():
        if count > c5 + 0.02 * total:
            assert message in got
