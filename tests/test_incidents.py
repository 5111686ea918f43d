"""Error incidents and the error catalog: against SQL, and at their edges."""

from __future__ import annotations

import datetime as dt

import pytest

from logweave.operators import incidents
from logweave.plans import history_jobs
from logweave.schema import LOG_RECORD_SCHEMA
from tests.compare import same_rows
from tests.conftest import duck, tables_dir

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 5, tzinfo=UTC)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["error_incidents", "error_catalog"])
def test_history_job_matches_sql(spark, folder, name):
    path = tables_dir(folder)
    got = getattr(history_jobs, name)(spark, path).collect()
    expected = duck(path).execute(getattr(history_jobs, f"{name.upper()}_SQL")).fetchall()
    assert expected
    ok, diff = same_rows(got, expected)
    assert ok, diff


def _rows(hour, errors, others, service="svc", message="m", level="ERROR", user="u"):
    """Made-up rows of one hour."""
    at = T0 + dt.timedelta(hours=hour)
    kinds = [level] * errors + ["INFO"] * others
    return [(at + dt.timedelta(minutes=i % 60), k, service, user, None, 1, message, at, at.date()) for i, k in enumerate(kinds)]


def test_one_good_hour_splits_an_incident(spark):
    rows = [
        *_rows(0, 5, 5), *_rows(1, 2, 9, "b", "n"), *_rows(1, 3, 0, "a", "n"),  # joined; a and b follow svc
        *_rows(2, 3, 17),  # exactly 15 %: not bad
        *_rows(3, 9, 1, None, None),
        # Hour 4 is empty, hour 5 has too few rows.
        *_rows(5, 9, 0), *_rows(6, 4, 6, "b"), *_rows(6, 4, 0, "a", "M"), *_rows(6, 30, 0, "c", level="CRITICAL"),
    ]
    got = incidents.error_incidents(spark.createDataFrame(rows, LOG_RECORD_SCHEMA)).collect()
    expected = [
        (T0, T0 + dt.timedelta(hours=2), 24, 10, 50.0, "svc", "m"),
        (T0 + dt.timedelta(hours=3), T0 + dt.timedelta(hours=4), 10, 9, 90.0, None, None),
        (T0 + dt.timedelta(hours=6), T0 + dt.timedelta(hours=7), 44, 8, 100 * 8 / 44, "a", "M"),
    ]
    ok, diff = same_rows(got, expected)
    assert ok, diff
    assert incidents.error_incidents(spark.createDataFrame([], LOG_RECORD_SCHEMA)).count() == 0


def test_catalog_counts_reach_without_copying_rows(spark):
    rows = [
        *_rows(0, 2, 3, user="u1"), *_rows(1, 1, 0, "other", user="u2"), *_rows(2, 1, 0, None, user=None, level="CRITICAL"),
        *_rows(3, 1, 0, None, "M ", user=None), *_rows(4, 1, 0, message=None), *_rows(5, 1, 0, level="error"),
    ]
    logs = spark.createDataFrame(rows, LOG_RECORD_SCHEMA)
    catalog = incidents.error_catalog(logs)
    expected = [("m", 4, 2, 2, T0, T0 + dt.timedelta(hours=2)), ("M ", 1, 0, 0, *[T0 + dt.timedelta(hours=3)] * 2)]
    ok, diff = same_rows(catalog.collect(), expected)
    assert ok, diff
    assert "Expand" not in catalog._jdf.queryExecution().executedPlan().toString()
