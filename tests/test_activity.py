"""Silences, sessions and stack traces: against SQL or a plain loop, and at their edges."""

from __future__ import annotations

import datetime as dt

import pytest

from logweave.operators import activity, traces
from logweave.plans import history_jobs, line_jobs
from logweave.schema import LOG_RECORD_SCHEMA
from logweave.sources.tables import read_log_lines, table_path
from tests import plain_parser
from tests.compare import same_rows
from tests.conftest import duck, tables_dir

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 5, tzinfo=UTC)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _logs(spark, rows):
    """Made-up rows from ``(minute, service, user, level)``."""
    rows = [(_at(m), level, service, user, None, 1, "m", T0, T0.date()) for m, service, user, level in rows]
    return spark.createDataFrame(rows, LOG_RECORD_SCHEMA)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["service_silences", "user_sessions"])
def test_history_job_matches_sql(spark, folder, name):
    path = tables_dir(folder)
    got = getattr(history_jobs, name)(spark, path).collect()
    expected = duck(path).execute(getattr(history_jobs, f"{name.upper()}_SQL")).fetchall()
    assert expected
    ok, diff = same_rows(got, expected)
    assert ok, diff


def test_silences_within_between_and_after_hours(spark):
    times = {"inner": [0, 5, 50, 55, 100], "between": [10, 20, 70, 120], "after": [0, 60], "once": [30], "late": [500]}
    logs = _logs(spark, [(m, s, None, "INFO") for s, all_of in times.items() for m in [*all_of, all_of[0]]] + [(1, None, None, "INFO")])
    got = activity.service_silences(logs, _at(130)).collect()
    # The silences of 45 minutes in "inner" and of 50 in "between" are each the earliest of two.
    expected = [
        ("inner", _at(100), _at(5), _at(50)),
        ("between", _at(120), _at(20), _at(70)),
        ("after", _at(60), _at(60), _at(130)),
        ("once", _at(30), _at(30), _at(130)),
    ]
    ok, diff = same_rows(got, expected)
    assert ok, diff


def test_thirty_minutes_without_a_row_end_a_session(spark):
    rows = [(0, "a", "u", "INFO"), (0, "a", "u", "INFO"), (29.9, "b", "u", "ERROR"), (59.9, None, "u", "CRITICAL"), (70, None, "u", "error")]
    rows += [(25, "a", "v", "INFO"), (35, "a", "v", "INFO"), (5, "a", None, "ERROR")]
    got = activity.user_sessions(_logs(spark, rows)).collect()
    expected = [("u", _at(0), _at(29.9), 3, 1, 2), ("u", _at(59.9), _at(70), 2, 1, 0), ("v", _at(25), _at(35), 2, 0, 1)]
    ok, diff = same_rows(got, expected)
    assert ok, diff
    assert activity.user_sessions(_logs(spark, [])).count() == 0


def _plain_traces(lines):
    """One pass over ``(source_file, line_no, value)`` in order."""
    found, event = {}, None
    for file, number, value in sorted(lines):
        outcome, fields = plain_parser.classify(value)
        if event and event[0] != file:
            event = None
        if outcome == "blank":
            continue
        if outcome == "no_match" and plain_parser.strip(value[0]) == "" and value[0] != "﻿":
            if event and event[2]:
                found.setdefault(event, []).append(value)
        else:
            event = (file, number, fields)
    return [
        (file, number, f[0], f[1], f[2], f[6], len(trace), "\n".join(trace)) for (file, number, f), trace in found.items()
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_traces_equal_a_plain_pass(spark, folder):
    lines = read_log_lines(spark, table_path(tables_dir(folder), "log_lines"))
    expected = _plain_traces({tuple(r) for r in lines.select("source_file", "line_no", "value").collect()})
    ok, diff = same_rows(line_jobs.attach_stack_traces(spark, tables_dir(folder)).collect(), expected)
    assert ok, diff


def test_traces_cross_blocks_and_skip_broken_lines(spark):
    # Made-up log lines; the second one has an impossible date.
    good = "2024-01-01 10:00:00.123 | ERROR    | Pay | UserID: U | IP: 1.1        | ResponseTime: 1ms | Message: failed"
    bad = good.replace("01-01", "02-31")
    texts = {1: good, 2: "  at a ", 4: "", 5: "\tat b", 9: " " + good, 30: " at c", 31: bad, 32: " at d", 33: "Oops", 34: " at e", 40: good}
    rows = [("f", n, v) for n, v in texts.items()] + [("f", 2, "  at a "), ("g", 1, " at x"), ("g", 2, good)]
    lines = spark.createDataFrame(rows, "source_file string, line_no long, value string")
    expected = _plain_traces(set(rows))
    assert [r[-1] for r in expected] == ["  at a \n\tat b", " at c"]
    for block_lines in (1, 3, 10, 1000):
        ok, diff = same_rows(traces.attach_stack_traces(lines, block_lines).collect(), expected)
        assert ok, diff
