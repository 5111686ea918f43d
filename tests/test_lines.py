"""Line stripping, parsing and rejection against a brute-force Python parser."""

from __future__ import annotations

import datetime as dt

import pytest

from logweave.operators import lines as ops
from logweave.plans import line_jobs
from tests import plain_parser as ref
from tests.compare import same_rows
from tests.conftest import tables_dir

# A made-up log line for the test; each case below edits one part of it.
BASE = (
    "2024-01-01 10:00:00.123 | INFO     | AuthService          | UserID: USER_1001 | "
    "IP: 10.0.0.1        | ResponseTime: 120ms | Message: Request completed"
)

# (replace, with, expected outcome): one edit of the base line per case.
CASES = [
    ("INFO    ", "CRITICAL", "parsed"),
    ("INFO", "error", "parsed"),
    ("Request completed", "a | b", "parsed"),
    ("10.0.0.1", "999.1", "parsed"),
    ("AuthService", "Café", "parsed"),
    (".123", ".5", "parsed"),
    ("2024-01-01", "2024-1-1", "parsed"),
    ("120ms", "007ms", "parsed"),
    ("2024-01-01 ", "2024-01-01   ", "parsed"),
    ("AuthService", "auth-service", "no_match"),
    ("10.0.0.1", "::1", "no_match"),
    ("120ms", "-5ms", "no_match"),
    ("120ms", "1.5ms", "no_match"),
    ("Message: Request completed", "Message: ", "no_match"),
    ("2024-01-01", "x 2024-01-01", "no_match"),
    ("2024-01-01", "2024-02-30", "bad_timestamp"),
    ("00.123", "00", "bad_timestamp"),
    (".123", ".1234567", "bad_timestamp"),
    ("120ms", "99999999999999999999ms", "bad_response_time"),
    ("10:00:00.123", "24:00:00.123", "bad_timestamp"),
]


def _lines(spark, values):
    rows = [("host", "f", i, dt.datetime(2024, 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "host string, source_file string, line_no long, arrived_at timestamp, value string")


@pytest.mark.parametrize("old,new,outcome", CASES, ids=[f"{c[0]}->{c[1]}" for c in CASES])
def test_line_case(spark, old, new, outcome):
    value = BASE.replace(old, new, 1)
    got = ops.classify_lines(_lines(spark, [value])).collect()[0]
    assert got.outcome == outcome
    assert ref.classify(value)[0] == outcome


def test_outer_white_space_and_bom(spark):
    values = ["\t" + BASE + "\r", "﻿" + BASE, "   ", "", "\x1c\t "]
    got = ops.classify_lines(_lines(spark, values)).orderBy("line_no").collect()
    assert [r.outcome for r in got] == ["parsed", "parsed", "blank", "blank", "blank"]
    assert got[0].message == "Request completed"


def test_message_keeps_pipes_and_inner_space(spark):
    value = BASE.replace("Request completed", "a  |  b | c  ")
    row = ops.classify_lines(_lines(spark, [value])).collect()[0]
    assert row.message == "a  |  b | c"
    assert row.response_time == 120
    assert row.timestamp.replace(tzinfo=dt.timezone.utc) == dt.datetime(2024, 1, 1, 10, 0, 0, 123000, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_classification_matches_brute_force(spark, folder):
    lines = line_jobs.landed_lines(spark, tables_dir(folder))
    got = ops.classify_lines(lines).select("source_file", "line_no", "value", "outcome", "timestamp", "level", "service", "user_id", "ip_address", "response_time", "message").collect()
    expected = []
    for row in lines.collect():
        outcome, fields = ref.classify(row.value)
        expected.append((row.source_file, row.line_no, row.value, outcome, *(fields or (None,) * 7)))
    ok, diff = same_rows(got, expected)
    assert ok, diff


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accounting_law_and_positions(spark, folder):
    path = tables_dir(folder)
    acct = line_jobs.ingest_line_accounting(spark, path).collect()
    for r in acct:
        assert r.lines == r.blank + r.parsed + r.no_match + r.bad_timestamp + r.bad_response_time
    lines = line_jobs.landed_lines(spark, path)
    distinct = lines.select("source_file", "line_no").distinct().count()
    assert sum(r.lines for r in acct) == distinct
    parsed = line_jobs.parse_log_lines(spark, path)
    rejected = line_jobs.rejected_lines(spark, path)
    assert parsed.count() == sum(r.parsed for r in acct)
    assert rejected.count() == sum(r.no_match + r.bad_timestamp + r.bad_response_time for r in acct)
    assert parsed.select("source_file", "line_no").distinct().count() == parsed.count()


def test_clean_lines_match_python_strip(spark):
    path = tables_dir("odd")
    got = line_jobs.clean_lines(spark, path).collect()
    seen, expected = set(), []
    for row in line_jobs.landed_lines(spark, path).collect():
        key = (row.source_file, row.line_no)
        text = ref.strip(row.value)
        if key not in seen and text:
            expected.append((row.source_file, row.line_no, text))
        seen.add(key)
    ok, diff = same_rows(got, expected)
    assert ok, diff


def test_frequent_errors_from_lines_match_brute_force(spark):
    path = tables_dir("sf0.01")
    cutoff = dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc)
    counts, seen = {}, set()
    for row in line_jobs.landed_lines(spark, path).collect():
        key = (row.source_file, row.line_no)
        if key in seen:
            continue
        seen.add(key)
        outcome, f = ref.classify(row.value)
        if outcome == "parsed" and f[0] >= cutoff and f[1] in ("ERROR", "CRITICAL"):
            counts[f[6]] = counts.get(f[6], 0) + 1
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    expected = [(i + 1, m, c) for i, (m, c) in enumerate(top)]
    got = line_jobs.frequent_errors_from_lines(spark, path).orderBy("rank").collect()
    assert [tuple(r) for r in got] == expected
    assert len(expected) == 5


def test_ingest_is_idempotent_and_quarantines(spark, tmp_path):
    from logweave.plans.ingest import ingest_lines, ingested_schema
    from logweave.sources.store import read_batches

    values = [BASE, BASE.replace("2024-01-01", "2024-02-30"), "   ", BASE.replace("INFO", "ERROR")]
    lines = _lines(spark, values + values[:1])
    lines = lines.union(_lines(spark, values[:1]))
    store, quarantine = str(tmp_path / "store"), str(tmp_path / "q")
    first = ingest_lines(lines, store, quarantine, "b1")
    again = ingest_lines(lines, store, quarantine, "b1")
    # Line 4 repeats line 0's text at a new position: a separate line.
    assert (first.written, first.rejected) == (3, 1) == (again.written, again.rejected)
    rows = read_batches(spark, store, ingested_schema(ops.POSITION)).collect()
    assert sorted(r.line_no for r in rows) == [0, 3, 4]
    assert {r.log_date for r in rows} == {dt.date(2024, 1, 1)}
    q = line_jobs.read_quarantine(spark, quarantine).collect()
    assert [(r.line_no, r.reason) for r in q] == [(1, "bad_timestamp")]


def test_archive_keeps_exact_text(spark):
    path = tables_dir("odd")
    got = line_jobs.archive_raw_lines(spark, path).collect()
    seen, expected = set(), []
    for row in line_jobs.landed_lines(spark, path).collect():
        key = (row.source_file, row.line_no)
        if key not in seen:
            expected.append((row.value,))
        seen.add(key)
    ok, diff = same_rows(got, expected)
    assert ok, diff
