"""History jobs, the analysis report, and the store, export and render sinks."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from logweave.functions.text import strip_line
from logweave.operators import lines as line_ops
from logweave.plans import history_jobs, range_jobs, report_jobs
from logweave.sources.tables import read_log_records, table_path
from tests.compare import rows_of, same_rows
from tests.conftest import duck, tables_dir

UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_statistics_matches_sql(spark, folder):
    path = tables_dir(folder)
    got = history_jobs.hourly_statistics(spark, path).collect()
    ok, diff = same_rows(got, duck(path).execute(history_jobs.HOURLY_STATISTICS_SQL).fetchall())
    assert ok, diff


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_backfill_matches_sql(spark, folder):
    path = tables_dir(folder)
    got = history_jobs.hourly_anomaly_backfill(spark, path).collect()
    expected = duck(path).execute(history_jobs.HOURLY_ANOMALY_BACKFILL_SQL).fetchall()
    assert expected
    ok, diff = same_rows(got, expected)
    assert ok, diff


def test_backfill_finds_incident_hours(spark):
    got = history_jobs.hourly_anomaly_backfill(spark, tables_dir("sf0.01")).collect()
    hours = {(r.hour_end.replace(tzinfo=UTC), r.type) for r in got}
    assert (dt.datetime(2026, 3, 3, 15, tzinfo=UTC), "High Error Rate") in hours


def test_statistics_matches_python(spark):
    path = tables_dir("odd")
    [row] = range_jobs.statistics(spark, path).collect()
    con = duck(path)
    recent = f"({range_jobs.HOUR_RANGE_SQL})"
    total, avg, mx, mn, errors = con.execute(
        f"SELECT count(*), avg(response_time), max(response_time), min(response_time), "
        f"count_if(level IN ('ERROR','CRITICAL')) FROM {recent}"
    ).fetchone()
    levels = dict(con.execute(f"SELECT level, count(*) FROM {recent} WHERE level IS NOT NULL GROUP BY 1").fetchall())
    services = dict(con.execute(f"SELECT service, count(*) FROM {recent} WHERE service IS NOT NULL GROUP BY 1").fetchall())
    assert (row.total_logs, row.max_response_time, row.min_response_time, row.error_count) == (total, mx, mn, errors)
    assert row.avg_response_time == pytest.approx(avg)
    assert row.log_levels == levels and row.services == services
    assert row.timestamp.replace(tzinfo=UTC) == dt.datetime(2026, 3, 8, tzinfo=UTC)


def test_report_sections_and_file(spark):
    path = tables_dir("sf0.01")
    [report] = report_jobs.analysis_report(spark, path).collect()
    [stats] = range_jobs.statistics(spark, path).collect()
    assert rows_of([report.statistics]) == rows_of([stats])
    anomalies = range_jobs.anomalies(spark, path).collect()
    assert [a.type for a in report.anomalies] == sorted((a.type for a in anomalies), key=lambda t: t != "High Response Time")
    assert rows_of(report.anomalies) == rows_of(sorted(anomalies, key=lambda a: a.type != "High Response Time"))
    peak = {r.hour: r["count"] for r in range_jobs.peak_hours(spark, path).collect()}
    assert report.peak_hours == peak
    top = range_jobs.frequent_errors(spark, path).orderBy("rank").collect()
    assert [(e.message, e["count"]) for e in report.frequent_errors] == [(t.message, t["count"]) for t in top]
    # Laws of a non-empty report.
    s = report.statistics
    assert sum(s.log_levels.values()) <= s.total_logs and sum(s.services.values()) <= s.total_logs
    assert s.min_response_time <= s.avg_response_time <= s.max_response_time
    assert sum(report.peak_hours.values()) >= s.total_logs


def test_report_json_keeps_nulls_and_name(spark, tmp_path):
    logs = read_log_records(spark, table_path(tables_dir("sf0.001"), "log_records"))
    as_of = dt.datetime(2030, 1, 2, 3, 4, 5, tzinfo=UTC)
    [report] = report_jobs.generate_report(spark, logs, str(tmp_path), as_of).collect()
    assert report.statistics is None and report.anomalies == [] and report.peak_hours == {}
    part = tmp_path / "report_20300102_030405.json"
    assert os.path.isfile(part)
    doc = json.loads(open(part, encoding="utf-8").read())
    assert doc["statistics"] is None and doc["frequent_errors"] == []
    assert doc["generated_at"].startswith("2030-01-02T03:04:05")


def test_report_latencies_are_numbers(spark, tmp_path):
    logs = read_log_records(spark, table_path(tables_dir("sf0.01"), "log_records"))
    as_of = dt.datetime(2026, 3, 8, tzinfo=UTC)
    report_jobs.generate_report(spark, logs, str(tmp_path), as_of).collect()
    part = tmp_path / "report_20260308_000000.json"
    doc = json.loads(open(part, encoding="utf-8").read())
    assert isinstance(doc["statistics"]["max_response_time"], int)
    assert doc["anomalies"][0]["type"] == "High Response Time"
    assert "rate" in doc["anomalies"][0] and doc["anomalies"][0]["rate"] is None


def test_append_compact_and_export_keep_rows(spark):
    path = tables_dir("odd")
    source = read_log_records(spark, table_path(path, "log_records")).collect()
    appended = report_jobs.append_log_store(spark, path)
    ok, diff = same_rows(appended.collect(), source)
    assert ok, diff
    compacted = report_jobs.compact_log_store(spark, path)
    ok, diff = same_rows(compacted.collect(), source)
    assert ok, diff
    plan = compacted.where(F.col("log_date") >= "2026-03-07")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(log_date" in plan
    exported = report_jobs.export_recent_logs_csv(spark, path).collect()
    expected = range_jobs.scan_lookback(spark, path).drop("log_date").collect()
    ok, diff = same_rows(exported, expected)
    assert ok, diff


def test_append_is_idempotent_per_batch(spark, tmp_path):
    from logweave.sources.store import append_log_store, read_log_store

    logs = read_log_records(spark, table_path(tables_dir("sf0.001"), "log_records"))
    store = str(tmp_path / "store")
    assert append_log_store(logs, store, "b1") and append_log_store(logs, store, "b1")
    assert read_log_store(spark, store).count() == logs.count()
    assert not append_log_store(logs.limit(0), store, "b2")
    append_log_store(logs, store, "b3")
    assert read_log_store(spark, store).count() == 2 * logs.count()


def test_rendered_lines_parse_back(spark):
    path = tables_dir("sf0.01")
    fields = ["timestamp", "level", "service", "user_id", "ip_address", "response_time", "message"]
    records = read_log_records(spark, table_path(path, "log_records"))
    complete = records.dropna(subset=fields)
    rendered = report_jobs.render_log_lines(spark, path)
    assert rendered.count() == complete.count()
    word = r"^[\p{L}\p{N}_]+$"
    fits = complete.where(
        F.col("level").rlike(word) & F.col("service").rlike(word) & F.col("user_id").rlike(word)
        & F.col("ip_address").rlike(r"^[0-9.]+$") & (F.col("response_time") >= 0)
        & (strip_line(F.col("message")) == F.col("message")) & (F.col("message") != "")
    )
    lines = line_ops.render_log_lines(fits).select(
        F.lit("f").alias("source_file"), F.monotonically_increasing_id().alias("line_no"), "value"
    )
    parsed = line_ops.classify_lines(lines)
    assert parsed.where("outcome != 'parsed'").count() == 0
    expected = fits.select(F.date_trunc("millisecond", "timestamp").alias("timestamp"), *fields[1:])
    ok, diff = same_rows(parsed.select(*fields).collect(), expected.collect())
    assert ok, diff


def test_compaction_refuses_its_own_input_and_reruns(spark, tmp_path):
    from logweave.sources.store import append_log_store, compact_log_store, read_log_store

    logs = read_log_records(spark, table_path(tables_dir("sf0.001"), "log_records"))
    store = str(tmp_path / "store")
    append_log_store(logs, store, "b1")
    with pytest.raises(ValueError):
        compact_log_store(read_log_store(spark, store), store)
    target = str(tmp_path / "compacted")
    compact_log_store(read_log_store(spark, store), target)
    compact_log_store(read_log_store(spark, store), target)
    assert read_log_store(spark, target).count() == logs.count()


def test_a_compacted_store_takes_new_batches_and_knows_its_old_ones(spark, tmp_path):
    from logweave.sources.store import append_log_store, compact_log_store, read_log_store, store_batches

    logs = read_log_records(spark, table_path(tables_dir("odd"), "log_records"))
    n = logs.count()
    paths = [str(tmp_path / name) for name in ("store", "once", "twice")]
    append_log_store(logs, paths[0], "first")
    for batch, source, target in (("second", *paths[:2]), ("third", *paths[1:])):
        compact_log_store(read_log_store(spark, source), target, batches=store_batches(spark, source))
        assert append_log_store(logs, target, batch)
        assert not append_log_store(logs, target, "first")
    assert not append_log_store(logs, paths[2], "second")
    assert append_log_store(logs, paths[2], "third")
    assert read_log_store(spark, paths[2]).count() == 3 * n
    assert {r[0] for r in store_batches(spark, paths[2]).collect()} == {"first", "second", "third"}
