"""Streaming jobs on small landed files: restarts, bad lines, late rows, replays."""

from __future__ import annotations

import datetime as dt

from logweave.operators.lines import POSITION
from logweave.plans.ingest import ingested_schema, quarantine_schema
from logweave.schema import LOG_LINE_SCHEMA, LOG_RECORD_SCHEMA
from logweave.sources.store import compact_log_store, read_batches, read_log_store, store_batches
from logweave.streaming import ingest, panels, volume
from logweave.streaming.common import remembered, wait
from logweave.streaming.positions import not_loaded

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 7, 23, 0, tzinfo=UTC)


def line(minute: int, level: str = "INFO", latency: int = 100, date: str = "2026-03-07") -> str:
    # A made-up log line for the test.
    return (
        f"{date} 23:{minute:02d}:00.000 | {level:<8} | Svc                  | UserID: USER_1 | "
        f"IP: 10.0.0.1        | ResponseTime: {latency}ms | Message: m{minute}"
    )


def land_lines(spark, folder, rows):
    frame = spark.createDataFrame(
        [("h", f, n, T0 + dt.timedelta(minutes=n), v) for f, n, v in rows], LOG_LINE_SCHEMA
    )
    frame.coalesce(1).write.mode("append").parquet(folder)


def test_ingest_survives_bad_lines_restarts_and_resent_copies(spark, tmp_path):
    landing, store, q, metrics, ckpt = (str(tmp_path / n) for n in ("in", "store", "q", "m", "ckpt"))
    land_lines(spark, landing, [("a", 1, line(1)), ("a", 2, line(2, date="2026-02-30")), ("a", 3, line(3))])
    wait(ingest.start_line_ingest(spark, landing, store, q, metrics, ckpt, available_now=True))
    # A re-sent copy of line 3, a new line, and equal text at a new position.
    land_lines(spark, landing, [("a", 3, line(3)), ("a", 4, line(4)), ("a", 5, line(1))])
    wait(ingest.start_line_ingest(spark, landing, store, q, metrics, ckpt, available_now=True))
    stored = read_batches(spark, store, ingested_schema(POSITION)).collect()
    assert sorted(r.line_no for r in stored) == [1, 3, 4, 5]
    assert len({r.ingestion_time for r in stored}) == 2
    rejected = read_batches(spark, q, quarantine_schema(POSITION)).collect()
    assert [(r.line_no, r.reason) for r in rejected] == [(2, "bad_timestamp")]
    counts = ingest.read_ingest_metrics(spark, metrics).collect()
    assert [(m.rows_written, m.rows_rejected) for m in counts] == [(2, 1), (2, 0)]


def test_streams_into_one_store_keep_each_others_batches(spark, tmp_path):
    store, q, compacted = (str(tmp_path / n) for n in ("store", "q", "compacted"))

    def load(name, target, minute):
        landing, metrics, ckpt = (str(tmp_path / f"{name}-{n}") for n in ("in", "m", "ckpt"))
        land_lines(spark, landing, [(name, 1, line(minute)), (name, 2, line(minute, date="2026-02-30"))])
        wait(ingest.start_line_ingest(spark, landing, target, q, metrics, ckpt, available_now=True))

    load("a", store, 1)
    load("b", store, 2)
    assert {r.message for r in read_log_store(spark, store).collect()} == {"m1", "m2"}
    compact_log_store(read_log_store(spark, store), compacted, batches=store_batches(spark, store))
    load("c", compacted, 3)
    assert {r.message for r in read_log_store(spark, compacted).collect()} == {"m1", "m2", "m3"}
    assert {r.source_file for r in read_batches(spark, q, quarantine_schema(POSITION)).collect()} == {"a", "b", "c"}


def test_a_file_that_lands_days_late_loads_in_full_and_once(spark, tmp_path):
    landing, store, q, metrics, ckpt = (str(tmp_path / n) for n in ("in", "store", "q", "m", "ckpt"))
    late = spark.createDataFrame([("h", "old", 1, T0 - dt.timedelta(hours=30), line(5))], LOG_LINE_SCHEMA)
    land_lines(spark, landing, [("a", 1, line(1))])
    wait(ingest.start_line_ingest(spark, landing, store, q, metrics, ckpt, available_now=True))
    for _ in range(2):  # the second time it is a re-sent copy
        late.write.mode("append").parquet(landing)
        wait(ingest.start_line_ingest(spark, landing, store, q, metrics, ckpt, available_now=True))
    stored = read_batches(spark, store, ingested_schema(POSITION)).collect()
    assert sorted((r.source_file, r.line_no) for r in stored) == [("a", 1), ("old", 1)]


def test_a_replayed_batch_finds_the_same_new_positions(spark, tmp_path):
    index = str(tmp_path / "positions")
    rows = spark.createDataFrame([("h", "a", 1, T0, "x"), ("h", "a", 2, T0, "y")], LOG_LINE_SCHEMA)
    for batch, found in (("0", 2), ("0", 2), ("1", 0)):
        assert not_loaded(rows, index, batch).count() == found


def test_an_empty_first_file_leaves_the_panels_running(spark, tmp_path):
    landing, store, out, ckpt = (str(tmp_path / n) for n in ("in", "store", "out", "ckpt"))
    spark.createDataFrame([], LOG_RECORD_SCHEMA).write.parquet(landing)
    panels.start_dashboard_stream(spark, landing, store, out, ckpt, as_of=T0, available_now=True).awaitTermination()
    assert read_log_store(spark, store).count() == 0


def test_a_replayed_trigger_keeps_its_time(spark, tmp_path):
    later = T0 + dt.timedelta(minutes=5, microseconds=7)
    assert remembered(spark, str(tmp_path / "moments"), "7", T0) == T0
    assert remembered(spark, str(tmp_path / "moments"), "7", later) == T0
    assert remembered(spark, str(tmp_path / "moments"), "8", later) == later
    assert remembered(spark, str(tmp_path / "moments"), "8", T0) == later


def land_records(spark, folder, rows):
    frame = spark.createDataFrame(
        [(ts, "INFO", "svc", "USER_1", "10.0.0.1", 100, "m", stored, ts.date()) for ts, stored in rows],
        LOG_RECORD_SCHEMA,
    )
    frame.coalesce(1).write.mode("append").parquet(folder)


def test_volume_counts_a_late_row(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "ckpt"))
    land_records(spark, landing, [(T0, T0), (T0 + dt.timedelta(minutes=1), T0 + dt.timedelta(minutes=1))])
    wait(volume.start_log_volume(spark, landing, out, ckpt, available_now=True))
    late = T0 - dt.timedelta(minutes=30)
    land_records(spark, landing, [(late, T0 + dt.timedelta(minutes=5))])
    wait(volume.start_log_volume(spark, landing, out, ckpt, available_now=True))
    got = {r.bucket_start.replace(tzinfo=UTC): r["count"] for r in volume.read_log_volume(spark, out).collect()}
    assert got == {T0: 2, late: 1}


def test_panel_stream_answers_and_replays_overwrite(spark, tmp_path):
    landing, store, out, ckpt = (str(tmp_path / n) for n in ("in", "store", "out", "ckpt"))
    as_of = T0 + dt.timedelta(hours=1)
    land_records(spark, landing, [(T0 + dt.timedelta(minutes=i), T0) for i in range(3)])
    wait(panels.start_dashboard_kpis_stream(spark, landing, store, out, ckpt, hours=2, as_of=as_of, available_now=True))
    # A row stored late, dated inside the two-hour range: the replayed answer counts it.
    land_records(spark, landing, [(T0 - dt.timedelta(minutes=30), T0)])
    wait(panels.start_dashboard_kpis_stream(spark, landing, store, out, ckpt, hours=2, as_of=as_of, available_now=True))
    [row] = panels.read_answer(spark, out, "kpis", as_of).collect()
    assert (row.total_logs, row.error_count, row.avg_response_time_ms, row.active_services) == (4, 0, 100.0, 1)
