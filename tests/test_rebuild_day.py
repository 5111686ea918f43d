"""Rebuilding one day of the store from kept raw lines."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from logweave.operators.lines import parse_log_lines
from logweave.plans import report_jobs
from logweave.plans.ingest import ingest_lines, rebuild_day
from logweave.schema import LOG_LINE_SCHEMA, LOG_RECORD_SCHEMA, PARSED_FIELDS
from logweave.sources.store import append_log_store, read_log_store
from logweave.sources.tables import read_log_lines, read_log_records, table_path
from tests.compare import same_rows
from tests.conftest import tables_dir

UTC = dt.timezone.utc
DAY = dt.date(2026, 3, 3)


def _files(store):
    return {
        os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
        for folder, _, names in os.walk(store)
        for name in names
        if "log_date=" in folder and f"log_date={DAY}" not in folder
    }


def test_only_the_day_changes(spark, tmp_path):
    store, path = str(tmp_path / "store"), tables_dir("odd")
    records = read_log_records(spark, table_path(path, "log_records"))
    lines = read_log_lines(spark, table_path(path, "log_lines"))
    append_log_store(records, store, "one")
    append_log_store(records.limit(100), store, "two")
    others = read_log_store(spark, store).where(F.col("log_date") != F.lit(DAY)).collect()
    before = _files(store)
    for when in (dt.datetime(2026, 4, 1, tzinfo=UTC), dt.datetime(2026, 4, 2, tzinfo=UTC)):
        written = rebuild_day(lines, store, DAY, load_time=when)
        after = read_log_store(spark, store)
        ok, diff = same_rows(after.where(F.col("log_date") != F.lit(DAY)).collect(), others)
        assert ok and _files(store) == before, diff
        day = after.where(F.col("log_date") == F.lit(DAY))
        expected = parse_log_lines(lines).where(F.to_date("timestamp") == F.lit(DAY)).select(*PARSED_FIELDS)
        ok, diff = same_rows(day.select(*PARSED_FIELDS).collect(), expected.collect())
        assert ok and written == day.count() > 0, diff
        assert [r[0].replace(tzinfo=UTC) for r in day.select("ingestion_time").distinct().collect()] == [when]
    assert rebuild_day(lines.limit(0), store, DAY) == 0
    assert read_log_store(spark, store).where(F.col("log_date") == F.lit(DAY)).count() == 0


def test_rebuilt_store_takes_further_loads(spark, tmp_path):
    store, quarantine = str(tmp_path / "store"), str(tmp_path / "q")

    def lines(*rows):
        # Made-up log lines for the test.
        texts = [f"{t} | INFO     | Svc                  | UserID: U | IP: 10.0.0.1        | ResponseTime: 1ms | Message: {m}" for t, m in rows]
        stamp = dt.datetime(2026, 3, 4, tzinfo=UTC)
        return spark.createDataFrame([("h", "f", i, stamp, x) for i, x in enumerate(texts)], LOG_LINE_SCHEMA)

    kept = lines(
        ("2026-03-02 23:59:59.999", "before"), ("2026-3-3 00:00:00.0", "short"), ("2026-03-03  23:59:59.999999", "end"),
        ("2026-03-04 00:00:00.000", "after"), ("2026-03-13 00:00:00.000", "2026-03-03 in the text"),
    )
    wrong = spark.createDataFrame([(None,) * 8 + (DAY,)] * 2, LOG_RECORD_SCHEMA)
    append_log_store(wrong, store, "wrong")
    assert rebuild_day(kept, store, DAY) == 2
    ingest_lines(lines(("2026-03-03 12:00:00.000", "late")), store, quarantine, "later")
    assert {r.message for r in read_log_store(spark, store).collect()} == {"short", "end", "late"}


def test_job_returns_the_rebuilt_store(spark):
    path = tables_dir("odd")
    got = report_jobs.rebuild_store_day(spark, path)
    kept = read_log_records(spark, table_path(path, "log_records")).where(F.col("log_date") != F.lit(DAY))
    ok, diff = same_rows(got.where(F.col("log_date") != F.lit(DAY)).collect(), kept.collect())
    assert ok, diff
