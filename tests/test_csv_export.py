"""The CSV export keeps text, nulls and times exactly."""

from __future__ import annotations

import datetime as dt

from logweave.schema import LOG_RECORD_SCHEMA
from logweave.sources.exports import export_csv, read_csv_export
from logweave.plans.report_jobs import EXPORT_COLUMNS
from pyspark.sql.types import StructType

UTC = dt.timezone.utc


def test_text_nulls_and_times_round_trip(spark, tmp_path):
    t = dt.datetime(2026, 3, 7, 23, 59, 59, 123456, tzinfo=UTC)
    # Made-up rows for the test: quotes, outer spaces, empty text, a null,
    # pipes, commas and non-ASCII text.
    messages = ['say "hi"', "  lead", "trail  ", "", None, "a | b, c", "Überwachung café", '"', "back\\slash"]
    rows = [
        (t + dt.timedelta(microseconds=i), "INFO", "svc", "USER_1", "10.0.0.1", i, m, t, t.date())
        for i, m in enumerate(messages)
    ]
    frame = spark.createDataFrame(rows, LOG_RECORD_SCHEMA).select(*EXPORT_COLUMNS)
    count = export_csv(frame, str(tmp_path / "out"))
    assert count == len(messages)
    schema = StructType([LOG_RECORD_SCHEMA[c] for c in EXPORT_COLUMNS])
    back = read_csv_export(spark, str(tmp_path / "out"), schema).collect()
    got = sorted((r.response_time, r.message, r.timestamp.replace(tzinfo=UTC)) for r in back)
    assert got == [(i, m, t + dt.timedelta(microseconds=i)) for i, m in enumerate(messages)]
    header = open(next((tmp_path / "out").glob("part-*.csv")), encoding="utf-8").readline().strip()
    assert header == ",".join(EXPORT_COLUMNS)
