"""Partial sums of the log store, kept by a stream and added up by panels."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logweave.operators import metrics, rollup
from logweave.sources.tables import read_log_records, table_path
from logweave.streaming.common import wait
from logweave.streaming.rollup import add_to_sums, read_sums, start_rollup
from tests.compare import same_rows
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def logs(spark):
    return read_log_records(spark, table_path(tables_dir("odd"), "log_records"))


def _same(left, right):
    ok, diff = same_rows(left.collect(), right.collect())
    assert ok, diff


def test_stream_equals_sums_of_the_whole_table_across_restarts(spark, logs, tmp_path):
    landing, sums, ckpt = (str(tmp_path / n) for n in ("in", "sums", "ckpt"))
    for part in range(3):
        # Every part has rows of all days, so each trigger changes all sums.
        logs.where(F.pmod(F.xxhash64(*logs.columns), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(landing)
        wait(start_rollup(spark, landing, sums, ckpt, available_now=True))
    _same(read_sums(spark, sums), rollup.rollup(logs))
    # Two slots for each day at most, however many triggers there were.
    assert all(len(os.listdir(f"{sums}/{day}")) <= 2 for day in os.listdir(sums) if day.startswith("day="))


def test_replays_count_once_and_other_days_are_left_alone(spark, logs, tmp_path):
    sums = str(tmp_path / "sums")
    one, two = logs.where("log_date < '2026-03-05'"), logs.where("log_date >= '2026-03-05'")
    for version, rows in enumerate([one, one, two]):
        add_to_sums(rows, sums, "s", version)
        add_to_sums(rows, sums, "s", version)
    _same(read_sums(spark, sums), rollup.rollup(one.unionAll(one).unionAll(two)))
    before = {day: os.stat(f"{sums}/{day}").st_mtime_ns for day in os.listdir(sums) if day.startswith("day=")}
    add_to_sums(two.where("timestamp >= '2026-03-06' and timestamp < '2026-03-07'"), sums, "s", 3)
    changed = {day for day, when in before.items() if os.stat(f"{sums}/{day}").st_mtime_ns != when}
    assert changed == {"day=2026-03-06"}
    with pytest.raises(ValueError, match="another stream"):
        add_to_sums(one, sums, "other", 0)


def test_panels_from_sums_equal_panels_from_rows(logs):
    sums = rollup.rollup(logs)
    _same(rollup.log_volume(sums), metrics.log_volume(logs))
    _same(rollup.service_health(sums), metrics.service_health(logs))
