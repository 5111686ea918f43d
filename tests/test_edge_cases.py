"""Hand-computed answers for the rules' edge cases, on small frames built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logweave.operators import anomalies as rules
from logweave.operators import approx, filters, metrics, per_request, topk
from logweave.plans.report import analysis_report, statistics
from logweave.schema import LOG_RECORD_SCHEMA

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 8, 12, 0, tzinfo=UTC)


def logs(spark, rows):
    """Made-up log rows for the test from (level, response_time[, timestamp[, service[, message]]])."""
    full = []
    for i, r in enumerate(rows):
        level, rt = r[0], r[1]
        ts = r[2] if len(r) > 2 else AS_OF - dt.timedelta(minutes=30, seconds=i)
        service = r[3] if len(r) > 3 else "svc"
        message = r[4] if len(r) > 4 else "m"
        full.append((ts, level, service, "USER_1", "10.0.0.1", rt, message, AS_OF, ts.date()))
    return spark.createDataFrame(full, LOG_RECORD_SCHEMA)


def latency(spark, rows):
    return [tuple(r) for r in rules.latency_findings(logs(spark, rows)).collect()]


def rate(spark, rows):
    return [tuple(r) for r in rules.error_rate_findings(logs(spark, rows)).collect()]


def test_one_outlier(spark):
    assert latency(spark, [("INFO", 100)] * 9 + [("INFO", 1000)]) == [(1, 759.21, 1000.0)]


def test_too_few_rows(spark):
    assert latency(spark, [("ERROR", 100)] * 8 + [("ERROR", 1000)]) == []
    assert rate(spark, [("ERROR", 100)] * 8 + [("ERROR", 1000)]) == []


def test_sample_not_population_deviation(spark):
    # threshold 1013.24 with the sample formula; the population one would fire.
    assert latency(spark, [("INFO", 100)] * 8 + [("INFO", 950), ("INFO", 1000)]) == []
    [row] = rules.latency_threshold(logs(spark, [("INFO", 100)] * 8 + [("INFO", 950), ("INFO", 1000)])).collect()
    assert round(row.threshold, 2) == 1013.24


def test_flat_latency(spark):
    assert latency(spark, [("INFO", 100)] * 10) == []


def test_null_latency_counts_as_a_row(spark):
    assert latency(spark, [("INFO", 100)] * 8 + [("INFO", 1000), ("INFO", None)]) == [(1, 800.0, 1000.0)]


def test_one_latency_has_no_threshold(spark):
    assert latency(spark, [("INFO", 100)] + [("INFO", None)] * 9) == []
    assert rules.slow_requests(logs(spark, [("INFO", 100)] + [("INFO", None)] * 9)).count() == 0


def test_no_latency_stats_are_null(spark):
    [row] = metrics.response_time_stats(logs(spark, [("INFO", None)] * 10)).collect()
    assert tuple(row) == (None, None, None)
    [stats] = statistics(logs(spark, [("INFO", None)] * 10), AS_OF).collect()
    assert stats.total_logs == 10 and stats.avg_response_time is None


def test_error_rate_limit_is_strict(spark):
    assert rate(spark, [("ERROR", 100)] * 3 + [("INFO", 100)] * 17) == []
    assert rate(spark, [("ERROR", 100)] * 4 + [("INFO", 100)] * 16) == [(4, 20.0)]


def test_critical_counts_as_error_but_not_in_rate(spark):
    frame = logs(spark, [("CRITICAL", 100)] * 10 + [("INFO", 100)] * 10)
    assert metrics.error_count(frame).first().error_count == 10
    assert rules.error_rate_findings(frame).count() == 0
    lower = logs(spark, [("error", 100)] * 10 + [("INFO", 100)] * 10)
    assert metrics.error_count(lower).first().error_count == 0


def test_lookback_edges(spark):
    cutoff = AS_OF - dt.timedelta(hours=1)
    rows = [("INFO", 1, cutoff), ("INFO", 2, cutoff - dt.timedelta(milliseconds=1)), ("INFO", 3, AS_OF + dt.timedelta(hours=1))]
    kept = filters.lookback(logs(spark, rows), AS_OF, 1).select("response_time").collect()
    assert sorted(r.response_time for r in kept) == [1, 3]


def test_hours_fold_across_dates(spark):
    as_of = dt.datetime(2026, 3, 8, 13, 30, tzinfo=UTC)
    rows = [("INFO", 1, dt.datetime(2026, 3, 7, 13, 45, tzinfo=UTC)), ("INFO", 2, dt.datetime(2026, 3, 8, 13, 15, tzinfo=UTC))]
    got = metrics.peak_hours(filters.lookback(logs(spark, rows), as_of, 24)).collect()
    assert [tuple(r) for r in got] == [(13, 2)]


def test_volume_gaps_are_filled_between_busy_buckets(spark):
    base = dt.datetime(2026, 3, 8, 10, 0, tzinfo=UTC)
    rows = [("INFO", 1, base), ("INFO", 1, base + dt.timedelta(minutes=4, seconds=59, milliseconds=999)),
            ("INFO", 1, base + dt.timedelta(minutes=15))]
    got = [(r.bucket_start.minute, r["count"]) for r in metrics.log_volume(logs(spark, rows)).orderBy("bucket_start").collect()]
    assert got == [(0, 2), (5, 0), (10, 0), (15, 1)]


def test_ties_break_by_message(spark):
    rows = [("ERROR", 1, AS_OF, "svc", m) for m in "fedcba"]
    got = [r.message for r in topk.frequent_errors(logs(spark, rows)).orderBy("rank").collect()]
    assert got == ["a", "b", "c", "d", "e"]


def test_duplicates_count_and_null_keys_are_left_out(spark):
    rows = [("INFO", 1, AS_OF), ("INFO", 1, AS_OF), (None, 1, AS_OF)]
    [stats] = statistics(logs(spark, rows), AS_OF).collect()
    assert stats.total_logs == 3 and stats.log_levels == {"INFO": 2}
    assert [tuple(r) for r in metrics.level_share(logs(spark, rows)).collect()] == [("INFO", 2, 100.0)]


def test_histogram_bins(spark):
    rows = [("INFO", x) for x in (0, 1, 29, 30, 31, 59, 61, None)]
    got = [tuple(r) for r in metrics.response_time_histogram(logs(spark, rows)).orderBy("bin_start").collect()]
    # w = (61 - 0) div 30 + 1 = 3
    assert got == [(0, 3, 2), (27, 30, 1), (30, 33, 2), (57, 60, 1), (60, 63, 1)]


def test_empty_report(spark):
    [report] = analysis_report(logs(spark, [("INFO", 1)]).limit(0), AS_OF).collect()
    assert report.statistics is None and report.anomalies == [] and report.peak_hours == {} and report.frequent_errors == []


def test_dashboard_mean_rounds_half_to_even(spark):
    [row] = metrics.dashboard_kpis(logs(spark, [("INFO", 1), ("INFO", 2)])).collect()
    assert row.avg_response_time_ms == 2.0
    [row] = metrics.dashboard_kpis(logs(spark, [("INFO", 2), ("INFO", 3)])).collect()
    assert row.avg_response_time_ms == 2.0
    assert metrics.dashboard_kpis(logs(spark, [("INFO", 1)]).limit(0)).count() == 0


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    rows = [(lvl, rt, AS_OF - dt.timedelta(minutes=i % 50), f"s{i % 4}", f"m{i % 3}")
            for i, (lvl, rt) in enumerate([("ERROR", 900), ("INFO", 100), ("CRITICAL", 50), ("INFO", None)] * 10)]
    base = logs(spark, rows)
    spread = base.repartition(partitions)
    for op in (metrics.level_counts, metrics.service_health, metrics.log_volume, rules.anomalies, topk.frequent_errors):
        assert sorted(map(tuple, op(base).collect())) == sorted(map(tuple, op(spread).collect()))


def test_level_filter_is_exact(spark):
    frame = logs(spark, [("ERROR", 1), ("error", 2), ("CRITICAL", 3), (None, 4)])
    assert [r.response_time for r in filters.level_rows(frame, "ERROR").collect()] == [1]
    assert sorted(r.response_time for r in filters.error_rows(frame).collect()) == [1, 3]
    assert filters.project_logs(frame).columns[-1] == "ingestion_time"


def test_lookback_keeps_rows_whose_partition_date_is_a_day_off(spark):
    ts = dt.datetime(2026, 3, 5, 2, 43, tzinfo=UTC)
    # A made-up row filed under the previous (local) date.
    row = (ts, "INFO", "svc", "USER_1", "10.0.0.1", 1, "m", ts, dt.date(2026, 3, 4))
    frame = spark.createDataFrame([row], LOG_RECORD_SCHEMA)
    assert filters.lookback(frame, dt.datetime(2026, 3, 5, 3, 0, tzinfo=UTC), 1).count() == 1


def test_very_large_latencies_have_a_mean(spark):
    rows = logs(spark, [("INFO", 2**63 - 1), ("INFO", 2**63 - 1)]).withColumn("request_id", F.lit(1))
    [row] = per_request.kpis_per_request(rows).collect()
    assert row["avg_response_time_ms"] == float(2**63)


def test_latency_quantiles_of_each_service(spark):
    rows = [("INFO", i, AS_OF, "a") for i in range(1, 101)] + [("INFO", None, AS_OF, "b"), ("INFO", 5, AS_OF, None)]
    got = sorted(tuple(r) for r in approx.service_latency_quantiles(logs(spark, rows)).collect())
    assert got == [("a", 50, 90, 99), ("b", None, None, None)]
