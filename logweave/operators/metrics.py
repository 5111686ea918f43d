"""Aggregations over a range of log records.

Each function takes rows already restricted to a range (see
:func:`logweave.operators.filters.lookback`) and aggregates with built-in
functions, so Spark combines partial aggregates before any shuffle.  Null
keys never form groups; repeated rows count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.functions.timecols import bucket_start
from logweave.operators.filters import is_error, is_error_rate_level

VOLUME_BUCKET_MINUTES = 5
HISTOGRAM_MAX_BINS = 30


def total_logs(logs: DataFrame) -> DataFrame:
    """``total_logs``: every row, null fields and repeats included."""
    return logs.agg(F.count(F.lit(1)).alias("total_logs"))


def key_counts(logs: DataFrame, key: str) -> DataFrame:
    """``(key, count)`` per non-null value of ``key``, compared exactly."""
    return logs.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def level_counts(logs: DataFrame) -> DataFrame:
    """Rows per level (``INFO``, ``info`` and ``Info`` are three levels)."""
    return key_counts(logs, "level")


def service_counts(logs: DataFrame) -> DataFrame:
    """Rows per service."""
    return key_counts(logs, "service")


def level_share(logs: DataFrame) -> DataFrame:
    """Each level's count and percentage of the rows with a level.

    The denominator is a scalar subquery over the few aggregated rows.
    """
    counts = level_counts(logs)
    leveled = counts.agg(F.sum("count").alias("total")).scalar()
    return counts.select("level", "count", (F.lit(100.0) * F.col("count") / leveled).alias("share"))


def response_time_stats(logs: DataFrame) -> DataFrame:
    """Unrounded mean, maximum and minimum of non-null latencies (nulls if none)."""
    rt = F.col("response_time")
    return logs.agg(
        F.avg(rt).alias("avg_response_time"),
        F.max(rt).alias("max_response_time"),
        F.min(rt).alias("min_response_time"),
    )


def error_count(logs: DataFrame) -> DataFrame:
    """ERROR and CRITICAL rows."""
    return logs.agg(F.count_if(is_error()).alias("error_count"))


def active_services(logs: DataFrame) -> DataFrame:
    """Exact number of distinct non-null services."""
    return logs.agg(F.count_distinct("service").alias("active_services"))


def errors_by_service(logs: DataFrame) -> DataFrame:
    """ERROR and CRITICAL rows per service; error-free services are absent."""
    return key_counts(logs.where(is_error()), "service")


def error_rate(logs: DataFrame) -> DataFrame:
    """``total``, ``error_rows`` (exactly ERROR) and their unrounded percentage."""
    return logs.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_error_rate_level()).alias("error_rows"),
    ).select(
        "total",
        "error_rows",
        F.try_divide(F.lit(100.0) * F.col("error_rows"), F.col("total")).alias("rate"),
    )


def peak_hours(logs: DataFrame) -> DataFrame:
    """Rows per UTC hour of day; the same hour on different dates adds up."""
    return (
        logs.groupBy(F.hour("timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("hour")
    )


def dashboard_kpis(logs: DataFrame) -> DataFrame:
    """The four headline numbers; no row at all when the range is empty.

    The mean latency is rounded half to even to whole milliseconds.
    """
    return (
        logs.agg(
            F.count(F.lit(1)).alias("total_logs"),
            F.count_if(is_error()).alias("error_count"),
            F.rint(F.avg("response_time")).alias("avg_response_time_ms"),
            F.count_distinct("service").alias("active_services"),
        )
        .where(F.col("total_logs") > 0)
    )


def service_health(logs: DataFrame) -> DataFrame:
    """Per service: volume, errors, error rate and latency."""
    return (
        logs.where(F.col("service").isNotNull())
        .groupBy("service")
        .agg(
            F.count(F.lit(1)).alias("total_logs"),
            F.count_if(is_error()).alias("error_count"),
            F.count_if(is_error_rate_level()).alias("_rate_rows"),
            F.avg("response_time").alias("avg_response_time"),
            F.max("response_time").alias("max_response_time"),
        )
        .select(
            "service",
            "total_logs",
            "error_count",
            (F.lit(100.0) * F.col("_rate_rows") / F.col("total_logs")).alias("error_rate"),
            "avg_response_time",
            "max_response_time",
        )
    )


def hourly_statistics(logs: DataFrame) -> DataFrame:
    """The report's statistics per UTC clock hour holding at least one row."""
    rt = F.col("response_time")
    return (
        logs.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("total_logs"),
            F.count_if(is_error()).alias("error_count"),
            F.count_if(is_error_rate_level()).alias("_rate_rows"),
            F.avg(rt).alias("avg_response_time"),
            F.max(rt).alias("max_response_time"),
            F.min(rt).alias("min_response_time"),
        )
        .select(
            "hour_start",
            "total_logs",
            "error_count",
            (F.lit(100.0) * F.col("_rate_rows") / F.col("total_logs")).alias("error_rate"),
            "avg_response_time",
            "max_response_time",
            "min_response_time",
        )
    )


def volume_counts(logs: DataFrame, keys: list[str] | None = None, minutes: int = VOLUME_BUCKET_MINUTES) -> DataFrame:
    """Rows per clock-aligned bucket (and per ``keys``), without gap filling."""
    keys = keys or []
    return logs.groupBy(*keys, bucket_start(F.col("timestamp"), minutes).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("count")
    )


def fill_bucket_gaps(counts: DataFrame, keys: list[str] | None = None, minutes: int = VOLUME_BUCKET_MINUTES) -> DataFrame:
    """Add zero-count buckets between each group's first and last bucket.

    Buckets are not extended to the range's edges.  Works on the aggregated
    counts only: the span of each group is generated with ``sequence`` and
    joined back to its counts.
    """
    keys = keys or []
    step = F.make_dt_interval(mins=F.lit(minutes))
    spans = counts.groupBy(*keys).agg(
        F.min("bucket_start").alias("_first"), F.max("bucket_start").alias("_last")
    )
    every = spans.select(
        *keys, F.explode(F.sequence("_first", "_last", step)).alias("bucket_start")
    )
    return every.join(counts, [*keys, "bucket_start"], "left").select(
        *keys, "bucket_start", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def log_volume(logs: DataFrame, minutes: int = VOLUME_BUCKET_MINUTES) -> DataFrame:
    """Rows per 5-minute bucket from the first to the last busy bucket, gaps as 0."""
    return fill_bucket_gaps(volume_counts(logs, None, minutes), None, minutes)


def value_counts(logs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Non-null latencies collapsed to ``(keys..., response_time, count)``.

    Histograms and their bounds are then computed from this compact table
    rather than from the rows.
    """
    keys = keys or []
    return (
        logs.where(F.col("response_time").isNotNull())
        .groupBy(*keys, "response_time")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def histogram_from_values(values: DataFrame, keys: list[str] | None = None, max_bins: int = HISTOGRAM_MAX_BINS) -> DataFrame:
    """Equal-width integer bins from the minimum, at most ``max_bins``.

    ``w = (max - min) div max_bins + 1`` and a value ``x`` falls in the bin
    starting at ``min + ((x - min) div w) * w``.  Empty bins are omitted.
    """
    keys = keys or []
    x = F.col("response_time")
    bounds = values.groupBy(*keys).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    bounds = bounds.withColumn("_w", F.expr(f"(_hi - _lo) div {int(max_bins)} + 1"))
    if keys:
        placed = values.join(bounds, keys)
    else:
        row = bounds.select(F.struct("_lo", "_w").alias("b")).scalar()
        placed = values.withColumn("_lo", row.getField("_lo")).withColumn("_w", row.getField("_w"))
    start = F.expr("_lo + ((response_time - _lo) div _w) * _w")
    return (
        placed.groupBy(*keys, start.cast("bigint").alias("bin_start"), F.col("_w"))
        .agg(F.sum("count").cast("bigint").alias("count"))
        .select(*keys, "bin_start", (F.col("bin_start") + F.col("_w")).cast("bigint").alias("bin_end"), "count")
    )


def response_time_histogram(logs: DataFrame, max_bins: int = HISTOGRAM_MAX_BINS) -> DataFrame:
    """Latency distribution as at most ``max_bins`` equal-width integer bins."""
    return histogram_from_values(value_counts(logs), None, max_bins)
