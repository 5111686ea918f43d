"""Dashboard range requests answered over the store as it stood at request time.

A request ``(request_id, requested_at, hours)`` sees the rows with
``timestamp >= requested_at - hours`` and ``ingestion_time <= requested_at``;
requests sharing a time stay separate.

The rows of all requests come from one scan and one equi-join on a time
band, never from a nested-loop or cross join.  A row stored at or after its
own time (``timestamp <= ingestion_time``) can only qualify when its
timestamp lies in ``[since, requested_at]``, so it carries the clock hour of
its timestamp and each request is expanded to the hours of that interval.
Rows dated after they were stored (clock skew, rare) carry a sentinel band
that every request also holds.  The exact conditions are a residual filter,
so candidates are close to the answer itself.  The band table (one row per
request and hour, plus one) is broadcast under a fixed size bound and joined
by a shuffle beyond it; every per-request answer is aggregated, partially
before its shuffle, right after the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timecols import hours_interval
from logweave.operators import metrics
from logweave.operators.filters import PARTITION_MARGIN, is_error
from logweave.operators.topk import (
    FREQUENT_ERRORS_TOP_N,
    RECENT_COLUMNS,
    RECENT_LOGS_N,
    TOP_SERVICES_N,
    error_messages,
    take_ranked_per_group,
)

REQUEST = ["request_id"]

# Up to this many requests, tables with one row per request are broadcast
# explicitly; beyond it Spark's shuffle joins, with adaptive skew splitting,
# take over.
BROADCAST_REQUESTS_MAX = 100_000
# Up to this many band rows (requests times hours) the band table is broadcast.
BROADCAST_BANDS_MAX = 1_000_000
# Band of rows dated after they were stored: every request holds it.
SKEWED_BAND = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)


def small_request_set(requests: DataFrame) -> bool:
    """Whether per-request side tables are small enough to always broadcast."""
    return requests.count() <= BROADCAST_REQUESTS_MAX


def request_ranges(requests: DataFrame) -> DataFrame:
    """``request_id``, ``since`` (inclusive start) and ``requested_at`` per request."""
    return requests.select(
        "request_id",
        (F.col("requested_at") - hours_interval(F.col("hours"))).alias("since"),
        "requested_at",
    )


def rows_per_request(logs: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request's rows: ``request_id`` plus the log columns, one row per match."""
    ranges = request_ranges(requests)
    hour = F.expr("INTERVAL 1 HOUR")
    hours_of = F.sequence(F.date_trunc("hour", "since"), F.date_trunc("hour", "requested_at"), hour)
    bounds = ranges.agg(
        F.sum(F.size(hours_of) + F.lit(1)).alias("bands"),
        F.unix_micros(F.min("since")).alias("since"),
        F.unix_micros(F.max("requested_at")).alias("last_request"),
        F.date_sub(F.to_date(F.min("since")), PARTITION_MARGIN.days).alias("first_day"),
    ).first()
    if bounds is None or bounds["since"] is None:
        return logs.limit(0).select(F.lit(None).cast("bigint").alias("request_id"), *logs.columns)
    skewed = F.lit(SKEWED_BAND)
    bands = ranges.select("*", F.explode(F.concat(hours_of, F.array(skewed))).alias("_band"))
    if bounds["bands"] <= BROADCAST_BANDS_MAX:
        bands = F.broadcast(bands)
    # Every qualifying row was stored by the latest request: a pushed-down
    # bound that lets Parquet statistics skip data stored later.
    candidates = logs.where(
        (F.col("log_date") >= F.lit(bounds["first_day"]))
        & (F.col("timestamp") >= F.timestamp_micros(F.lit(bounds["since"])))
        & (F.col("ingestion_time") <= F.timestamp_micros(F.lit(bounds["last_request"])))
    ).withColumn(
        "_band",
        F.when(F.col("timestamp") > F.col("ingestion_time"), skewed).otherwise(
            F.date_trunc("hour", "timestamp")
        ),
    )
    matched = candidates.join(bands, "_band").where(
        (F.col("timestamp") >= F.col("since")) & (F.col("ingestion_time") <= F.col("requested_at"))
    )
    return matched.select("request_id", *logs.columns)


def kpis_per_request(rows: DataFrame) -> DataFrame:
    """Per request with rows: total, errors, whole-ms mean latency, active services.

    Aggregated in two steps, per (request, service) and then per request, so
    the distinct-service count needs no separate distinct aggregation.
    """
    per_service = rows.groupBy("request_id", "service").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_error()).alias("errors"),
        F.sum(F.col("response_time").cast("double")).alias("rt_sum"),
        F.count("response_time").alias("rt_n"),
    )
    return per_service.groupBy("request_id").agg(
        F.sum("n").cast("bigint").alias("total_logs"),
        F.sum("errors").cast("bigint").alias("error_count"),
        F.rint(F.try_divide(F.sum("rt_sum"), F.sum("rt_n"))).alias("avg_response_time_ms"),
        F.count("service").alias("active_services"),
    )


def level_share_per_request(rows: DataFrame) -> DataFrame:
    """Per request and non-null level: count and percentage of the request's leveled rows."""
    counts = rows.where(F.col("level").isNotNull()).groupBy("request_id", "level").agg(
        F.count(F.lit(1)).alias("count")
    )
    per_request = Window.partitionBy("request_id")
    return counts.select(
        "request_id",
        "level",
        "count",
        (F.lit(100.0) * F.col("count") / F.sum("count").over(per_request)).alias("share"),
    )


def errors_by_service_per_request(rows: DataFrame) -> DataFrame:
    """Per request: ERROR and CRITICAL rows per non-null service."""
    return (
        rows.where(is_error() & F.col("service").isNotNull())
        .groupBy("request_id", "service")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_services_per_request(rows: DataFrame, top_n: int = TOP_SERVICES_N) -> DataFrame:
    """Per request: the busiest services with rank."""
    counts = (
        rows.where(F.col("service").isNotNull())
        .groupBy("request_id", "service")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return take_ranked_per_group(counts, REQUEST, [F.col("count").desc(), F.col("service").asc()], top_n)


def frequent_errors_per_request(rows: DataFrame, top_n: int = FREQUENT_ERRORS_TOP_N) -> DataFrame:
    """Per request: the most frequent error messages with rank."""
    counts = error_messages(rows).groupBy("request_id", "message").agg(F.count(F.lit(1)).alias("count"))
    return take_ranked_per_group(counts, REQUEST, [F.col("count").desc(), F.col("message").asc()], top_n)


def log_volume_per_request(rows: DataFrame, minutes: int = metrics.VOLUME_BUCKET_MINUTES) -> DataFrame:
    """Per request: 5-minute counts from its first to its last busy bucket."""
    counts = metrics.volume_counts(rows, REQUEST, minutes)
    return metrics.fill_bucket_gaps(counts, REQUEST, minutes)


def response_time_histogram_per_request(rows: DataFrame, max_bins: int = metrics.HISTOGRAM_MAX_BINS) -> DataFrame:
    """Per request: at most ``max_bins`` equal-width latency bins."""
    return metrics.histogram_from_values(metrics.value_counts(rows, REQUEST), REQUEST, max_bins)


def recent_logs_per_request(rows: DataFrame, n: int = RECENT_LOGS_N, broadcast_floors: bool = True) -> DataFrame:
    """Per request: the ``n`` newest rows with rank.

    A cheap first pass counts rows per request and second; the newest second
    at which a request has accumulated ``n`` rows is a safe time floor, so
    only rows at or after it are ranked.  The floors (one row per request)
    are broadcast when ``broadcast_floors`` (see :func:`small_request_set`),
    so the request rows are never shuffled by request for this join; the
    final ranking shuffles only each partition's first ``n`` rows per request.
    """
    second = F.date_trunc("second", "timestamp")
    per_second = rows.groupBy("request_id", second.alias("_second")).agg(F.count(F.lit(1)).alias("_n"))
    newest_first = Window.partitionBy("request_id").orderBy(F.col("_second").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    floors = (
        per_second.withColumn("_seen", F.sum("_n").over(newest_first))
        .groupBy("request_id")
        .agg(F.max(F.when(F.col("_seen") >= n, F.col("_second"))).alias("_floor"))
    )
    candidates = rows.join(F.broadcast(floors) if broadcast_floors else floors, "request_id").where(
        F.col("_floor").isNull() | (F.col("timestamp") >= F.col("_floor"))
    )
    order = [F.col("timestamp").desc()] + [F.col(c).asc_nulls_last() for c in RECENT_COLUMNS[1:]]
    return take_ranked_per_group(candidates.select("request_id", *RECENT_COLUMNS), REQUEST, order, n)
