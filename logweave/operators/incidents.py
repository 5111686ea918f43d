"""Error incidents of the log history, and a catalog of all errors in it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.anomalies import MAX_ERROR_PCT, MIN_ROWS
from logweave.operators.filters import is_error_rate_level
from logweave.operators.topk import error_messages

_HOUR = dt.timedelta(hours=1)
# Hours an hour apart overlap when each lasts this long; hours further apart don't.
_TOUCHING = "90 minutes"


def bad_hours(logs: DataFrame) -> DataFrame:
    """Clock hours with enough rows and too many of them exactly ERROR."""
    hourly = logs.groupBy(F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("total_logs"), F.count_if(is_error_rate_level()).alias("error_rows")
    )
    rate = F.lit(100.0) * F.col("error_rows") / F.col("total_logs")
    return hourly.withColumn("rate", rate).where(
        (F.col("total_logs") >= MIN_ROWS) & (F.col("rate") > MAX_ERROR_PCT)
    )


def error_incidents(logs: DataFrame) -> DataFrame:
    """Bad hours that follow one another, each series as one incident.

    Per incident: its start and end, its rows, its ERROR rows, the highest
    hourly rate, and the service and the message with the most ERROR rows (the
    first by code point of equals; null if no such row has one).  A single hour
    that is not bad, an empty one too, ends an incident.

    The history is reduced to one row per hour before hours are joined to
    incidents.  ERROR rows are counted by hour, service and message before they
    meet the incidents, so a single busy service or message is summed up early.
    """
    incidents = (
        bad_hours(logs)
        .groupBy(F.session_window("hour_start", _TOUCHING).alias("series"))
        .agg(
            F.min("hour_start").alias("incident_start"),
            (F.max("hour_start") + F.lit(_HOUR)).alias("incident_end"),
            F.sum("total_logs").alias("total_logs"),
            F.sum("error_rows").alias("error_rows"),
            F.max("rate").alias("peak_rate"),
        )
        .drop("series")
    )
    hours = incidents.select(
        "incident_start",
        F.explode(F.sequence(F.col("incident_start"), F.col("incident_end") - F.lit(_HOUR), F.lit(_HOUR))).alias("hour_start"),
    )
    counts = (
        logs.where(is_error_rate_level())
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour_start"), "service", "message")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    leaders = None
    for name in ("service", "message"):
        per_value = (
            counts.where(F.col(name).isNotNull())
            .join(hours, "hour_start")
            .groupBy("incident_start", name)
            .agg(F.sum("n").alias("n"))
        )
        most = F.min(F.struct((-F.col("n")).alias("order"), F.col(name).alias("name"))).getField("name")
        top = per_value.groupBy("incident_start").agg(most.alias(f"top_{name}"))
        leaders = top if leaders is None else leaders.join(top, "incident_start", "full")
    return incidents.join(leaders, "incident_start", "left").select(
        "incident_start", "incident_end", "total_logs", "error_rows", "peak_rate", "top_service", "top_message"
    )


def error_catalog(logs: DataFrame) -> DataFrame:
    """Every distinct error message with its rows, age and reach.

    Errors are ERROR and CRITICAL rows with a message.  Users and services are
    counted exactly, each in two steps: first one row per message and user (or
    service), then one per message.  A message that holds most errors is so
    spread over its users first, and no row is copied for the second count.
    """
    errors = error_messages(logs)
    per_user = errors.groupBy("message", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    users = per_user.groupBy("message").agg(
        F.sum("n").alias("count"),
        F.count("user_id").alias("affected_users"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )
    per_service = errors.select("message", "service").distinct()
    services = per_service.groupBy("message").agg(F.count("service").alias("affected_services"))
    return users.join(services, "message").select(
        "message", "count", "affected_users", "affected_services", "first_seen", "last_seen"
    )
