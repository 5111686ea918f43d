"""Jobs over the whole log history: hourly statistics, past anomalies and incidents, all errors, silences and sessions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.timecols import as_utc
from logweave.operators import anomalies as rules
from logweave.operators import activity, incidents, metrics
from logweave.operators.filters import PARTITION_MARGIN
from logweave.plans.defaults import BACKFILL_HOURS, DEFAULT_AS_OF
from logweave.session import configure
from logweave.sources.tables import read_log_records, table_path

Moment = dt.datetime | str
_HOUR_MICROS = 3_600_000_000


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_log_records(spark, table_path(tables_dir, "log_records"))


def hourly_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, errors, error rate and latency per UTC clock hour of the whole store."""
    return metrics.hourly_statistics(_store(spark, tables_dir))


HOURLY_STATISTICS_SQL = (
    "SELECT timezone('UTC', date_trunc('hour', timezone('UTC', \"timestamp\"))) AS hour_start, "
    "count(*)::BIGINT AS total_logs, count_if(level IN ('ERROR', 'CRITICAL'))::BIGINT AS error_count, "
    "100.0::DOUBLE * count_if(level = 'ERROR') / count(*) AS error_rate, "
    "avg(response_time)::DOUBLE AS avg_response_time, max(response_time)::BIGINT AS max_response_time, "
    "min(response_time)::BIGINT AS min_response_time FROM log_records GROUP BY 1"
)


def hour_windows(logs: DataFrame, as_of: Moment, hours: int) -> DataFrame:
    """Rows of the ``hours`` one-hour windows ``[H - 1h, H)`` ending at ``as_of``,
    tagged with their window end ``hour_end``."""
    end = as_utc(as_of)
    start = end - dt.timedelta(hours=hours)
    end_micros = int(end.timestamp()) * 1_000_000 + end.microsecond
    steps = F.expr(f"({end_micros} - unix_micros(timestamp) - 1) div {_HOUR_MICROS}")
    return logs.where(
        (F.col("log_date") >= F.lit((start - PARTITION_MARGIN).date()))
        & (F.col("timestamp") >= F.lit(start))
        & (F.col("timestamp") < F.lit(end))
    ).withColumn("hour_end", F.timestamp_micros(F.lit(end_micros) - steps * F.lit(_HOUR_MICROS)))


def hourly_anomaly_backfill(
    spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: int = BACKFILL_HOURS
) -> DataFrame:
    """Both anomaly rules for every hour of the history: one row per finding.

    The history is read once and counted by hour and latency; both rules work on
    these counts.
    """
    windows = hour_windows(_store(spark, tables_dir), as_of, hours)
    return rules.findings(windows, ["hour_end"])


_BACKFILL_ROWS_SQL = (
    "SELECT *, timezone('UTC', date_trunc('hour', timezone('UTC', \"timestamp\"))) + INTERVAL 1 HOUR "
    "AS hour_end FROM log_records WHERE \"timestamp\" >= TIMESTAMPTZ '2026-03-01 00:00:00+00' "
    "AND \"timestamp\" < TIMESTAMPTZ '2026-03-08 00:00:00+00'"
)
HOURLY_ANOMALY_BACKFILL_SQL = (
    f"WITH r AS ({_BACKFILL_ROWS_SQL}), "
    "t AS (SELECT hour_end, count(*) AS n, count_if(level = 'ERROR') AS e, "
    "avg(response_time) + 2 * stddev_samp(response_time) AS thr FROM r GROUP BY hour_end), "
    "s AS (SELECT r.hour_end, count(*) AS c, avg(response_time) AS a FROM r JOIN t USING (hour_end) "
    "WHERE r.response_time > t.thr GROUP BY r.hour_end) "
    "SELECT hour_end, 'High Response Time' AS type, s.c::BIGINT AS count, "
    "round_even(t.thr * 100, 0) / 100 AS threshold, round_even(s.a * 100, 0) / 100 AS avg_value, "
    "NULL::DOUBLE AS rate FROM s JOIN t USING (hour_end) WHERE t.n >= 10 AND s.c > 0 "
    "UNION ALL SELECT hour_end, 'High Error Rate', e::BIGINT, NULL, NULL, "
    "round_even(100.0::DOUBLE * e / n * 100, 0) / 100 FROM t WHERE n >= 10 AND 100.0::DOUBLE * e / n > 15"
)


def error_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When past error incidents began and ended, how bad they were, and what led them."""
    return incidents.error_incidents(_store(spark, tables_dir))


ERROR_INCIDENTS_SQL = (
    "WITH r AS (SELECT timezone('UTC', date_trunc('hour', timezone('UTC', \"timestamp\"))) AS hour, * FROM log_records), "
    "h AS (SELECT hour, count(*) AS n, count_if(level = 'ERROR') AS e, 100.0::DOUBLE * count_if(level = 'ERROR') / count(*) "
    "AS rate FROM r GROUP BY hour HAVING n >= 10 AND rate > 15), "
    "i AS (SELECT *, min(hour) OVER (PARTITION BY series) AS start FROM "
    "(SELECT *, hour - to_hours(row_number() OVER (ORDER BY hour)) AS series FROM h)), "
    "s AS (SELECT start, service, count(*) AS n FROM r JOIN i USING (hour) WHERE level = 'ERROR' AND service IS NOT NULL "
    "GROUP BY start, service QUALIFY row_number() OVER (PARTITION BY start ORDER BY count(*) DESC, service) = 1), "
    "m AS (SELECT start, message, count(*) AS n FROM r JOIN i USING (hour) WHERE level = 'ERROR' AND message IS NOT NULL "
    "GROUP BY start, message QUALIFY row_number() OVER (PARTITION BY start ORDER BY count(*) DESC, message) = 1) "
    "SELECT start AS incident_start, max(hour) + INTERVAL 1 HOUR AS incident_end, sum(i.n)::BIGINT AS total_logs, "
    "sum(e)::BIGINT AS error_rows, max(rate) AS peak_rate, any_value(service) AS top_service, any_value(message) AS top_message "
    "FROM i LEFT JOIN s USING (start) LEFT JOIN m USING (start) GROUP BY start"
)


def error_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct error message with its rows, first and last time, users and services."""
    return incidents.error_catalog(_store(spark, tables_dir))


ERROR_CATALOG_SQL = (
    "SELECT message, count(*)::BIGINT AS count, count(DISTINCT user_id)::BIGINT AS affected_users, "
    "count(DISTINCT service)::BIGINT AS affected_services, min(\"timestamp\") AS first_seen, max(\"timestamp\") AS last_seen "
    "FROM log_records WHERE level IN ('ERROR', 'CRITICAL') AND message IS NOT NULL GROUP BY message"
)


def service_silences(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF) -> DataFrame:
    """Per service when it last logged and its longest silence, to find services that stopped."""
    return activity.service_silences(_store(spark, tables_dir), as_of)


SERVICE_SILENCES_SQL = (
    "WITH t AS (SELECT DISTINCT service, \"timestamp\" AS silence_start FROM log_records "
    "WHERE service IS NOT NULL AND \"timestamp\" <= TIMESTAMPTZ '2026-03-08 00:00:00+00'), "
    "g AS (SELECT *, max(silence_start) OVER (PARTITION BY service) AS last_seen, "
    "coalesce(lead(silence_start) OVER (PARTITION BY service ORDER BY silence_start), "
    "TIMESTAMPTZ '2026-03-08 00:00:00+00') AS silence_end FROM t) "
    "SELECT service, last_seen, silence_start, silence_end FROM g QUALIFY row_number() OVER "
    "(PARTITION BY service ORDER BY epoch_us(silence_end) - epoch_us(silence_start) DESC, silence_start) = 1"
)


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits: how long they lasted, what they touched and which ran into errors."""
    return activity.user_sessions(_store(spark, tables_dir))


USER_SESSIONS_SQL = (
    "WITH g AS (SELECT *, coalesce(epoch_us(\"timestamp\") - epoch_us(lag(\"timestamp\") OVER u) >= 1800000000, true) AS begins "
    "FROM log_records WHERE user_id IS NOT NULL WINDOW u AS (PARTITION BY user_id ORDER BY \"timestamp\")), "
    "s AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY \"timestamp\" RANGE UNBOUNDED PRECEDING) AS session FROM g) "
    "SELECT user_id, min(\"timestamp\") AS session_start, max(\"timestamp\") AS session_end, count(*)::BIGINT AS log_count, "
    "(count(*) FILTER (level IN ('ERROR', 'CRITICAL')))::BIGINT AS error_count, count(DISTINCT service)::BIGINT AS services "
    "FROM s GROUP BY user_id, session"
)
