"""Jobs answering one question over a trailing range of the log store.

Each job reads ``log_records`` from a folder of tables, keeps the rows with
``timestamp >= as_of - hours`` (inclusive, no upper bound: later-dated rows
count) and applies one operator.  Each has equivalent DuckDB SQL beside it,
stating the same result over a ``log_records`` view for the default
parameters; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from logweave.functions.timecols import lookback_cutoff
from logweave.operators import anomalies as rules
from logweave.operators import approx, filters, metrics, topk
from logweave.plans.defaults import DAY_HOURS, DEFAULT_AS_OF, STATISTICS_HOURS
from logweave.plans.report import statistics as statistics_of
from logweave.session import configure
from logweave.sources.tables import read_log_records, table_path

Moment = dt.datetime | str


def store_range(spark: SparkSession, tables_dir: str, as_of: Moment, hours: float) -> DataFrame:
    """``log_records`` rows within the trailing range ending at ``as_of``."""
    configure(spark)
    logs = read_log_records(spark, table_path(tables_dir, "log_records"))
    return filters.lookback(logs, as_of, hours)


def _range_sql(hours: float) -> str:
    cutoff = lookback_cutoff(DEFAULT_AS_OF, hours)
    return (
        "SELECT * FROM log_records WHERE \"timestamp\" >= "
        f"TIMESTAMPTZ '{cutoff:%Y-%m-%d %H:%M:%S}+00'"
    )


HOUR_RANGE_SQL = _range_sql(STATISTICS_HOURS)
DAY_RANGE_SQL = _range_sql(DAY_HOURS)
_ERROR = "level IN ('ERROR', 'CRITICAL')"


def total_logs(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """Rows in the range."""
    return metrics.total_logs(store_range(spark, tables_dir, as_of, hours))


TOTAL_LOGS_SQL = f"SELECT count(*)::BIGINT AS total_logs FROM ({HOUR_RANGE_SQL})"


def level_counts(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """Rows per exact level."""
    return metrics.level_counts(store_range(spark, tables_dir, as_of, hours))


LEVEL_COUNTS_SQL = (
    f"SELECT level, count(*)::BIGINT AS count FROM ({HOUR_RANGE_SQL}) "
    "WHERE level IS NOT NULL GROUP BY level"
)


def level_share(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """Each level's count and percentage, the numbers behind the level pie."""
    return metrics.level_share(store_range(spark, tables_dir, as_of, hours))


LEVEL_SHARE_SQL = (
    "SELECT level, count(*)::BIGINT AS count, "
    "100.0::DOUBLE * count(*) / sum(count(*)) OVER () AS share "
    f"FROM ({HOUR_RANGE_SQL}) WHERE level IS NOT NULL GROUP BY level"
)


def service_counts(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """Rows per exact service."""
    return metrics.service_counts(store_range(spark, tables_dir, as_of, hours))


SERVICE_COUNTS_SQL = (
    f"SELECT service, count(*)::BIGINT AS count FROM ({HOUR_RANGE_SQL}) "
    "WHERE service IS NOT NULL GROUP BY service"
)


def response_time_stats(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """Mean, maximum and minimum latency."""
    return metrics.response_time_stats(store_range(spark, tables_dir, as_of, hours))


RESPONSE_TIME_STATS_SQL = (
    "SELECT avg(response_time)::DOUBLE AS avg_response_time, "
    "max(response_time)::BIGINT AS max_response_time, "
    f"min(response_time)::BIGINT AS min_response_time FROM ({HOUR_RANGE_SQL})"
)


def error_count(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """ERROR and CRITICAL rows."""
    return metrics.error_count(store_range(spark, tables_dir, as_of, hours))


ERROR_COUNT_SQL = f"SELECT count_if({_ERROR})::BIGINT AS error_count FROM ({HOUR_RANGE_SQL})"


def active_services(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """Exact number of distinct services."""
    return metrics.active_services(store_range(spark, tables_dir, as_of, hours))


ACTIVE_SERVICES_SQL = f"SELECT count(DISTINCT service)::BIGINT AS active_services FROM ({HOUR_RANGE_SQL})"


def errors_by_service(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """ERROR and CRITICAL rows per service."""
    return metrics.errors_by_service(store_range(spark, tables_dir, as_of, hours))


ERRORS_BY_SERVICE_SQL = (
    f"SELECT service, count(*)::BIGINT AS count FROM ({HOUR_RANGE_SQL}) "
    f"WHERE {_ERROR} AND service IS NOT NULL GROUP BY service"
)


def error_rate(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """Share of rows whose level is exactly ERROR, in percent."""
    return metrics.error_rate(store_range(spark, tables_dir, as_of, hours))


ERROR_RATE_SQL = (
    "SELECT total, error_rows, CASE WHEN total = 0 THEN NULL "
    "ELSE 100.0::DOUBLE * error_rows / total END AS rate FROM ("
    "SELECT count(*)::BIGINT AS total, count_if(level = 'ERROR')::BIGINT AS error_rows "
    f"FROM ({HOUR_RANGE_SQL}))"
)


def peak_hours(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = DAY_HOURS) -> DataFrame:
    """Rows per UTC hour of day."""
    return metrics.peak_hours(store_range(spark, tables_dir, as_of, hours))


PEAK_HOURS_SQL = (
    "SELECT hour(timezone('UTC', \"timestamp\"))::INTEGER AS hour, count(*)::BIGINT AS count "
    f"FROM ({DAY_RANGE_SQL}) GROUP BY 1 ORDER BY 1"
)


def dashboard_kpis(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """Total, errors, whole-millisecond mean latency and active services."""
    return metrics.dashboard_kpis(store_range(spark, tables_dir, as_of, hours))


DASHBOARD_KPIS_SQL = (
    "SELECT count(*)::BIGINT AS total_logs, "
    f"count_if({_ERROR})::BIGINT AS error_count, "
    "round_even(avg(response_time), 0)::DOUBLE AS avg_response_time_ms, "
    "count(DISTINCT service)::BIGINT AS active_services "
    f"FROM ({HOUR_RANGE_SQL}) HAVING count(*) > 0"
)


def service_health(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = DAY_HOURS) -> DataFrame:
    """Per service: volume, errors, error rate and latency."""
    return metrics.service_health(store_range(spark, tables_dir, as_of, hours))


SERVICE_HEALTH_SQL = (
    "SELECT service, count(*)::BIGINT AS total_logs, "
    f"count_if({_ERROR})::BIGINT AS error_count, "
    "100.0::DOUBLE * count_if(level = 'ERROR') / count(*) AS error_rate, "
    "avg(response_time)::DOUBLE AS avg_response_time, "
    "max(response_time)::BIGINT AS max_response_time "
    f"FROM ({DAY_RANGE_SQL}) WHERE service IS NOT NULL GROUP BY service"
)


def log_volume(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """Rows per 5-minute bucket, gaps between busy buckets filled with zero."""
    return metrics.log_volume(store_range(spark, tables_dir, as_of, hours))


LOG_VOLUME_SQL = (
    "WITH c AS (SELECT to_timestamp((epoch_us(\"timestamp\") // 300000000) * 300) AS bucket_start, "
    f"count(*) AS n FROM ({HOUR_RANGE_SQL}) GROUP BY 1), "
    "s AS (SELECT unnest(generate_series(min(bucket_start), max(bucket_start), INTERVAL 5 MINUTE)) "
    "AS bucket_start FROM c) "
    "SELECT s.bucket_start, coalesce(c.n, 0)::BIGINT AS count FROM s LEFT JOIN c USING (bucket_start)"
)


def response_time_histogram(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """Latency distribution in at most 30 equal-width integer bins."""
    return metrics.response_time_histogram(store_range(spark, tables_dir, as_of, hours))


RESPONSE_TIME_HISTOGRAM_SQL = (
    "WITH v AS (SELECT response_time AS x FROM "
    f"({HOUR_RANGE_SQL}) WHERE response_time IS NOT NULL), "
    "b AS (SELECT min(x) AS lo, (max(x) - min(x)) // 30 + 1 AS w FROM v) "
    "SELECT (lo + ((x - lo) // w) * w)::BIGINT AS bin_start, "
    "(lo + ((x - lo) // w) * w + w)::BIGINT AS bin_end, count(*)::BIGINT AS count "
    "FROM v, b GROUP BY 1, 2"
)


def frequent_errors(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = DAY_HOURS) -> DataFrame:
    """The five most frequent error messages."""
    return topk.frequent_errors(store_range(spark, tables_dir, as_of, hours))


FREQUENT_ERRORS_SQL = (
    "SELECT row_number() OVER (ORDER BY count DESC, message)::INTEGER AS rank, message, count "
    "FROM (SELECT message, count(*)::BIGINT AS count "
    f"FROM ({DAY_RANGE_SQL}) WHERE {_ERROR} AND message IS NOT NULL GROUP BY message) "
    "ORDER BY rank LIMIT 5"
)


def top_services(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """The ten busiest services."""
    return topk.top_services(store_range(spark, tables_dir, as_of, hours))


TOP_SERVICES_SQL = (
    "SELECT row_number() OVER (ORDER BY count DESC, service)::INTEGER AS rank, service, count "
    "FROM (SELECT service, count(*)::BIGINT AS count "
    f"FROM ({HOUR_RANGE_SQL}) WHERE service IS NOT NULL GROUP BY service) "
    "ORDER BY rank LIMIT 10"
)


def recent_logs(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = DAY_HOURS) -> DataFrame:
    """The 50 newest rows for the dashboard table."""
    return topk.recent_logs(store_range(spark, tables_dir, as_of, hours))


_RECENT_ORDER = (
    "\"timestamp\" DESC, level ASC NULLS LAST, service ASC NULLS LAST, user_id ASC NULLS LAST, "
    "message ASC NULLS LAST, response_time ASC NULLS LAST"
)
RECENT_LOGS_SQL = (
    f"SELECT row_number() OVER (ORDER BY {_RECENT_ORDER})::INTEGER AS rank, "
    "\"timestamp\", level, service, user_id, message, response_time "
    f"FROM ({DAY_RANGE_SQL}) QUALIFY rank <= 50"
)


def error_logs(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """The ERROR and CRITICAL rows, all columns."""
    return filters.error_rows(store_range(spark, tables_dir, as_of, hours))


ERROR_LOGS_SQL = f"SELECT * FROM ({HOUR_RANGE_SQL}) WHERE {_ERROR}"


def logs_newest_first(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = DAY_HOURS) -> DataFrame:
    """The range's rows, newest first."""
    return topk.logs_newest_first(store_range(spark, tables_dir, as_of, hours))


# The rows; their order (newest first, ties open) is checked by the tests.
LOGS_NEWEST_FIRST_SQL = DAY_RANGE_SQL


def scan_lookback(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = DAY_HOURS) -> DataFrame:
    """The range's rows, read with partition pruning on ``log_date``."""
    return store_range(spark, tables_dir, as_of, hours)


SCAN_LOOKBACK_SQL = DAY_RANGE_SQL


def latency_threshold(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """Mean, sample standard deviation and mean + 2 deviations of latency."""
    return rules.latency_threshold(store_range(spark, tables_dir, as_of, hours))


LATENCY_THRESHOLD_SQL = (
    "SELECT avg(response_time)::DOUBLE AS mean, stddev_samp(response_time)::DOUBLE AS stddev, "
    "(avg(response_time) + 2 * stddev_samp(response_time))::DOUBLE AS threshold "
    f"FROM ({HOUR_RANGE_SQL})"
)


def slow_requests(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """Rows strictly above the latency threshold."""
    return rules.slow_requests(store_range(spark, tables_dir, as_of, hours))


SLOW_REQUESTS_SQL = (
    f"WITH r AS ({HOUR_RANGE_SQL}), "
    "t AS (SELECT avg(response_time) + 2 * stddev_samp(response_time) AS thr FROM r) "
    "SELECT r.* FROM r, t WHERE r.response_time > t.thr"
)

_LATENCY_FINDING_SQL = (
    f"WITH r AS ({HOUR_RANGE_SQL}), "
    "t AS (SELECT count(*) AS n, avg(response_time) + 2 * stddev_samp(response_time) AS thr FROM r), "
    "s AS (SELECT count(*) AS c, avg(response_time) AS a FROM r, t WHERE r.response_time > t.thr) "
    "SELECT 'High Response Time' AS type, s.c::BIGINT AS count, "
    "round_even(t.thr * 100, 0) / 100 AS threshold, round_even(s.a * 100, 0) / 100 AS avg_value, "
    "NULL::DOUBLE AS rate FROM s, t WHERE t.n >= 10 AND s.c > 0"
)
_ERROR_RATE_FINDING_SQL = (
    "SELECT 'High Error Rate' AS type, e::BIGINT AS count, NULL::DOUBLE AS threshold, "
    "NULL::DOUBLE AS avg_value, round_even(100.0::DOUBLE * e / n * 100, 0) / 100 AS rate "
    f"FROM (SELECT count(*) AS n, count_if(level = 'ERROR') AS e FROM ({HOUR_RANGE_SQL})) "
    "WHERE n >= 10 AND 100.0::DOUBLE * e / n > 15"
)


def latency_anomaly(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """The high-response-time finding, if any."""
    return rules.latency_findings(store_range(spark, tables_dir, as_of, hours))


LATENCY_ANOMALY_SQL = f"SELECT count, threshold, avg_value FROM ({_LATENCY_FINDING_SQL})"


def error_rate_anomaly(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """The high-error-rate finding, if any."""
    return rules.error_rate_findings(store_range(spark, tables_dir, as_of, hours))


ERROR_RATE_ANOMALY_SQL = f"SELECT count, rate FROM ({_ERROR_RATE_FINDING_SQL})"


def anomalies(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """Both anomaly rules: zero to two findings."""
    return rules.anomalies(store_range(spark, tables_dir, as_of, hours))


ANOMALIES_SQL = f"{_LATENCY_FINDING_SQL} UNION ALL {_ERROR_RATE_FINDING_SQL}"


def per_service_latency_anomalies(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """The high-response-time rule for each service on its own."""
    return rules.per_service_latency_anomalies(store_range(spark, tables_dir, as_of, hours))


PER_SERVICE_LATENCY_ANOMALIES_SQL = (
    f"WITH r AS ({HOUR_RANGE_SQL} AND service IS NOT NULL), "
    "t AS (SELECT service, count(*) AS n, avg(response_time) + 2 * stddev_samp(response_time) AS thr "
    "FROM r GROUP BY service), "
    "s AS (SELECT r.service, count(*) AS c, avg(response_time) AS a FROM r JOIN t USING (service) "
    "WHERE r.response_time > t.thr GROUP BY r.service) "
    "SELECT service, s.c::BIGINT AS count, round_even(t.thr * 100, 0) / 100 AS threshold, "
    "round_even(s.a * 100, 0) / 100 AS avg_value FROM s JOIN t USING (service) "
    "WHERE t.n >= 10 AND s.c > 0"
)


def statistics(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = STATISTICS_HOURS) -> DataFrame:
    """The report's statistics section as one row (none for an empty range)."""
    return statistics_of(store_range(spark, tables_dir, as_of, hours), as_of)


def approx_active_services(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = DAY_HOURS) -> DataFrame:
    """Estimated number of distinct services."""
    return approx.approx_active_services(store_range(spark, tables_dir, as_of, hours))


def approx_response_time_quantiles(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = DAY_HOURS) -> DataFrame:
    """Approximate latency percentiles p50, p90, p95 and p99."""
    return approx.approx_response_time_quantiles(store_range(spark, tables_dir, as_of, hours))


def service_latency_quantiles(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = DAY_HOURS) -> DataFrame:
    """Approximate median, 90th and 99th percentile latency of each service."""
    return approx.service_latency_quantiles(store_range(spark, tables_dir, as_of, hours))


def approx_frequent_errors(spark: SparkSession, tables_dir: str, as_of: Moment = DEFAULT_AS_OF, hours: float = DAY_HOURS) -> DataFrame:
    """Approximate top five error messages."""
    return approx.approx_frequent_errors(store_range(spark, tables_dir, as_of, hours))
