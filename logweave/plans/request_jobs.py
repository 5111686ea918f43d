"""Jobs answering every dashboard range request in ``range_requests``.

Each request is answered over the store as it stood at request time (rows
stored by then) with the range it asked for.  equivalent DuckDB SQL beside
each job states the same result with a plain range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.operators import per_request as ops
from logweave.plans import dashboard
from logweave.session import configure
from logweave.sources.tables import read_log_records, read_range_requests, table_path


def requests_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_range_requests(spark, table_path(tables_dir, "range_requests"))


def request_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request's rows, tagged with ``request_id``."""
    logs = read_log_records(spark, table_path(tables_dir, "log_records"))
    return ops.rows_per_request(logs, requests_table(spark, tables_dir))


REQUEST_ROWS_SQL = (
    "SELECT q.request_id, l.* FROM log_records l JOIN "
    "(SELECT request_id, requested_at, requested_at - to_hours(hours) AS since FROM range_requests) q "
    "ON l.\"timestamp\" >= q.since AND l.ingestion_time <= q.requested_at"
)
_ERROR = "level IN ('ERROR', 'CRITICAL')"


def kpis_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline numbers per request."""
    return ops.kpis_per_request(request_rows(spark, tables_dir))


KPIS_PER_REQUEST_SQL = (
    "SELECT request_id, count(*)::BIGINT AS total_logs, "
    f"count_if({_ERROR})::BIGINT AS error_count, "
    "round_even(avg(response_time), 0)::DOUBLE AS avg_response_time_ms, "
    "count(DISTINCT service)::BIGINT AS active_services "
    f"FROM ({REQUEST_ROWS_SQL}) GROUP BY request_id"
)


def level_share_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level counts and shares per request."""
    return ops.level_share_per_request(request_rows(spark, tables_dir))


LEVEL_SHARE_PER_REQUEST_SQL = (
    "SELECT request_id, level, count(*)::BIGINT AS count, "
    "100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY request_id) AS share "
    f"FROM ({REQUEST_ROWS_SQL}) WHERE level IS NOT NULL GROUP BY request_id, level"
)


def errors_by_service_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERROR and CRITICAL rows per service per request."""
    return ops.errors_by_service_per_request(request_rows(spark, tables_dir))


ERRORS_BY_SERVICE_PER_REQUEST_SQL = (
    "SELECT request_id, service, count(*)::BIGINT AS count "
    f"FROM ({REQUEST_ROWS_SQL}) WHERE {_ERROR} AND service IS NOT NULL GROUP BY request_id, service"
)


def top_services_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest services per request."""
    return ops.top_services_per_request(request_rows(spark, tables_dir))


TOP_SERVICES_PER_REQUEST_SQL = (
    "SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY count DESC, service)::INTEGER "
    "AS rank, service, count FROM (SELECT request_id, service, count(*)::BIGINT AS count "
    f"FROM ({REQUEST_ROWS_SQL}) WHERE service IS NOT NULL GROUP BY request_id, service) "
    "QUALIFY rank <= 10"
)


def frequent_errors_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent error messages per request."""
    return ops.frequent_errors_per_request(request_rows(spark, tables_dir))


FREQUENT_ERRORS_PER_REQUEST_SQL = (
    "SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY count DESC, message)::INTEGER "
    "AS rank, message, count FROM (SELECT request_id, message, count(*)::BIGINT AS count "
    f"FROM ({REQUEST_ROWS_SQL}) WHERE {_ERROR} AND message IS NOT NULL GROUP BY request_id, message) "
    "QUALIFY rank <= 5"
)


def log_volume_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap-filled 5-minute series per request."""
    return ops.log_volume_per_request(request_rows(spark, tables_dir))


LOG_VOLUME_PER_REQUEST_SQL = (
    "WITH c AS (SELECT request_id, to_timestamp((epoch_us(\"timestamp\") // 300000000) * 300) "
    f"AS bucket_start, count(*) AS n FROM ({REQUEST_ROWS_SQL}) GROUP BY 1, 2), "
    "s AS (SELECT request_id, unnest(generate_series(min(bucket_start), max(bucket_start), "
    "INTERVAL 5 MINUTE)) AS bucket_start FROM c GROUP BY request_id) "
    "SELECT s.request_id, s.bucket_start, coalesce(c.n, 0)::BIGINT AS count "
    "FROM s LEFT JOIN c USING (request_id, bucket_start)"
)


def response_time_histogram_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latency histogram per request."""
    return ops.response_time_histogram_per_request(request_rows(spark, tables_dir))


RESPONSE_TIME_HISTOGRAM_PER_REQUEST_SQL = (
    "WITH v AS (SELECT request_id, response_time AS x "
    f"FROM ({REQUEST_ROWS_SQL}) WHERE response_time IS NOT NULL), "
    "b AS (SELECT request_id, min(x) AS lo, (max(x) - min(x)) // 30 + 1 AS w FROM v GROUP BY request_id) "
    "SELECT request_id, (lo + ((x - lo) // w) * w)::BIGINT AS bin_start, "
    "(lo + ((x - lo) // w) * w + w)::BIGINT AS bin_end, count(*)::BIGINT AS count "
    "FROM v JOIN b USING (request_id) GROUP BY 1, 2, 3"
)


def recent_logs_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 newest rows per request."""
    small = ops.small_request_set(requests_table(spark, tables_dir))
    return ops.recent_logs_per_request(request_rows(spark, tables_dir), broadcast_floors=small)


RECENT_LOGS_PER_REQUEST_SQL = (
    "SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY \"timestamp\" DESC, "
    "level ASC NULLS LAST, service ASC NULLS LAST, user_id ASC NULLS LAST, message ASC NULLS LAST, "
    "response_time ASC NULLS LAST)::INTEGER AS rank, \"timestamp\", level, service, user_id, message, "
    f"response_time FROM ({REQUEST_ROWS_SQL}) QUALIFY rank <= 50"
)


def dashboard_per_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight dashboard panels for every request, one row per panel row."""
    requests = requests_table(spark, tables_dir)
    return dashboard.dashboard_per_request(read_log_records(spark, table_path(tables_dir, "log_records")), requests)


def _panel_sql(name: str, answer: str, rank: str = "rank") -> str:
    order = rank if rank in ("rank", "1") else f"row_number() OVER (PARTITION BY request_id ORDER BY {rank})"
    own = "* EXCLUDE (rank)" if rank == "rank" else "*"
    return f"(SELECT {own}, '{name}' AS panel, ({order})::INTEGER AS rank FROM ({answer}))"


DASHBOARD_PER_REQUEST_SQL = (
    "SELECT request_id, panel, rank, total_logs, error_count, avg_response_time_ms, active_services, level, share, "
    "bucket_start, service, bin_start, bin_end, message, count, \"timestamp\", user_id, response_time FROM ("
    + " UNION ALL BY NAME ".join(
        [
            _panel_sql("kpis", KPIS_PER_REQUEST_SQL, "1"),
            _panel_sql("level_share", LEVEL_SHARE_PER_REQUEST_SQL, "count DESC, level"),
            _panel_sql("log_volume", LOG_VOLUME_PER_REQUEST_SQL, "bucket_start"),
            _panel_sql("top_services", TOP_SERVICES_PER_REQUEST_SQL),
            _panel_sql("response_time_histogram", RESPONSE_TIME_HISTOGRAM_PER_REQUEST_SQL, "bin_start"),
            _panel_sql("frequent_errors", FREQUENT_ERRORS_PER_REQUEST_SQL),
            _panel_sql("errors_by_service", ERRORS_BY_SERVICE_PER_REQUEST_SQL, "count DESC, service"),
            _panel_sql("recent_logs", RECENT_LOGS_PER_REQUEST_SQL),
        ]
    )
    + ")"
)
