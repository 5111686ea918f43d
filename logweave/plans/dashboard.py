"""Every dashboard panel over one range of the store, or over many recorded requests at once.

Seven of the eight panels are sums over one small aggregate of the range,
keyed by 5-minute bucket, level, service, latency and (for error rows only)
message.  Computing that aggregate once and deriving the panels from it
replaces seven scans of the range with one; the eighth panel, the newest
rows, is a bounded top-k over the rows themselves.  No log rows move to the
driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timecols import bucket_start
from logweave.operators import metrics, per_request, topk
from logweave.operators.filters import is_error, lookback
from logweave.plans.defaults import DASHBOARD_HOURS
from logweave.session import new_work_dir

PANEL_NAMES = (
    "kpis",
    "level_share",
    "log_volume",
    "top_services",
    "response_time_histogram",
    "frequent_errors",
    "errors_by_service",
    "recent_logs",
)


def dashboard_cube(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows aggregated to ``(keys..., bucket_start, level, service, response_time, error_message, n)``."""
    error_message = F.when(is_error() & F.col("message").isNotNull(), F.col("message"))
    return rows.groupBy(
        *keys,
        bucket_start(F.col("timestamp"), metrics.VOLUME_BUCKET_MINUTES).alias("bucket_start"),
        "level",
        "service",
        "response_time",
        error_message.alias("error_message"),
    ).agg(F.count(F.lit(1)).alias("n"))


def _sum_by(cube: DataFrame, key: str, where=None) -> DataFrame:
    selected = cube.where(F.col(key).isNotNull())
    if where is not None:
        selected = selected.where(where)
    return selected.groupBy(key).agg(F.sum("n").cast("bigint").alias("count"))


def panels_from_cube(cube: DataFrame, rows: DataFrame) -> dict[str, DataFrame]:
    """The eight panels from the range's aggregate (and its rows for the newest rows)."""
    rt = F.col("response_time")
    kpis = cube.agg(
        F.sum("n").cast("bigint").alias("total_logs"),
        F.coalesce(F.sum(F.when(is_error(), F.col("n"))), F.lit(0)).cast("bigint").alias("error_count"),
        F.rint(F.try_divide(F.sum(rt.cast("double") * F.col("n")), F.sum(F.when(rt.isNotNull(), F.col("n"))))).alias(
            "avg_response_time_ms"
        ),
        F.count_distinct("service").alias("active_services"),
    ).where(F.col("total_logs") > 0)
    levels = _sum_by(cube, "level")
    leveled = levels.agg(F.sum("count").alias("total")).scalar()
    volume = cube.groupBy("bucket_start").agg(F.sum("n").cast("bigint").alias("count"))
    values = cube.where(rt.isNotNull()).groupBy("response_time").agg(F.sum("n").cast("bigint").alias("count"))
    def count_order(key: str) -> list:
        return [F.col("count").desc(), F.col(key).asc()]

    return {
        "kpis": kpis,
        "level_share": levels.select("level", "count", (F.lit(100.0) * F.col("count") / leveled).alias("share")),
        "log_volume": metrics.fill_bucket_gaps(volume),
        "top_services": topk.take_ranked(_sum_by(cube, "service"), count_order("service"), topk.TOP_SERVICES_N),
        "response_time_histogram": metrics.histogram_from_values(values),
        "frequent_errors": topk.take_ranked(
            _sum_by(cube, "error_message").withColumnRenamed("error_message", "message"),
            count_order("message"),
            topk.FREQUENT_ERRORS_TOP_N,
        ),
        "errors_by_service": _sum_by(cube, "service", is_error()),
        "recent_logs": topk.recent_logs(rows),
    }


def panels(rows: DataFrame) -> dict[str, DataFrame]:
    """The eight panels over rows already restricted to the chosen range."""
    return panels_from_cube(dashboard_cube(rows), rows)


def dashboard(logs: DataFrame, as_of: dt.datetime | str, hours: float = DASHBOARD_HOURS) -> dict[str, DataFrame]:
    """The panels for the range ``[as_of - hours, ...)`` of ``logs``."""
    return panels(lookback(logs, as_of, hours))


# One row per panel row of a request; a column that a panel lacks is null.
REQUEST_PANEL_COLUMNS = {
    "request_id": "bigint",
    "panel": "string",
    "rank": "int",
    "total_logs": "bigint",
    "error_count": "bigint",
    "avg_response_time_ms": "double",
    "active_services": "bigint",
    "level": "string",
    "share": "double",
    "bucket_start": "timestamp",
    "service": "string",
    "bin_start": "bigint",
    "bin_end": "bigint",
    "message": "string",
    "count": "bigint",
    "timestamp": "timestamp",
    "user_id": "string",
    "response_time": "bigint",
}


def _ranked(panel: DataFrame, *order) -> DataFrame:
    return panel.withColumn("rank", F.row_number().over(Window.partitionBy("request_id").orderBy(*order)))


def _request_sums(cube: DataFrame, key: str, where=None) -> DataFrame:
    selected = cube.where(F.col(key).isNotNull() if where is None else F.col(key).isNotNull() & where)
    return selected.groupBy("request_id", key).agg(F.sum("n").cast("bigint").alias("count"))


def request_panels_from_cube(cube: DataFrame, recent: DataFrame) -> DataFrame:
    """All panels of all requests from ``dashboard_cube(rows, "request_id")`` and their newest rows."""
    rt, n, most = F.col("response_time"), F.col("n"), F.col("count").desc()
    per_service = cube.groupBy("request_id", "service").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(is_error(), n)).alias("errors"),
        F.sum(rt.cast("double") * n).alias("latencies"),
        F.sum(F.when(rt.isNotNull(), n)).alias("timed"),
    )
    kpis = per_service.groupBy("request_id").agg(
        F.sum("total").alias("total_logs"),
        F.coalesce(F.sum("errors"), F.lit(0)).alias("error_count"),
        F.rint(F.try_divide(F.sum("latencies"), F.sum("timed"))).alias("avg_response_time_ms"),
        F.count("service").alias("active_services"),
    )
    levels = _request_sums(cube, "level")
    leveled = F.sum("count").over(Window.partitionBy("request_id"))
    messages = _request_sums(cube, "error_message").withColumnRenamed("error_message", "message")
    volume = cube.groupBy("request_id", "bucket_start").agg(F.sum("n").cast("bigint").alias("count"))
    values = _request_sums(cube, "response_time")
    panels = {
        "kpis": kpis.withColumn("rank", F.lit(1)),
        "level_share": _ranked(levels.withColumn("share", F.lit(100.0) * F.col("count") / leveled), most, "level"),
        "log_volume": _ranked(metrics.fill_bucket_gaps(volume, per_request.REQUEST), "bucket_start"),
        "top_services": _ranked(_request_sums(cube, "service"), most, "service").where(F.col("rank") <= topk.TOP_SERVICES_N),
        "response_time_histogram": _ranked(metrics.histogram_from_values(values, per_request.REQUEST), "bin_start"),
        "frequent_errors": _ranked(messages, most, "message").where(F.col("rank") <= topk.FREQUENT_ERRORS_TOP_N),
        "errors_by_service": _ranked(_request_sums(cube, "service", is_error()), most, "service"),
        "recent_logs": recent,
    }
    result = None
    for name in PANEL_NAMES:
        panel = panels[name].withColumn("panel", F.lit(name))
        columns = [
            (F.col(c) if c in panel.columns else F.lit(None)).cast(kind).alias(c) for c, kind in REQUEST_PANEL_COLUMNS.items()
        ]
        result = panel.select(*columns) if result is None else result.unionAll(panel.select(*columns))
    return result


def dashboard_per_request(logs: DataFrame, requests: DataFrame) -> DataFrame:
    """The eight panels of every range request, each over the store as it stood at request time.

    The rows of all requests are joined and aggregated once; seven panels are
    sums over that aggregate.  It is written below ``spark.checkpoint.dir``, since
    all panels read it, and holds one row for each combination that occurs, however
    many log rows there are.  The newest rows are ranked from the rows themselves.
    """
    spark = logs.sparkSession
    rows = per_request.rows_per_request(logs, requests)
    path = new_work_dir(spark, "request-panels")
    dashboard_cube(rows, "request_id").write.parquet(path)
    recent = per_request.recent_logs_per_request(rows, broadcast_floors=per_request.small_request_set(requests))
    return request_panels_from_cube(spark.read.parquet(path), recent)
