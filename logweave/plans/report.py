"""The analysis report: statistics and anomalies of the last hour, peak hours
and frequent errors of the last day, as one nested row.

All sections come from one input DataFrame (one consistent listing of the
store) and one ``as_of``.  Sections are aggregated separately and combined as
scalar subqueries, so only aggregates, never log rows, reach the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from logweave.functions.timecols import as_utc
from logweave.operators import anomalies as rules
from logweave.operators import metrics, topk
from logweave.operators.filters import is_error, lookback
from logweave.plans.defaults import DAY_HOURS, STATISTICS_HOURS

STATISTICS_SCHEMA = StructType(
    [
        StructField("total_logs", LongType()),
        StructField("log_levels", MapType(StringType(), LongType())),
        StructField("services", MapType(StringType(), LongType())),
        StructField("avg_response_time", DoubleType()),
        StructField("max_response_time", LongType()),
        StructField("min_response_time", LongType()),
        StructField("error_count", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)
STATISTICS_COLUMNS = [f.name for f in STATISTICS_SCHEMA.fields]

REPORT_SCHEMA = StructType(
    [
        StructField("generated_at", TimestampType()),
        StructField("statistics", STATISTICS_SCHEMA),
        StructField("anomalies", ArrayType(rules.FINDING_SCHEMA)),
        StructField("peak_hours", MapType(IntegerType(), LongType())),
        StructField(
            "frequent_errors",
            ArrayType(StructType([StructField("message", StringType()), StructField("count", LongType())])),
        ),
    ]
)


def statistics(logs: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One row of summary statistics over ``logs``, or no row when it is empty.

    A single pass groups by the grouping sets (), (level) and (service);
    ``grouping_id`` tells the totals, level counts and service counts apart,
    and the few aggregated rows are folded into maps.
    """
    rt = F.col("response_time")
    grouped = logs.groupingSets([(), ("level",), ("service",)], "level", "service").agg(
        F.grouping_id().alias("_set"),
        F.count(F.lit(1)).alias("_n"),
        F.avg(rt).alias("_avg"),
        F.max(rt).alias("_max"),
        F.min(rt).alias("_min"),
        F.count_if(is_error()).alias("_errors"),
    )
    total = F.col("_set") == 3
    by_level = (F.col("_set") == 1) & F.col("level").isNotNull()
    by_service = (F.col("_set") == 2) & F.col("service").isNotNull()

    def counts_map(selected, key: str):
        entries = F.collect_list(F.when(selected, F.struct(F.col(key).alias("k"), F.col("_n").alias("v"))))
        return F.map_from_entries(F.array_sort(entries))

    return (
        grouped.agg(
            F.max(F.when(total, F.col("_n"))).alias("total_logs"),
            counts_map(by_level, "level").alias("log_levels"),
            counts_map(by_service, "service").alias("services"),
            F.max(F.when(total, F.col("_avg"))).alias("avg_response_time"),
            F.max(F.when(total, F.col("_max"))).alias("max_response_time"),
            F.min(F.when(total, F.col("_min"))).alias("min_response_time"),
            F.max(F.when(total, F.col("_errors"))).alias("error_count"),
        )
        .where(F.col("total_logs").isNotNull())
        .withColumn("timestamp", F.lit(as_utc(as_of)))
        .select(*STATISTICS_COLUMNS)
    )


def _ordered_array(rows: DataFrame, order: str, fields: list[str]):
    """Scalar subquery: ``rows`` as an array of ``fields`` structs sorted by ``order``."""
    packed = F.struct(F.col(order).alias("o"), F.struct(*fields).alias("v"))
    return rows.agg(F.transform(F.sort_array(F.collect_list(packed)), lambda e: e["v"]).alias("a")).scalar()


def analysis_report(
    logs: DataFrame,
    as_of: dt.datetime | str,
    statistics_hours: float = STATISTICS_HOURS,
    day_hours: float = DAY_HOURS,
) -> DataFrame:
    """The report as one row with the columns of :data:`REPORT_SCHEMA`."""
    as_of = as_utc(as_of)
    recent = lookback(logs, as_of, statistics_hours)
    day = lookback(logs, as_of, day_hours)

    stats = statistics(recent, as_of).select(F.struct(*STATISTICS_COLUMNS).alias("s")).scalar()
    findings = rules.anomalies(recent).withColumn(
        "_o", F.when(F.col("type") == rules.LATENCY_FINDING, 0).otherwise(1)
    )
    hours = metrics.peak_hours(day)
    peak = hours.agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("hour", "count")))).alias("m")
    ).scalar()
    top = topk.frequent_errors(day)

    return logs.sparkSession.range(1).select(
        F.lit(as_of).alias("generated_at"),
        stats.alias("statistics"),
        _ordered_array(findings, "_o", rules.FINDING_COLUMNS).alias("anomalies"),
        peak.alias("peak_hours"),
        _ordered_array(top, "rank", ["message", "count"]).alias("frequent_errors"),
    )


# JSON keeps map keys as text; reports are read with text hour keys and cast back.
REPORT_JSON_SCHEMA = StructType(
    [
        f if f.name != "peak_hours" else StructField("peak_hours", MapType(StringType(), LongType()))
        for f in REPORT_SCHEMA.fields
    ]
)


def from_report_json(reports: DataFrame) -> DataFrame:
    """Restore :data:`REPORT_SCHEMA` types on reports read with :data:`REPORT_JSON_SCHEMA`."""
    return reports.withColumn(
        "peak_hours", F.transform_keys("peak_hours", lambda k, v: k.cast("int"))
    ).select(*[f.name for f in REPORT_SCHEMA.fields])
