"""Partial sums of log rows by 5-minute bucket, level and service, and answers from them.

Sums of separate rows can be added, so a panel over a long range reads a few
thousand sums for each day instead of the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from logweave.functions.timecols import bucket_start
from logweave.operators.filters import is_error, is_error_rate_level
from logweave.operators.metrics import VOLUME_BUCKET_MINUTES, fill_bucket_gaps

ROLLUP_KEYS = ["bucket_start", "level", "service"]
ROLLUP_SCHEMA = StructType(
    [
        StructField("bucket_start", TimestampType()),
        StructField("level", StringType()),
        StructField("service", StringType()),
        StructField("log_count", LongType()),
        StructField("latency_count", LongType()),
        StructField("latency_sum", DoubleType()),
        StructField("latency_sum_squares", DoubleType()),
        StructField("latency_min", LongType()),
        StructField("latency_max", LongType()),
    ]
)


def rollup(logs: DataFrame) -> DataFrame:
    """One row per bucket, level and service that occur together; null is a value of its own.

    Without latencies their count is 0 and their other sums are null.
    """
    latency = F.col("response_time").cast("double")
    return logs.groupBy(
        bucket_start(F.col("timestamp"), VOLUME_BUCKET_MINUTES).alias("bucket_start"), "level", "service"
    ).agg(
        F.count(F.lit(1)).alias("log_count"),
        F.count("response_time").alias("latency_count"),
        F.sum(latency).alias("latency_sum"),
        F.sum(latency * latency).alias("latency_sum_squares"),
        F.min("response_time").alias("latency_min"),
        F.max("response_time").alias("latency_max"),
    )


def add_up(sums: DataFrame, *keys: str) -> DataFrame:
    """Sums over all rows that agree in ``keys``."""
    return sums.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in ("log_count", "latency_count", "latency_sum", "latency_sum_squares")),
        F.min("latency_min").alias("latency_min"),
        F.max("latency_max").alias("latency_max"),
    )


def log_volume(sums: DataFrame) -> DataFrame:
    """Rows per bucket from the first to the last busy one, gaps as 0."""
    return fill_bucket_gaps(sums.groupBy("bucket_start").agg(F.sum("log_count").alias("count")))


def service_health(sums: DataFrame) -> DataFrame:
    """Per service: volume, errors, error rate and latency."""
    rows = F.col("log_count")

    def counted(condition):
        return F.coalesce(F.sum(F.when(condition, rows)), F.lit(0))

    return (
        sums.where(F.col("service").isNotNull())
        .groupBy("service")
        .agg(
            F.sum(rows).alias("total_logs"),
            counted(is_error()).alias("error_count"),
            (F.lit(100.0) * counted(is_error_rate_level()) / F.sum(rows)).alias("error_rate"),
            F.try_divide(F.sum("latency_sum"), F.sum("latency_count")).alias("avg_response_time"),
            F.max("latency_max").alias("max_response_time"),
        )
    )
