"""Approximate aggregates with bounded memory, for very large ranges.

All three merge partial sketches across partitions, so no group or value
list is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators.topk import FREQUENT_ERRORS_TOP_N, error_messages

# HyperLogLog++ relative standard deviation; 1% keeps the estimate well within 5%.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 1000
QUANTILES = (0.5, 0.9, 0.95, 0.99)
# Items a frequent-items sketch tracks; its count error is a small fraction of
# the rows divided by this.
TOP_K_TRACKED = 10000


def approx_active_services(logs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null services (exactly 0 when there are none)."""
    return logs.agg(F.approx_count_distinct("service", rsd).alias("active_services"))


def approx_response_time_quantiles(logs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """p50, p90, p95 and p99 of non-null latencies, each a value that occurs."""
    qs = F.percentile_approx("response_time", list(QUANTILES), accuracy)
    names = ["p50", "p90", "p95", "p99"]
    return logs.agg(qs.alias("_q")).select(
        *[F.col("_q").getItem(i).cast("bigint").alias(name) for i, name in enumerate(names)]
    )


def service_latency_quantiles(logs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """p50, p90 and p99 of each service's latencies, each a value that occurs (null: no latency)."""
    names = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    sketch = F.percentile_approx("response_time", list(names.values()), accuracy).alias("_q")
    return (
        logs.where(F.col("service").isNotNull())
        .groupBy("service")
        .agg(sketch)
        .select("service", *[F.col("_q").getItem(i).cast("bigint").alias(n) for i, n in enumerate(names)])
    )


def approx_frequent_errors(logs: DataFrame, top_n: int = FREQUENT_ERRORS_TOP_N, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Estimated top error messages with estimated counts, from a frequent-items sketch."""
    sketch = F.call_function("approx_top_k", F.col("message"), F.lit(top_n), F.lit(tracked))
    return (
        error_messages(logs)
        .agg(sketch.alias("_top"))
        .select(F.inline("_top"))
        .select(F.col("item").alias("message"), F.col("count").cast("bigint").alias("count"))
    )
