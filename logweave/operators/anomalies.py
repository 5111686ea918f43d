"""The two anomaly rules and their building blocks.

High response time: with ``n`` rows (null latencies and levels included) and
``threshold = mean + sigmas * sample stddev`` of the non-null latencies, the
rows strictly above the threshold are slow; a finding needs ``n >= min_rows``
and at least one slow row.  The outliers stay in their own baseline.

High error rate: ``rate = 100 * rows with level exactly ERROR / n``; a
finding needs ``n >= min_rows`` and ``rate > max_error_pct``.

Comparisons use unrounded values; reported numbers are rounded half to even
to two decimals.  Every rule is evaluated per group (``keys``): no keys for
the whole range, ``service`` per service, an hour for a backfill.  With keys,
rows are counted by group and latency in one pass, and both rules work on these
counts; without keys, the rows are compared with a scalar subquery.  A group's
rows never move to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from logweave.functions.numeric import round_half_even
from logweave.operators.filters import is_error_rate_level

MIN_ROWS = 10
SIGMAS = 2.0
MAX_ERROR_PCT = 15.0

LATENCY_FINDING = "High Response Time"
ERROR_RATE_FINDING = "High Error Rate"

FINDING_SCHEMA = StructType(
    [
        StructField("type", StringType()),
        StructField("count", LongType()),
        StructField("threshold", DoubleType()),
        StructField("avg_value", DoubleType()),
        StructField("rate", DoubleType()),
    ]
)
FINDING_COLUMNS = [f.name for f in FINDING_SCHEMA.fields]


def latency_baseline(logs: DataFrame, keys: Sequence[str] = (), sigmas: float = SIGMAS) -> DataFrame:
    """Per group: ``n`` rows, latency ``mean``, sample ``stddev`` and ``threshold``.

    ``stddev`` is null with fewer than two non-null latencies, and so is the
    threshold; then nothing is slow.
    """
    rt = F.col("response_time")
    return logs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(rt).alias("mean"),
        F.stddev_samp(rt).alias("stddev"),
        F.count_if(is_error_rate_level()).alias("rate_rows"),
    ).withColumn("threshold", F.col("mean") + F.lit(float(sigmas)) * F.col("stddev"))


def latency_threshold(logs: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """One row: ``mean``, ``stddev`` and ``threshold``, unrounded, even for no rows."""
    return latency_baseline(logs, (), sigmas).select("mean", "stddev", "threshold")


def slow_requests(logs: DataFrame, sigmas: float = SIGMAS) -> DataFrame:
    """Rows strictly above the range's threshold, all columns unchanged."""
    threshold = latency_baseline(logs, (), sigmas).select("threshold").scalar()
    return logs.where(F.col("response_time") > threshold)


def latency_findings(
    logs: DataFrame,
    keys: Sequence[str] = (),
    min_rows: int = MIN_ROWS,
    sigmas: float = SIGMAS,
) -> DataFrame:
    """Per group with ``n >= min_rows`` and a slow row: keys, count, threshold, avg_value."""
    keys = list(keys)
    if keys:
        return _rounded_latency(_group_figures(logs, keys, sigmas), keys, min_rows)
    baseline = latency_baseline(logs, (), sigmas)
    row = baseline.select(F.struct("n", "threshold").alias("b")).scalar()
    found = (
        logs.where(F.col("response_time") > row.getField("threshold"))
        .agg(F.count(F.lit(1)).alias("count"), F.avg("response_time").alias("avg_value"))
        .select(
            "count",
            "avg_value",
            row.getField("n").alias("n"),
            row.getField("threshold").alias("threshold"),
        )
    )
    return _rounded_latency(found, [], min_rows)


def _group_figures(logs: DataFrame, keys: list[str], sigmas: float) -> DataFrame:
    """Per group all that both rules need, from one pass over the rows.

    Returns ``keys``, ``n``, ``threshold``, the ``count`` and ``avg_value`` of the
    slow rows and ``rate_rows``.  Rows are first counted by group and latency,
    so a group that holds much of the log is shared out by latency, and
    the threshold is compared with each latency once.
    """
    rt = F.col("response_time").cast("double")
    group = Window.partitionBy(*keys)
    known = F.sum(F.when(rt.isNotNull(), F.col("rows"))).over(group)
    spread = F.sum(F.col("rows") * F.pow(rt - F.col("mean"), F.lit(2.0))).over(group)
    counts = logs.groupBy(*keys, "response_time").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_error_rate_level()).alias("rate_rows")
    )
    judged = (
        counts.withColumns({"known": known, "mean": F.sum(rt * F.col("rows")).over(group) / known})
        .withColumn("stddev", F.when(F.col("known") > 1, F.sqrt(spread / (F.col("known") - 1))))
        .withColumn("threshold", F.col("mean") + F.lit(float(sigmas)) * F.col("stddev"))
    )
    slow = F.when(rt > F.col("threshold"), F.col("rows"))
    return judged.groupBy(*keys).agg(
        F.sum("rows").alias("n"),
        F.max("threshold").alias("threshold"),
        F.coalesce(F.sum(slow), F.lit(0)).alias("count"),
        (F.sum(slow * rt) / F.sum(slow)).alias("avg_value"),
        F.sum("rate_rows").alias("rate_rows"),
    )


def _rounded_latency(found: DataFrame, keys: list[str], min_rows: int) -> DataFrame:
    return found.where((F.col("n") >= min_rows) & (F.col("count") > 0)).select(
        *keys,
        F.col("count").cast("bigint").alias("count"),
        round_half_even(F.col("threshold")).alias("threshold"),
        round_half_even(F.col("avg_value")).alias("avg_value"),
    )


def error_rate_findings(
    logs: DataFrame,
    keys: Sequence[str] = (),
    min_rows: int = MIN_ROWS,
    max_error_pct: float = MAX_ERROR_PCT,
) -> DataFrame:
    """Per group with ``n >= min_rows`` and rate above the limit: keys, count, rate."""
    keys = list(keys)
    stats = logs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_error_rate_level()).alias("count"),
    )
    return _error_rate_from_counts(stats, keys, min_rows, max_error_pct)


def _error_rate_from_counts(stats: DataFrame, keys: list[str], min_rows: int, max_error_pct: float) -> DataFrame:
    """Error-rate findings from per-group ``n`` and ``count`` (rows exactly ERROR)."""
    rate = F.lit(100.0) * F.col("count") / F.col("n")
    return stats.where((F.col("n") >= min_rows) & (rate > F.lit(float(max_error_pct)))).select(
        *keys,
        F.col("count").cast("bigint").alias("count"),
        round_half_even(rate).alias("rate"),
    )


def _both_findings(figures: DataFrame, keys: list[str], min_rows: int, max_error_pct: float) -> DataFrame:
    """Zero to two findings for each row of :func:`_group_figures`."""
    rate = F.lit(100.0) * F.col("rate_rows") / F.col("n")
    none = F.lit(None).cast("double")

    def finding(kind: str, count: str, threshold: Column, avg_value: Column, rate: Column) -> Column:
        values = (F.lit(kind), F.col(count).cast("bigint"), threshold, avg_value, rate)
        return F.struct(*(v.alias(c) for v, c in zip(values, FINDING_COLUMNS, strict=True)))

    slow = finding(LATENCY_FINDING, "count", round_half_even(F.col("threshold")), round_half_even(F.col("avg_value")), none)
    errors = finding(ERROR_RATE_FINDING, "rate_rows", none, none, round_half_even(rate))
    found = F.array_compact(F.array(F.when(F.col("count") > 0, slow), F.when(rate > F.lit(float(max_error_pct)), errors)))
    return figures.where(F.col("n") >= min_rows).select(*keys, F.inline(found))


def findings(
    logs: DataFrame,
    keys: Sequence[str] = (),
    min_rows: int = MIN_ROWS,
    sigmas: float = SIGMAS,
    max_error_pct: float = MAX_ERROR_PCT,
) -> DataFrame:
    """Both rules per group as rows of ``keys + FINDING_COLUMNS``, latency first.

    Unused fields of a finding are null.
    """
    keys = list(keys)
    if keys:
        return _both_findings(_group_figures(logs, keys, sigmas), keys, min_rows, max_error_pct)
    latency_rows = latency_findings(logs, keys, min_rows, sigmas)
    error_rows = error_rate_findings(logs, keys, min_rows, max_error_pct)
    latency = latency_rows.select(
        *keys,
        F.lit(LATENCY_FINDING).alias("type"),
        "count",
        "threshold",
        "avg_value",
        F.lit(None).cast("double").alias("rate"),
    )
    errors = error_rows.select(
        *keys,
        F.lit(ERROR_RATE_FINDING).alias("type"),
        "count",
        F.lit(None).cast("double").alias("threshold"),
        F.lit(None).cast("double").alias("avg_value"),
        "rate",
    )
    return latency.unionByName(errors)


def anomalies(logs: DataFrame, min_rows: int = MIN_ROWS, sigmas: float = SIGMAS, max_error_pct: float = MAX_ERROR_PCT) -> DataFrame:
    """Zero to two findings over the whole range."""
    return findings(logs, (), min_rows, sigmas, max_error_pct)


def per_service_latency_anomalies(logs: DataFrame, min_rows: int = MIN_ROWS, sigmas: float = SIGMAS) -> DataFrame:
    """The high-response-time rule applied to each non-null service on its own."""
    return latency_findings(logs.where(F.col("service").isNotNull()), ["service"], min_rows, sigmas)
