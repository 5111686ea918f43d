"""Sorts, limits and top-k lists.

Ties are broken deterministically: count descending, then the key ascending
by code point (Spark compares strings by UTF-8 bytes, which is code-point
order).  A single top-k is planned as ``TakeOrderedAndProject`` (a bounded
heap per partition, no full sort); top-k per group uses ``row_number`` with
a ``rank <= k`` filter, which Spark plans as a partial group limit before the
shuffle and a final one after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.filters import DISPLAY_COLUMNS, is_error, project_logs
from logweave.operators.metrics import key_counts

FREQUENT_ERRORS_TOP_N = 5
TOP_SERVICES_N = 10
RECENT_LOGS_N = 50

RECENT_COLUMNS = DISPLAY_COLUMNS


def _count_order(key: str) -> list[Column]:
    return [F.col("count").desc(), F.col(key).asc()]


def _recent_order() -> list[Column]:
    return [F.col("timestamp").desc()] + [F.col(c).asc_nulls_last() for c in RECENT_COLUMNS[1:]]


def take_ranked(rows: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n in front."""
    head = rows.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *rows.columns)


def take_ranked_per_group(rows: DataFrame, group: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, with ``rank`` after the group keys."""
    window = Window.partitionBy(*group).orderBy(*order)
    others = [c for c in rows.columns if c not in group]
    return (
        rows.withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= n)
        .select(*group, "rank", *others)
    )


def error_messages(logs: DataFrame) -> DataFrame:
    """ERROR and CRITICAL rows that carry a message."""
    return logs.where(is_error() & F.col("message").isNotNull())


def frequent_errors(logs: DataFrame, top_n: int = FREQUENT_ERRORS_TOP_N) -> DataFrame:
    """The ``top_n`` most frequent error messages by exact text: rank, message, count."""
    return take_ranked(key_counts(error_messages(logs), "message"), _count_order("message"), top_n)


def top_services(logs: DataFrame, top_n: int = TOP_SERVICES_N) -> DataFrame:
    """The ``top_n`` busiest services: rank, service, count."""
    return take_ranked(key_counts(logs, "service"), _count_order("service"), top_n)


def recent_logs(logs: DataFrame, n: int = RECENT_LOGS_N) -> DataFrame:
    """The ``n`` newest rows, ties broken by the other columns (nulls last)."""
    return take_ranked(project_logs(logs, RECENT_COLUMNS), _recent_order(), n)


def logs_newest_first(logs: DataFrame) -> DataFrame:
    """All rows in descending time order.

    Rows with equal times are in no particular order; each row's position
    in the input breaks ties, so the range partitioning of the sort splits a
    very common timestamp, even a group of identical copies, across tasks.
    """
    return logs.orderBy(F.col("timestamp").desc(), F.monotonically_increasing_id())
