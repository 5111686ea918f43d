"""Row filters: the trailing lookback and the two meanings of "error"."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.timecols import lookback_cutoff

# Levels counted as errors by counts and top-error lists (exact, case-sensitive).
ERROR_LEVELS = ("ERROR", "CRITICAL")
# The single level the error *rate* counts.
ERROR_RATE_LEVEL = "ERROR"

# The store's ``log_date`` partition may hold a local date up to a day away
# from the UTC date of ``timestamp``; pruning keeps that one-day margin and
# the exact cutoff is applied to ``timestamp`` itself.
PARTITION_MARGIN = dt.timedelta(days=1)


def lookback(logs: DataFrame, as_of: dt.datetime | str, hours: float) -> DataFrame:
    """Rows with ``timestamp >= as_of - hours``: inclusive, with no upper bound.

    Later-dated rows (clock skew) stay in.  The ``log_date`` condition lets the
    scan skip whole partitions before the cutoff; the ``timestamp`` condition
    is pushed to Parquet, where row-group statistics skip the rest.
    """
    cutoff = lookback_cutoff(as_of, hours)
    earliest_day = (cutoff - PARTITION_MARGIN).date()
    return logs.where(
        (F.col("log_date") >= F.lit(earliest_day)) & (F.col("timestamp") >= F.lit(cutoff))
    )


def is_error(level: Column | None = None) -> Column:
    """ERROR or CRITICAL, exactly; ``error`` or ``Critical`` are not errors."""
    return (F.col("level") if level is None else level).isin(*ERROR_LEVELS)


def is_error_rate_level(level: Column | None = None) -> Column:
    """Exactly ERROR: the level the error rate counts."""
    return (F.col("level") if level is None else level) == F.lit(ERROR_RATE_LEVEL)


def error_rows(logs: DataFrame) -> DataFrame:
    """The ERROR and CRITICAL rows, all columns unchanged."""
    return logs.where(is_error())


def level_rows(logs: DataFrame, level: str) -> DataFrame:
    """Rows of exactly one level."""
    return logs.where(F.col("level") == F.lit(level))


# Columns the dashboard's recent-rows table shows, in display order.
DISPLAY_COLUMNS = ["timestamp", "level", "service", "user_id", "message", "response_time"]


def project_logs(logs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The record columns without storage bookkeeping (``log_date``), or ``columns``."""
    if columns:
        return logs.select(*columns)
    return logs.select(*[c for c in logs.columns if c != "log_date"])
