"""When services fell silent, and what users did in one go."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions.timecols import as_utc
from logweave.operators.filters import is_error

#: A user who logs nothing for so long has left; the next row starts a new session.
SESSION_GAP = dt.timedelta(minutes=30)


def _silence(start: Column, end: Column) -> Column:
    """The time between two moments; the longest and then earliest one is the smallest value."""
    return F.struct((F.unix_micros(start) - F.unix_micros(end)).alias("order"), start.alias("start"), end.alias("end"))


def service_silences(logs: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Per service when it last logged, and the ends of its longest silence up to ``as_of``.

    Of equally long silences the earliest counts.  Rows dated after ``as_of`` and
    rows without a service are left out.  Silences are looked for within each
    clock hour first and then between a service's hours, so no task sorts all
    the rows of a busy service.
    """
    end = F.lit(as_utc(as_of))
    hour = F.date_trunc("hour", "timestamp").alias("hour")
    seen = logs.where((F.col("timestamp") <= end) & F.col("service").isNotNull()).select("service", hour, "timestamp").distinct()
    following = F.lead("timestamp").over(Window.partitionBy("service", "hour").orderBy("timestamp"))
    hours = (
        seen.withColumn("following", following)
        .groupBy("service", "hour")
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.min(F.when(F.col("following").isNotNull(), _silence(F.col("timestamp"), F.col("following")))).alias("inner"),
        )
    )
    next_hour = F.lead("first").over(Window.partitionBy("service").orderBy("hour"))
    return (
        hours.withColumn("after", _silence(F.col("last"), F.coalesce(next_hour, end)))
        .groupBy("service")
        .agg(F.max("last").alias("last_seen"), F.min(F.least("inner", "after")).alias("longest"))
        .select("service", "last_seen", F.col("longest.start").alias("silence_start"), F.col("longest.end").alias("silence_end"))
    )


def user_sessions(logs: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Each user's rows as sessions that lie ``gap`` or more apart.

    Per session: its first and last time, its rows, its ERROR and CRITICAL rows
    and the number of distinct services.  Rows without a user are left out.

    Two rows in the same slot of length ``gap`` always share a session.  So rows
    are summed up by user and slot first, and a user who holds most of the log
    takes part in the ordering with one row for each slot.
    """
    length = gap // dt.timedelta(microseconds=1)
    slots = (
        logs.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.floor(F.unix_micros("timestamp") / F.lit(length)).alias("slot"))
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            F.count(F.lit(1)).alias("n"),
            F.count_if(is_error()).alias("errors"),
            F.collect_set("service").alias("used"),
        )
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    return (
        slots.withColumn("begins", F.coalesce(pause >= length, F.lit(True)).cast("int"))
        .withColumn("session", F.sum("begins").over(in_order))
        .groupBy("user_id", "session")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            F.sum("n").alias("log_count"),
            F.sum("errors").alias("error_count"),
            F.size(F.array_distinct(F.flatten(F.collect_list("used")))).cast("long").alias("services"),
        )
        .drop("session")
    )
